"""Result storage: shared scratch space and atomically updated output directories."""
