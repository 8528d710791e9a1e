"""Column expressions for timestamps, text, rounding, congestion levels and response rules."""
