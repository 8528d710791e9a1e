"""CLI entry point for ``python -m jamcast``."""

from jamcast.cli import main

main()
