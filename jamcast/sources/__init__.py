"""Readers that turn stored tables, CSV exports and JSON requests into typed DataFrames."""
