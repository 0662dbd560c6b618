"""Data quality checks for stored tables and pending input."""
