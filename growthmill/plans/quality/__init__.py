"""Data quality checks on the raw tables of all domains."""
