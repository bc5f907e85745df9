"""Readers and writers for input tables, CSV files, report folders, stored tables and the catalog."""
