"""Readers and writers for input tables, CSV files, stored tables and intermediate results."""
