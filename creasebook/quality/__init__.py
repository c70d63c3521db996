"""Data quality checks and cleaning steps to run before analysis."""
