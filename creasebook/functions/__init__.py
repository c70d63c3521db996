"""Column expressions for scoring rules, player metrics, name normalisation and CSV parsing."""
