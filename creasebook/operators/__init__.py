"""Shared DataFrame operators, each designed to tolerate heavily skewed keys."""
