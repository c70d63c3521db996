"""League-wide reports on teams, venues and seasons."""
