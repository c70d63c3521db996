"""Chart datasets for team management, and their CSV export."""
