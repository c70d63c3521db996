"""Player statistics: profiles, form, splits and records."""
