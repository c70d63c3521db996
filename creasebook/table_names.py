"""Names of the warehouse tables shared by multiple jobs."""

MATCHES = "league_matches"
DELIVERIES = "deliveries"

# Deliveries enriched with season and ``ball_result``.
LABELLED_DELIVERIES = "deliveries_v02"

# Labelled deliveries of known matches, enriched with venue and date.
VENUE_DELIVERIES = "deliveries_v03"
