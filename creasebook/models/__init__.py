"""Statistical models: ratings, styles, valuations, forecasts and their uncertainty."""
