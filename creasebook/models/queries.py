"""Entry points that run the models on the tables in ``data_dir``.

Predictive models print their held-out error and write it to the ``held_out_error`` table under
``output``, which defaults to a new subdirectory of the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from creasebook.models import (
    chase,
    expected_runs,
    forecast,
    intervals,
    ratings,
    styles,
    valuation,
)
from creasebook.sources.league import LeagueReader
from creasebook.sources.warehouse import Warehouse


def strike_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence interval for each qualifying batter's strike rate."""
    return intervals.estimate_strike_rate_intervals(
        LeagueReader(spark, data_dir).deliveries
    )


def opposition_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every batter and bowler, adjusting for opponent strength."""
    return ratings.fit_opposition_adjusted_ratings(
        LeagueReader(spark, data_dir).deliveries
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team from its wins and losses, adjusting for opponent strength."""
    return ratings.fit_team_strength_ratings(LeagueReader(spark, data_dir).matches)


def batting_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualifying batters into three styles using ball-by-ball data."""
    return styles.cluster_batting_styles(LeagueReader(spark, data_dir).deliveries)


def auction_value_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each player's fair value, to find undervalued players and price unlisted ones."""
    reader = LeagueReader(spark, data_dir)
    result = valuation.fit_auction_value_model(reader.deliveries, reader.player_values)
    return result.reported_in(Warehouse.for_job(spark, "valuation", output))


def next_season_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare regular batters' latest-season strike rates with forecasts from earlier seasons."""
    reader = LeagueReader(spark, data_dir)
    result = forecast.next_season_forecast(reader.deliveries, reader.matches)
    return result.reported_in(Warehouse.for_job(spark, "forecast", output))


def expected_runs_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each batter's latest-season runs with the expected runs for the same situations."""
    reader = LeagueReader(spark, data_dir)
    result = expected_runs.expected_runs(reader.deliveries, reader.matches)
    return result.reported_in(Warehouse.for_job(spark, "expected-runs", output))


def chase_win_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the chasing team's win probability before each over of the latest season."""
    reader = LeagueReader(spark, data_dir)
    result = chase.chase_win_probability(reader.deliveries, reader.matches)
    return result.reported_in(Warehouse.for_job(spark, "chases", output))
