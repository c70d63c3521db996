"""Scoring reports by venue and year.

A delivery is counted once per matching row in the matches table. The reports take a *scoring
table* with ``match_venue``, ``year`` and the ``SCORING_TOTALS`` columns at any grain. Build one
with ``aggregate_scoring_by_match`` from the raw input tables, or with
``aggregate_scoring_by_venue_year`` from the stored ``deliveries_v03`` table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import is_boundary, is_dot
from creasebook.operators.enrich import count_match_listings
from creasebook.operators.joins import join_lookup
from creasebook.reports.league import build_leaderboard

DEFAULT_VENUE = "Eden Gardens"

SCORING_TOTALS = ("balls", "total_runs_scored", "total_boundaries", "total_dot_balls")


def _scoring_aggregates() -> list[Column]:
    agg_exprs = (
        metrics.balls(),
        F.sum("total_runs"),
        F.count_if(is_boundary()),
        F.count_if(is_dot()),
    )
    return [agg_expr.alias(name) for name, agg_expr in zip(SCORING_TOTALS, agg_exprs)]


def aggregate_scoring_by_match(
    deliveries: DataFrame, matches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a scoring table per match record and ``group_cols``, aggregating before the join."""
    per_match = deliveries.groupBy("match_id", *group_cols).agg(*_scoring_aggregates())
    return (
        join_lookup(per_match, count_match_listings(matches), ["match_id"], "inner")
        .withColumns({name: F.col(name) * F.col("listings") for name in SCORING_TOTALS})
        .drop("listings")
    )


def aggregate_scoring_by_venue_year(
    venue_deliveries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a scoring table per venue, year and ``group_cols``.

    ``venue_deliveries`` must already have the ``match_venue`` and ``match_date`` columns.
    """
    year = F.year("match_date").alias("year")
    return venue_deliveries.groupBy("match_venue", year, *group_cols).agg(
        *_scoring_aggregates()
    )


def runs_by_venue(scoring: DataFrame) -> DataFrame:
    """Return total runs per venue, highest first."""
    return build_leaderboard(
        scoring, "match_venue", "total_runs_scored", F.sum("total_runs_scored")
    )


def venue_runs_by_year(scoring: DataFrame, venue: str = DEFAULT_VENUE) -> DataFrame:
    """Return total runs per year at ``venue``, highest first."""
    venue_scoring = scoring.filter(F.col("match_venue") == venue)
    return build_leaderboard(
        venue_scoring, "year", "total_runs_scored", F.sum("total_runs_scored")
    )


def build_scoring_cube(scoring: DataFrame) -> DataFrame:
    """Build a cube of scoring totals by year, venue and ``batting_team``.

    ``level`` is the grouping id, which distinguishes subtotals from null dimension values: it adds
    4 when the year is rolled up, 2 for the venue and 1 for the team. The input is pre-aggregated so
    that the cube's eightfold row expansion applies only to the finest-grain totals.
    """
    dimensions = ("year", "match_venue", "batting_team")
    sum_exprs = [F.sum(name).alias(name) for name in SCORING_TOTALS]
    return (
        scoring.groupBy(*dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *sum_exprs)
        .select("level", *dimensions, *SCORING_TOTALS)
    )


def summarise_by_season_and_venue(venue_deliveries: DataFrame) -> DataFrame:
    """Aggregate matches, balls and runs by season and venue from the ``deliveries_v03`` table."""
    return venue_deliveries.groupBy("season", "match_venue").agg(
        F.count_distinct("match_id").alias("match_count"),
        metrics.balls().alias("balls"),
        F.sum("total_runs").alias("total_runs_scored"),
    )
