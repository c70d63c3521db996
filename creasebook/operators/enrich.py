"""Enrich deliveries or per-match aggregates with match attributes.

A match can be duplicated in, or missing from, the matches table. Season and date use a *left join*
to deduplicated matches, which preserves the row count. Venue uses an *inner join* to every listing,
which drops deliveries of unknown matches and fans out those of duplicated matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import all_not_null, ball_result
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize


def summarise_matches(matches: DataFrame) -> DataFrame:
    """Aggregate ``matches`` to one row per match id. Spark prunes any unused columns.

    ``match_date`` is the earliest date, ``season`` its year, and ``listings`` the row count.
    ``match_venue`` and ``year`` come from the earliest listing that has both a venue and a date.
    """
    date_venue = F.when(
        all_not_null(["match_date", "match_venue"]),
        F.struct("match_date", "match_venue"),
    )
    return (
        matches.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.min("match_date").alias("match_date"),
            F.year(F.min("match_date")).alias("season"),
            F.count("*").alias("listings"),
            F.min(date_venue)["match_venue"].alias("match_venue"),
            F.year(F.min(date_venue)["match_date"]).alias("year"),
        )
    )


def with_match_columns(rows: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``columns`` from ``summarise_matches``; they are null for an unknown match."""
    summaries = summarise_matches(matches).select("match_id", *columns)
    return join_lookup(rows.drop(*columns), summaries, ["match_id"])


def count_match_listings(matches: DataFrame) -> DataFrame:
    """Count the rows (``listings``) per match id, ``match_venue`` and ``year``.

    Weighting a match's totals by ``listings`` is equivalent to joining its deliveries to every
    listing, but avoids the join fan-out.
    """
    return (
        matches.filter(F.col("match_id").isNotNull())
        .groupBy("match_id", "match_venue", F.year("match_date").alias("year"))
        .agg(F.count("*").alias("listings"))
    )


def with_season(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Add or replace ``season``, the year of the row's match; null for an unknown match."""
    return with_match_columns(rows, matches, "season")


def filter_to_dated_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the rows of matches with a known date, adding ``match_date`` and ``season``."""
    return with_match_columns(rows, matches, "match_date", "season").filter(
        F.col("season").isNotNull()
    )


def filter_to_seasons(
    rows: DataFrame, matches: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Filter ``rows`` to matches in ``seasons``, ahead of any aggregation.

    Match ids mostly increase over time, so pushing down their range lets Parquet skip other seasons.
    """
    match_ids = (
        summarise_matches(matches)
        .filter(F.col("season").isin(list(seasons)))
        .select("match_id")
    )
    match_ids = materialize(match_ids, "season-matches")
    min_id, max_id = match_ids.agg(F.min("match_id"), F.max("match_id")).first()
    rows_in_range = rows.filter(F.col("match_id").between(min_id, max_id))
    return join_lookup(rows_in_range, match_ids, ["match_id"], "left_semi")


def with_ball_result(deliveries: DataFrame) -> DataFrame:
    """Label every ball 'boundary', 'dot' or 'other' in ``ball_result``."""
    return deliveries.withColumn("ball_result", ball_result())


def with_venue(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner join deliveries to every match listing, adding ``match_venue`` and ``match_date``."""
    valid_matches = matches.filter(F.col("match_id").isNotNull())
    match_venues = valid_matches.select("match_id", "match_venue", "match_date")
    return join_lookup(deliveries, match_venues, ["match_id"], "inner")


def match_places(matches: DataFrame) -> DataFrame:
    """Return each listing's ``match_venue`` and ``match_date`` with the ``season`` of its match.

    The result is materialized so that Spark knows its size when choosing a join strategy.
    """
    valid_matches = matches.filter(F.col("match_id").isNotNull())
    match_venues = with_season(
        valid_matches.select("match_id", "match_venue", "match_date"), matches
    )
    return materialize(match_venues, "match-places")


def venue_deliveries(deliveries: DataFrame, match_venues: DataFrame) -> DataFrame:
    """Apply ``with_season``, ``with_ball_result`` and ``with_venue`` in one join to ``match_places``."""
    base_df = deliveries.drop("season", "ball_result")
    return with_ball_result(
        join_lookup(base_df, match_venues, ["match_id"], "inner")
    ).select(*base_df.columns, "season", "ball_result", "match_venue", "match_date")
