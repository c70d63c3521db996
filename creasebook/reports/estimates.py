"""Approximate reports built on mergeable sketches, whose size is independent of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null
from creasebook.operators.enrich import filter_to_dated_matches, count_match_listings
from creasebook.operators.joins import join_lookup
from creasebook.operators.totals import aggregate_batting_innings

# Aggregation levels of the venue and year cube, indexed by grouping id.
_GROUPING_LEVELS = ("venue_year", "venue", "year", "all")


def estimate_distinct_players(
    deliveries: DataFrame, matches: DataFrame, precision: int = 12
) -> DataFrame:
    """Estimate distinct player counts by venue and year, by venue, by year and overall.

    One HyperLogLog sketch is built per venue and year, then merged for the coarser levels. The
    standard error is ``1.04 / sqrt(2 ** precision)``, 1.6% by default.
    """
    match_players = (
        deliveries.select(
            "match_id", F.explode(F.array("batsman", "bowler")).alias("player")
        )
        .filter(all_not_null(["match_id", "player"]))
        .distinct()
    )
    match_venues = count_match_listings(matches).filter(
        all_not_null(["match_venue", "year"])
    )
    # Hash the names first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("player"), precision)
    return (
        join_lookup(match_players, match_venues, ["match_id"], "inner")
        .groupBy("match_venue", "year")
        .agg(sketch.alias("sketch"))
        .cube("match_venue", "year")
        .agg(
            F.lit(list(_GROUPING_LEVELS))[F.grouping_id()].alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
        .select("level", "match_venue", "year", "players")
    )


def estimate_strike_rate_quantiles(
    deliveries: DataFrame,
    matches: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    min_balls: int = 10,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate innings strike rate percentiles per season, with rank error ``1 / accuracy``."""
    strike_rate = metrics.batting_strike_rate("runs", "balls")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        filter_to_dated_matches(
            aggregate_batting_innings(deliveries).filter(F.col("balls") >= min_balls),
            matches,
        )
        .groupBy("season")
        .agg(
            F.count("*").alias("innings"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(strike_rate, quantiles, accuracy).alias("strike_rate"),
        )
        .select(
            "season", "innings", F.inline(F.arrays_zip("percentile", "strike_rate"))
        )
        .select("season", "percentile", "innings", "strike_rate")
    )
