"""Per-player batting and bowling profiles, and joins to the franchise's player lists.

In a profile, counts and sums over no rows are 0. A ratio is null if its denominator is zero or
missing, or if its runs are unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.operators.enrich import filter_to_seasons, summarise_matches
from creasebook.operators.totals import (
    BATTING_TOTALS,
    BOWLING_TOTALS,
    NameMapper,
    compute_career_stats,
    aggregate_season_totals,
    with_batting_ratios,
    with_bowling_ratios,
)

PROFILE_COLUMNS = (
    "player",
    "seasons_played",
    "total_runs",
    "total_balls_faced",
    "outs",
    "batting_strike_rate",
    "average",
    "runs_from_fours",
    "runs_from_sixes",
    "total_boundary_runs",
    "total_balls_bowled",
    "total_runs_conceded",
    "total_wickets",
    "economy_rate",
    "bowling_strike_rate",
)


def to_profiles(stats: DataFrame) -> DataFrame:
    """Select ``PROFILE_COLUMNS``, dropping null players and filling null totals with 0."""
    return (
        stats.filter(F.col("player").isNotNull())
        .fillna(0, ["seasons_played", *BATTING_TOTALS, *BOWLING_TOTALS])
        .select(*PROFILE_COLUMNS)
    )


def player_profiles(
    deliveries: DataFrame, matches: DataFrame, exclude_na: bool = False
) -> DataFrame:
    """Build career profiles for all batters and bowlers.

    ``seasons_played`` counts only the seasons in which the player batted.
    """
    return to_profiles(compute_career_stats(deliveries, matches, exclude_na))


def get_latest_seasons(
    deliveries: DataFrame, matches: DataFrame, count: int | None = None
) -> list[int]:
    """Return the latest ``count`` calendar years with deliveries (all if None), newest first."""
    played_match_ids = deliveries.select("match_id").distinct()
    seasons = (
        summarise_matches(matches)
        .join(played_match_ids, "match_id")
        .select("season")
        .dropna()
        .distinct()
    )
    return sorted((row.season for row in seasons.collect()), reverse=True)[:count]


def compute_recent_form(
    deliveries: DataFrame,
    matches: DataFrame,
    last_seasons: int = 2,
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Build profiles over the league's latest seasons, using the same seasons for every player."""
    recent_deliveries = filter_to_seasons(
        deliveries, matches, get_latest_seasons(deliveries, matches, last_seasons)
    )
    totals = (
        aggregate_season_totals(recent_deliveries, matches, exclude_na, rename)
        .groupBy("player")
        .agg(
            F.count("total_balls_faced").alias("seasons_played"),
            *(F.sum(name).alias(name) for name in BATTING_TOTALS + BOWLING_TOTALS),
        )
    )
    return to_profiles(with_bowling_ratios(with_batting_ratios(totals)))


def filter_available_players(players: DataFrame, unavailable: DataFrame) -> DataFrame:
    """Remove every ``player`` listed in ``unavailable``. Apply this before any top-k limit."""
    return players.join(unavailable.select("player").distinct(), "player", "left_anti")


def with_auction_value(players: DataFrame, player_values: DataFrame) -> DataFrame:
    """Append ``auction_value``, null if unknown. ``player_values`` must be unique on ``player``."""
    return players.join(player_values, "player", "left").select(
        *players.columns, "auction_value"
    )


def has_valid_price() -> Column:
    """Return a predicate that is true when ``auction_value`` is non-null, positive and finite."""
    value = F.col("auction_value")
    return value.isNotNull() & (value > 0) & (value < float("inf"))
