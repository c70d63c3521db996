"""Bid lists: multiple shortlists combined into one table with ``category`` and ``rank`` columns.

Most functions take the output of ``operators.totals.compute_career_stats``, so a franchise can
persist that small table once and rebuild its lists during the auction without scanning deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.auction.categories import (
    Category,
    all_rounder,
    anchor_batter_category,
    category_sort_order,
    entrants,
    top_n_per_category,
    standard_categories,
    wicket_taker_category,
)
from creasebook.operators.ranking import with_row_number
from creasebook.players.profiles import filter_available_players, with_auction_value
from creasebook.quality.cleaning import compute_clean_career_stats
from creasebook.sources.scratch import materialize
from creasebook.thresholds import PRIORITY_PLACES, SHORTLIST_LENGTH, ShortlistThresholds

SHORTLIST_COLUMNS = ("category", "rank", "player", "metric_value")


def auction_targets(
    stats: DataFrame,
    categories: Sequence[Category] | None = None,
    n: int = SHORTLIST_LENGTH,
    priority_places: int = PRIORITY_PLACES,
) -> DataFrame:
    """Build the bid list from all shortlists, flagging the top ranks of each as ``is_priority``.

    A player can be a target in several categories.
    """
    return top_n_per_category(stats, categories or standard_categories(), n).select(
        *SHORTLIST_COLUMNS, (F.col("rank") <= priority_places).alias("is_priority")
    )


def build_available_auction_targets(
    stats: DataFrame,
    unavailable_players: DataFrame,
    player_values: DataFrame,
    categories: Sequence[Category] | None = None,
    n: int = SHORTLIST_LENGTH,
    priority_places: int = PRIORITY_PLACES,
) -> DataFrame:
    """Build the bid list from available players with non-null names, adding ``auction_value``.

    Players are filtered before the top ``n`` are selected, so the next best move up.
    """
    available_stats = filter_available_players(
        stats.filter(F.col("player").isNotNull()), unavailable_players
    )
    targets = auction_targets(available_stats, categories, n, priority_places)
    return with_auction_value(targets, player_values)


def build_cleaned_auction_targets(
    deliveries: DataFrame,
    matches: DataFrame,
    thresholds: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Build the bid list of resolved players from valid, deduplicated deliveries and matches."""
    stats = compute_clean_career_stats(deliveries, matches)
    resolved_stats = stats.filter(F.col("player").isNotNull())
    return auction_targets(
        resolved_stats, standard_categories(thresholds), thresholds.list_length
    )


def rank_players(
    stats: DataFrame, categories: Sequence[Category] | None = None
) -> DataFrame:
    """Rank all qualifying players in each category and add the category's ``qualifiers`` count."""
    candidates = materialize(
        entrants(stats, categories or standard_categories()).select(
            "category", "player", "metric_value", "maximised", "minimised"
        ),
        "entrants",
    )
    category_counts = candidates.groupBy("category").agg(
        F.count("*").alias("qualifiers")
    )
    # Safe to broadcast: ``category_counts`` has one row per category, regardless of player count.
    return (
        with_row_number(candidates, ["category"], category_sort_order(), "rank")
        .withColumn("rank", F.col("rank").cast("int"))
        .join(F.broadcast(category_counts), "category")
        .select(*SHORTLIST_COLUMNS, "qualifiers")
    )


def build_dismissal_shortlists(
    stats: DataFrame, n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Build the three shortlists that depend on the dismissal definition, with the affected metrics.

    ``dismissals`` and ``per_dismissal`` hold outs and batting average for anchor batters, and
    wickets and balls per wicket for the other categories.
    """
    anchor_category = anchor_batter_category()
    is_anchor = F.col("category") == anchor_category.name
    dismissals = F.when(is_anchor, F.col("listed_outs")).otherwise(
        F.col("total_wickets")
    )
    per_dismissal = F.when(is_anchor, F.col("listed_average")).otherwise(
        F.col("bowling_strike_rate")
    )
    return top_n_per_category(
        stats, [anchor_category, wicket_taker_category(), all_rounder()], n
    ).select(
        "category",
        "rank",
        "player",
        dismissals.alias("dismissals"),
        per_dismissal.alias("per_dismissal"),
    )
