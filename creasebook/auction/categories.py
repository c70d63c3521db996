"""Qualification criteria and sort order for the six player categories that a squad needs.

Each category is defined once, in terms of the columns from ``operators.totals``. The individual
shortlists, the combined bid lists and the live lists all share these definitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.operators.ranking import (
    desc_nulls_first,
    asc_nulls_last,
    top_n_per_group,
)
from creasebook.thresholds import (
    ALL_ROUNDER_MIN_BALLS_BOWLED,
    ANCHOR_MIN_STRIKE_RATE,
    MIN_BALLS,
    MIN_SEASONS,
    SHORTLIST_LENGTH,
    ShortlistThresholds,
)


@dataclass(frozen=True, eq=False)
class Category:
    """A player category: filter on ``qualifies``, sort by ``maximise``, ``minimise``, then name."""

    name: str
    qualifies: Column
    maximise: str | None = None
    minimise: str | None = None

    @property
    def metric(self) -> str:
        """The name of the primary sort column."""
        return self.maximise or self.minimise

    def top(self, stats: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` qualifying rows of per-player ``stats``, best first."""
        sort_keys = [desc_nulls_first(self.maximise)] if self.maximise else []
        sort_keys += [asc_nulls_last(self.minimise)] if self.minimise else []
        return (
            stats.filter(self.qualifies)
            .orderBy(*sort_keys, asc_nulls_last("player"))
            .limit(n)
        )


def aggressive_batter_category(min_balls: int = MIN_BALLS) -> Category:
    """Define the category of batters with ``min_balls`` or more, highest strike rate first."""
    qualifies = F.col("total_balls_faced") >= min_balls
    return Category("aggressive_batters", qualifies, maximise="batting_strike_rate")


def anchor_batter_category(
    min_seasons: int = MIN_SEASONS,
    min_balls: int = MIN_BALLS,
    min_strike_rate: float = ANCHOR_MIN_STRIKE_RATE,
) -> Category:
    """Define the category of anchor batters, highest average first, using only listed matches."""
    qualifies = (
        (F.col("seasons_played") >= min_seasons)
        & (F.col("listed_balls") >= min_balls)
        & (F.col("listed_strike_rate") >= min_strike_rate)
    )
    return Category("anchor_batters", qualifies, maximise="listed_average")


def hard_hitter_category(min_seasons: int = MIN_SEASONS) -> Category:
    """Define the category of batters with ``min_seasons`` or more, most boundary runs first."""
    qualifies = F.col("seasons_played") >= min_seasons
    return Category("hard_hitters", qualifies, maximise="total_boundary_runs")


def economical_bowler_category(min_balls: int = MIN_BALLS) -> Category:
    """Define the category of bowlers with ``min_balls`` or more, lowest economy rate first."""
    qualifies = F.col("total_balls_bowled") >= min_balls
    return Category("economical_bowlers", qualifies, minimise="economy_rate")


def wicket_taker_category(min_balls: int = MIN_BALLS) -> Category:
    """Define the category of bowlers with ``min_balls`` or more, fewest balls per wicket first."""
    qualifies = F.col("total_balls_bowled") >= min_balls
    return Category("wicket_taking_bowlers", qualifies, minimise="bowling_strike_rate")


def all_rounder(
    min_balls_faced: int = MIN_BALLS,
    min_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED,
) -> Category:
    """Define the category of all-rounders, ranked by batting and then bowling strike rate."""
    meets_batting_min = F.col("total_balls_faced") >= min_balls_faced
    meets_bowling_min = F.col("total_balls_bowled") >= min_balls_bowled
    return Category(
        "all_rounders",
        meets_batting_min & meets_bowling_min,
        maximise="batting_strike_rate",
        minimise="bowling_strike_rate",
    )


def standard_categories(
    thresholds: ShortlistThresholds = ShortlistThresholds(),
) -> list[Category]:
    """Return all six categories, configured with the given qualification thresholds."""
    return [
        aggressive_batter_category(thresholds.min_balls),
        anchor_batter_category(
            thresholds.min_seasons, thresholds.min_balls, thresholds.anchor_strike_rate
        ),
        hard_hitter_category(thresholds.min_seasons),
        economical_bowler_category(thresholds.min_balls),
        wicket_taker_category(thresholds.min_balls),
        all_rounder(thresholds.min_balls, thresholds.all_rounder_balls_bowled),
    ]


def entrants(stats: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Explode each row of ``stats`` into one row per ``category`` that it qualifies for.

    Adds ``metric_value`` and the sort keys used by ``category_sort_order``, so that all shortlists
    can be computed in a single pass over the players.
    """

    def cast_to_double(col_name: str | None) -> Column:
        return (F.col(col_name) if col_name else F.lit(None)).cast("double")

    category_structs = [
        F.struct(
            F.lit(category.name).alias("category"),
            category.qualifies.alias("qualifies"),
            cast_to_double(category.metric).alias("metric_value"),
            cast_to_double(category.maximise).alias("maximised"),
            cast_to_double(category.minimise).alias("minimised"),
        )
        for category in categories
    ]
    return (
        stats.select("*", F.inline(F.array(*category_structs)))
        .filter("qualifies")
        .drop("qualifies")
    )


def category_sort_order() -> list[Column]:
    """Return the sort expressions that order ``entrants`` rows within a category, best first."""
    return [
        desc_nulls_first("maximised"),
        asc_nulls_last("minimised"),
        asc_nulls_last("player"),
    ]


def top_n_per_category(
    stats: DataFrame, categories: Sequence[Category], n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` qualifying players in each category, with their ``rank``."""
    return top_n_per_group(
        entrants(stats, categories), ["category"], category_sort_order(), n
    )
