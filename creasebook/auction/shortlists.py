"""Per-category auction shortlists, each sorted with the best player first.

Player names are matched exactly, and ties are broken by name in ascending order. For shortlists
that depend on dismissals, any non-null ``dismissal_kind`` counts as a dismissal, except for the
string 'NA' when ``exclude_na`` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.auction import categories
from creasebook.auction.categories import Category
from creasebook.operators.ranking import with_preceding_row_count
from creasebook.operators.totals import (
    compute_batting_career_stats,
    compute_batting_stats,
    compute_bowling_stats,
)
from creasebook.sources.scratch import materialize
from creasebook.thresholds import (
    ALL_ROUNDER_MIN_BALLS_BOWLED,
    ANCHOR_MIN_STRIKE_RATE,
    MIN_BALLS,
    MIN_SEASONS,
    SHORTLIST_LENGTH,
)


def aggressive_batters(
    deliveries: DataFrame, min_balls: int = MIN_BALLS, n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` qualifying batters by strike rate."""
    top_players = categories.aggressive_batter_category(min_balls).top(
        compute_batting_stats(deliveries), n
    )
    return top_players.select(
        F.col("player").alias("batsman"),
        "total_runs",
        F.col("total_balls_faced").alias("total_balls"),
        F.col("batting_strike_rate").alias("strike_rate"),
    )


def anchor_batters(
    deliveries: DataFrame,
    matches: DataFrame,
    min_seasons: int = MIN_SEASONS,
    min_balls: int = MIN_BALLS,
    min_strike_rate: float = ANCHOR_MIN_STRIKE_RATE,
    exclude_na: bool = False,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` qualifying batters by average; batters never dismissed rank first.

    Only deliveries whose match is in ``matches`` are counted, once per matching row.
    """
    career_stats = compute_batting_career_stats(deliveries, matches, exclude_na)
    top_players = categories.anchor_batter_category(
        min_seasons, min_balls, min_strike_rate
    ).top(career_stats, n)
    return top_players.select(
        F.col("player").alias("batsman"),
        F.col("listed_runs").alias("total_runs"),
        F.col("listed_balls").alias("total_balls"),
        F.col("listed_outs").alias("outs"),
        F.col("listed_strike_rate").alias("strike_rate"),
        F.col("listed_average").alias("average"),
    )


def hard_hitters(
    deliveries: DataFrame,
    matches: DataFrame,
    min_seasons: int = MIN_SEASONS,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` qualifying batters by runs from fours and sixes."""
    top_players = categories.hard_hitter_category(min_seasons).top(
        compute_batting_career_stats(deliveries, matches), n
    )
    return top_players.select(
        F.col("player").alias("batsman"),
        "runs_from_fours",
        "runs_from_sixes",
        "total_boundary_runs",
    )


def boundary_share_hitters(
    deliveries: DataFrame,
    matches: DataFrame,
    min_seasons: int = MIN_SEASONS,
    min_balls: int = MIN_BALLS,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` hard hitters by boundary share, which is independent of career length."""
    career_stats = compute_batting_career_stats(deliveries, matches).withColumn(
        "boundary_share", F.try_divide("total_boundary_runs", "total_runs")
    )
    qualifies = (
        (F.col("seasons_played") >= min_seasons)
        & (F.col("total_balls_faced") >= min_balls)
        & F.col("boundary_share").isNotNull()
    )
    top_players = Category(
        "boundary_share_hitters", qualifies, maximise="boundary_share"
    ).top(career_stats, n)
    return top_players.select(
        F.col("player").alias("batsman"),
        "total_runs",
        "total_boundary_runs",
        "boundary_share",
    )


def economical_bowlers(
    deliveries: DataFrame, min_balls: int = MIN_BALLS, n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the ``n`` qualifying bowlers with the lowest economy rate (runs conceded per over)."""
    top_players = categories.economical_bowler_category(min_balls).top(
        compute_bowling_stats(deliveries), n
    )
    return top_players.select(
        F.col("player").alias("bowler"),
        F.col("total_balls_bowled").alias("total_balls"),
        "total_runs_conceded",
        "economy_rate",
    )


def wicket_taking_bowlers(
    deliveries: DataFrame,
    min_balls: int = MIN_BALLS,
    exclude_na: bool = False,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the ``n`` qualifying bowlers with the lowest strike rate (balls per wicket)."""
    top_players = categories.wicket_taker_category(min_balls).top(
        compute_bowling_stats(deliveries, exclude_na), n
    )
    return top_players.select(
        F.col("player").alias("bowler"),
        F.col("total_balls_bowled").alias("total_balls"),
        "total_wickets",
        F.col("bowling_strike_rate").alias("strike_rate"),
    )


def get_qualified_all_rounders(
    deliveries: DataFrame,
    min_balls_faced: int = MIN_BALLS,
    min_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED,
    exclude_na: bool = False,
) -> DataFrame:
    """Return totals and ratios for non-null players who meet the batting and bowling minimums."""
    batting = compute_batting_stats(deliveries, exclude_na)
    bowling = compute_bowling_stats(deliveries, exclude_na)
    category = categories.all_rounder(min_balls_faced, min_balls_bowled)
    return batting.join(bowling, "player").filter(category.qualifies)


def all_rounders(
    deliveries: DataFrame,
    min_balls_faced: int = MIN_BALLS,
    min_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED,
    exclude_na: bool = False,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` all-rounders by batting strike rate; bowling only breaks ties."""
    qualified = get_qualified_all_rounders(
        deliveries, min_balls_faced, min_balls_bowled, exclude_na
    )
    top_players = categories.all_rounder(min_balls_faced, min_balls_bowled).top(
        qualified, n
    )
    return top_players.select(
        "player",
        "total_runs",
        "total_balls_faced",
        "batting_strike_rate",
        "total_balls_bowled",
        "total_wickets",
        "bowling_strike_rate",
    )


def all_rounders_combined_rank(
    deliveries: DataFrame,
    min_balls_faced: int = MIN_BALLS,
    min_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED,
    exclude_na: bool = False,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the ``n`` all-rounders with the lowest sum of batting rank and bowling rank.

    Tied strike rates share a rank, and null strike rates rank last.
    """
    qualified = get_qualified_all_rounders(
        deliveries, min_balls_faced, min_balls_bowled, exclude_na
    )
    unpivoted_metrics = qualified.select(
        "player",
        (-F.col("batting_strike_rate")).alias("batting_rank"),
        F.col("bowling_strike_rate").alias("bowling_rank"),
    ).unpivot("player", None, "ranking", "weakness")
    return (
        with_preceding_row_count(
            materialize(unpivoted_metrics, "all-rounders"), ["ranking"], "weakness"
        )
        .groupBy("player")
        .pivot("ranking", ["batting_rank", "bowling_rank"])
        .agg(F.max((F.col("rows_ahead") + 1).cast("int")))
        .withColumn("rank_sum", F.col("batting_rank") + F.col("bowling_rank"))
        .orderBy("rank_sum", "player")
        .limit(n)
    )
