"""Build chart-ready tables; rendering is left to a charting tool.

``all_rounders`` is the output of ``auction.shortlists.get_qualified_all_rounders``. ``players`` is
any DataFrame with the columns of ``operators.totals.compute_player_stats``, such as the player
profiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.auction import categories
from creasebook.operators.ranking import with_preceding_row_count
from creasebook.operators.totals import (
    aggregate_season_totals,
    with_batting_ratios,
    with_bowling_ratios,
)
from creasebook.players.profiles import to_profiles, with_auction_value
from creasebook.sources.scratch import materialize
from creasebook.thresholds import ALL_ROUNDER_MIN_BALLS_BOWLED, MIN_BALLS

BATTING_RATIOS = ("average", "batting_strike_rate")
BOWLING_RATIOS = ("economy_rate", "bowling_strike_rate")
RATIOS = BATTING_RATIOS + BOWLING_RATIOS
STRIKE_RATES = ("batting_strike_rate", "bowling_strike_rate")


def _unpivot_ratios(players: DataFrame, ratio_cols: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per player and ``metric``; ``merit`` is ``value`` signed so higher is better."""
    value = F.col("value")
    signed_value = F.when(F.col("metric").isin(*BATTING_RATIOS), value).otherwise(
        -value
    )
    metrics_df = players.unpivot(
        "player", list(ratio_cols), "metric", "value"
    ).withColumn("merit", signed_value)
    return materialize(metrics_df, "chart-metrics")


def _aggregate_by_metric(metrics_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by metric and broadcast the result, which has at most four rows (one per ratio)."""
    return F.broadcast(metrics_df.groupBy("metric").agg(*aggregates))


def strike_rate_comparison(all_rounders: DataFrame) -> DataFrame:
    """Bar chart: batting and bowling strike rates per player."""
    return all_rounders.select("player", *STRIKE_RATES)


def average_vs_economy(all_rounders: DataFrame) -> DataFrame:
    """Scatter plot: batting average against economy rate."""
    return all_rounders.select("player", "average", "economy_rate")


def value_vs_performance(
    all_rounders: DataFrame, player_values: DataFrame
) -> DataFrame:
    """Bubble chart: the two strike rates as position, the auction value as size."""
    return with_auction_value(strike_rate_comparison(all_rounders), player_values)


def strike_rate_heatmap(all_rounders: DataFrame) -> DataFrame:
    """Heatmap: each non-null strike rate with its percent rank as ``intensity``, 1 being best."""
    metrics_df = _unpivot_ratios(all_rounders, STRIKE_RATES).filter(
        F.col("value").isNotNull()
    )
    rank_denominators = _aggregate_by_metric(
        metrics_df, F.greatest(F.count("*") - 1, F.lit(1)).alias("rivals")
    )
    return (
        with_preceding_row_count(metrics_df, ["metric"], "merit", "worse")
        .join(rank_denominators, "metric")
        .select(
            "player",
            "metric",
            "value",
            (F.col("worse") / F.col("rivals")).alias("intensity"),
        )
    )


def radar_scores(all_rounders: DataFrame) -> DataFrame:
    """Radar chart: four ratios min-max scaled from 0 (worst) to 1 (best); null if all players tie."""
    metrics_df = _unpivot_ratios(all_rounders, RATIOS)
    metric_bounds = _aggregate_by_metric(
        metrics_df, F.min("merit").alias("worst"), F.max("merit").alias("best")
    )
    score = F.try_divide(
        F.col("merit") - F.col("worst"), F.col("best") - F.col("worst")
    )
    return metrics_df.join(metric_bounds, "metric").select(
        "player", "metric", "value", score.alias("score")
    )


def boundary_runs_vs_wickets(players: DataFrame) -> DataFrame:
    """Stacked bar chart: runs from fours and sixes, and wickets taken."""
    return players.select(
        "player", "runs_from_fours", "runs_from_sixes", "total_wickets"
    ).fillna(0)


def role_distribution(
    players: DataFrame,
    min_balls: int = MIN_BALLS,
    all_rounder_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED,
) -> DataFrame:
    """Pie chart: the number and share of players in each primary role."""
    role = (
        F.when(
            categories.all_rounder(min_balls, all_rounder_balls_bowled).qualifies,
            "all-rounder",
        )
        .when(F.col("total_balls_faced") >= min_balls, "batsman")
        .when(F.col("total_balls_bowled") >= min_balls, "bowler")
        .otherwise("unqualified")
    )
    # The second, global aggregation has at most four input rows (one per role).
    return (
        players.groupBy(role.alias("role"))
        .agg(F.count("*").alias("players"))
        .agg(
            F.collect_list(F.struct("role", "players")).alias("slices"),
            F.sum("players").alias("everyone"),
        )
        .select(F.inline("slices"), "everyone")
        .select(
            "role", "players", (F.col("players") / F.col("everyone")).alias("share")
        )
    )


def strike_rate_histogram(
    players: DataFrame,
    batting_bin_width: int = 10,
    bowling_bin_width: int = 2,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Histogram: players with at least ``min_balls`` per strike rate bin (lower bound inclusive)."""

    def assign_bin(metric_col: str, balls_col: str, bin_width: int) -> Column:
        bin_start = F.when(
            F.col(balls_col) >= min_balls,
            F.floor(F.col(metric_col) / bin_width) * bin_width,
        )
        return bin_start.alias(metric_col)

    return (
        players.select(
            assign_bin("batting_strike_rate", "total_balls_faced", batting_bin_width),
            assign_bin("bowling_strike_rate", "total_balls_bowled", bowling_bin_width),
        )
        .unpivot([], None, "metric", "bin_start")
        .filter(F.col("bin_start").isNotNull())
        .groupBy("metric", "bin_start")
        .agg(F.count("*").alias("players"))
    )


def season_trend(
    deliveries: DataFrame, matches: DataFrame, exclude_na: bool = False
) -> DataFrame:
    """Line chart: every player's four ratios by season."""
    season_totals = aggregate_season_totals(deliveries, matches, exclude_na)
    return with_bowling_ratios(with_batting_ratios(season_totals)).select(
        "player", "season", *RATIOS
    )


def get_shortlisted_player_stats(career_stats: DataFrame) -> DataFrame:
    """Return each shortlisted player's career stats and the number of ``shortlists`` they are on.

    ``career_stats`` is the output of ``operators.totals.compute_career_stats``.
    """
    stat_cols = ("total_runs", "total_boundary_runs", "total_wickets", *RATIOS)
    return (
        to_profiles(
            categories.top_n_per_category(
                career_stats, categories.standard_categories()
            )
        )
        .groupBy("player", *stat_cols)
        .agg(F.count("*").alias("shortlists"))
        .select("player", "shortlists", *stat_cols)
    )
