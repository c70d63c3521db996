"""Shortlists for specialist squad roles that career rates alone do not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.auction.categories import Category, aggressive_batter_category
from creasebook.functions import metrics
from creasebook.functions.scoring import BALLS_PER_OVER, all_not_null, is_dot
from creasebook.operators.chases import build_chase_situations, overs_left
from creasebook.operators.joins import join_lookup
from creasebook.operators.totals import (
    compute_batting_stats,
    aggregate_batting_totals,
    aggregate_bowling_totals,
)
from creasebook.players.batting import compute_partnerships
from creasebook.players.records import BOWLER_DISMISSALS, compute_fielding_records
from creasebook.schemas import INNINGS_KEY
from creasebook.thresholds import MIN_BALLS, SHORTLIST_LENGTH


def get_top_wicketkeepers(
    deliveries: DataFrame, min_balls: int = MIN_BALLS, n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` qualifying batters by strike rate among those with a stumping."""
    keepers = (
        compute_fielding_records(deliveries)
        .filter("is_keeper")
        .withColumnRenamed("fielder", "player")
    )
    top_players = aggressive_batter_category(min_balls).top(
        compute_batting_stats(deliveries).join(keepers, "player"), n
    )
    return top_players.select(
        "player", "stumpings", "catches", "total_runs", "batting_strike_rate"
    )


def partnership_breakers(
    deliveries: DataFrame,
    min_runs: int = 50,
    min_balls: int = MIN_BALLS,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the ``n`` qualifying bowlers with the fewest balls bowled per partnership broken.

    Only partnerships of at least ``min_runs`` ended by a wicket credited to the bowler are counted,
    so run outs are excluded.
    """
    partnerships_broken = (
        compute_partnerships(deliveries, BOWLER_DISMISSALS)
        .filter(F.col("runs") >= min_runs)
        .groupBy(F.col("broken_by").alias("player"))
        .agg(F.count("*").alias("stands_broken"))
    )
    balls_bowled = F.col("total_balls_bowled")
    bowler_stats = (
        aggregate_bowling_totals(deliveries)
        .join(partnerships_broken, "player")
        .withColumn("balls_per_stand", balls_bowled / F.col("stands_broken"))
    )
    category = Category(
        "partnership_breakers", balls_bowled >= min_balls, minimise="balls_per_stand"
    )
    return category.top(bowler_stats, n).select(
        "player", balls_bowled, "stands_broken", "balls_per_stand"
    )


def pressure_bowlers(
    deliveries: DataFrame, min_balls: int = MIN_BALLS, n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` qualifying bowlers by dot-ball share, with their maiden counts.

    A maiden is an over in which one bowler delivers six or more distinct balls, all of them dots.
    Deliveries with a null in any of the over's key columns are excluded.
    """
    over_keys = ("bowler", *INNINGS_KEY, "over")
    balls, dots = F.col("balls"), F.col("dots")
    bowler_stats = (
        deliveries.filter(all_not_null(over_keys))
        .groupBy(*over_keys)
        .agg(
            metrics.balls().alias("balls"),
            F.count_if(is_dot()).alias("dots"),
            (F.count_distinct("ball") >= BALLS_PER_OVER).alias("is_full"),
        )
        .groupBy(F.col("bowler").alias("player"))
        .agg(
            F.sum(balls).alias("balls"),
            F.count_if(F.col("is_full") & (dots == balls)).alias("maidens"),
            (F.sum(dots) / F.sum(balls)).alias("dot_share"),
        )
    )
    return Category("pressure_bowlers", balls >= min_balls, maximise="dot_share").top(
        bowler_stats, n
    )


def chase_finishers(
    deliveries: DataFrame,
    required_rate_range: tuple[float, float] = (9, 18),
    min_balls: int = 100,
    n: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` qualifying batters by strike rate in the high-pressure overs of a chase.

    An over is high-pressure if the required run rate at its start is within ``required_rate_range``,
    meaning the target is difficult but still achievable.
    """
    over_keys = ["match_id", "over"]
    is_high_pressure = (F.col("runs_needed") / overs_left()).between(
        *required_rate_range
    )
    high_pressure_overs = (
        build_chase_situations(deliveries).filter(is_high_pressure).select(*over_keys)
    )
    chase_deliveries = deliveries.filter(
        (F.col("inning") == 2) & F.col("batsman").isNotNull()
    )
    batter_stats = (
        join_lookup(
            aggregate_batting_totals(chase_deliveries, over_keys),
            high_pressure_overs,
            over_keys,
            "left_semi",
        )
        .groupBy("player")
        .agg(
            F.sum("total_balls_faced").alias("balls"),
            F.sum("total_runs").alias("runs"),
            F.sum("total_boundary_runs").alias("boundary_runs"),
        )
        .fillna(0)
        .withColumn("strike_rate", metrics.batting_strike_rate("runs", "balls"))
    )
    category = Category(
        "chase_finishers", F.col("balls") >= min_balls, maximise="strike_rate"
    )
    return category.top(batter_stats, n)
