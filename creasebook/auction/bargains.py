"""Value picks: players on the Pareto frontier of price and performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.auction.categories import (
    aggressive_batter_category,
    economical_bowler_category,
)
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import with_running_maxima
from creasebook.operators.totals import compute_batting_stats, compute_bowling_stats
from creasebook.players.profiles import filter_available_players, has_valid_price
from creasebook.sources.scratch import materialize
from creasebook.thresholds import MIN_BALLS


def find_value_picks(
    deliveries: DataFrame,
    player_values: DataFrame,
    unavailable_players: DataFrame,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Return the available, priced players who are Pareto-optimal on price and performance.

    Batters are compared on strike rate and bowlers on economy rate. Avoids pairwise comparisons: a
    price is on the frontier if its best player outperforms the best at every lower price.
    """
    available_players = filter_available_players(
        player_values.filter(has_valid_price()), unavailable_players
    )
    performances = _compute_performance_metrics(deliveries, min_balls)
    candidates = materialize(performances.join(available_players, "player"), "offers")

    best_by_price = candidates.groupBy("discipline", "auction_value").agg(
        F.max("merit").alias("merit")
    )
    comparison_key = F.struct("merit", (-F.col("auction_value")).alias("saving"))
    frontier = with_running_maxima(
        best_by_price,
        ["discipline"],
        ["auction_value"],
        {"best_appeal": comparison_key},
    ).filter(F.col("best_appeal") == comparison_key)

    pareto_optimal = join_lookup(
        candidates, frontier, ["discipline", "auction_value", "merit"], "left_semi"
    )
    return pareto_optimal.select(
        "discipline", "player", "auction_value", "metric_value"
    )


def _compute_performance_metrics(deliveries: DataFrame, min_balls: int) -> DataFrame:
    """Compute each qualifying player's ``metric_value`` and ``merit`` (signed so higher is better)."""
    strike_rate = F.coalesce("batting_strike_rate", F.lit(0.0))
    economy = F.coalesce("economy_rate", F.lit(0.0))
    batters = compute_batting_stats(deliveries).filter(
        aggressive_batter_category(min_balls).qualifies
    )
    bowlers = compute_bowling_stats(deliveries).filter(
        economical_bowler_category(min_balls).qualifies
    )
    return (
        batters.select(F.lit("batting"), "player", strike_rate, strike_rate)
        .union(bowlers.select(F.lit("bowling"), "player", economy, -economy))
        .toDF("discipline", "player", "metric_value", "merit")
    )
