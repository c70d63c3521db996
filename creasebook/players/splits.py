"""Player statistics split by innings phase and by opponent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import in_regular_play, phase
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize


def _batting_aggregates(runs_col: str) -> list[Column]:
    return [
        metrics.balls().alias("balls"),
        metrics.sum_or_zero(runs_col).alias("runs"),
        metrics.dismissals().alias("dismissals"),
    ]


def phase_splits(deliveries: DataFrame) -> DataFrame:
    """Aggregate each player's batting and bowling in the powerplay, middle and death overs.

    ``rate_index`` is the player's runs per ball divided by the overall rate for that discipline and
    phase, so above 1 is good for a batter and below 1 is good for a bowler.
    """

    def aggregate_by_phase(
        discipline: str, player_col: str, runs_col: str
    ) -> DataFrame:
        return (
            deliveries.filter(in_regular_play())
            .groupBy(F.col(player_col).alias("player"), phase().alias("phase"))
            .agg(*_batting_aggregates(runs_col))
            .withColumn("discipline", F.lit(discipline))
        )

    batting = aggregate_by_phase("batting", "batsman", "batsman_runs")
    bowling = aggregate_by_phase("bowling", "bowler", "total_runs")
    splits = materialize(batting.union(bowling), "phase-splits")
    # Safe to broadcast: two disciplines by three phases gives at most six rows.
    overall_rates = F.broadcast(
        splits.groupBy("discipline", "phase").agg(
            (F.sum("runs") / F.sum("balls")).alias("rate")
        )
    )
    return (
        splits.filter(F.col("player").isNotNull())
        .join(overall_rates, ["discipline", "phase"])
        .withColumn("rate_index", F.try_divide(F.col("runs") / F.col("balls"), "rate"))
        .select(
            "player", "discipline", "phase", "balls", "runs", "dismissals", "rate_index"
        )
    )


def compute_matchups(deliveries: DataFrame) -> DataFrame:
    """Compute each batter's record per bowler, with their strike rate against all other bowlers."""
    balls_faced = deliveries.filter(F.col("batsman").isNotNull())
    matchups = (
        balls_faced.filter(F.col("bowler").isNotNull())
        .groupBy("batsman", "bowler")
        .agg(*_batting_aggregates("batsman_runs"))
    )
    career_totals = balls_faced.groupBy("batsman").agg(
        metrics.balls().alias("career_balls"),
        metrics.sum_or_zero("batsman_runs").alias("career_runs"),
    )
    other_strike_rate = metrics.batting_strike_rate(
        F.col("career_runs") - F.col("runs"), F.col("career_balls") - F.col("balls")
    )
    return join_lookup(matchups, career_totals, ["batsman"]).select(
        *matchups.columns,
        metrics.batting_strike_rate("runs", "balls").alias("strike_rate"),
        other_strike_rate.alias("other_strike_rate"),
    )
