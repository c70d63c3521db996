"""Expected runs for an average batter in each match situation, used to benchmark real batters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null, in_regular_play, phase
from creasebook.models.evaluation import (
    PREDICTION_DECIMALS,
    EvaluatedPredictions,
    compute_held_out_error,
)
from creasebook.models.scoring_level import ScoringLevels
from creasebook.operators.enrich import with_match_columns
from creasebook.operators.joins import join_lookup
from creasebook.operators.wickets import with_wickets_down
from creasebook.players.profiles import get_latest_seasons
from creasebook.sources.scratch import materialize

_SITUATION_COLUMNS = ("inning", "over", "wickets_down", "match_venue")

# Grouping keys of the multiplicative factors. Each is fitted to the residual of the previous ones.
_FACTOR_KEYS = (("over",), ("inning", "over", "wickets_down"), ("match_venue",))


def expected_runs(
    deliveries: DataFrame, matches: DataFrame, prior_runs: float = 300
) -> EvaluatedPredictions:
    """Return actual and expected runs per batter and phase for the latest season.

    The model starts from the league's projected scoring rate and adjusts it for the over, wickets
    down and venue. It is trained on earlier seasons only and does not use batter identity. Each
    factor is shrunk towards 1 by adding ``prior_runs`` to both its actual and expected runs.
    """
    is_valid = in_regular_play() & all_not_null(["batsman", "batsman_runs"])
    held_out_season = max(
        get_latest_seasons(deliveries.filter(is_valid), matches, 1), default=0
    )
    is_held_out = F.col("season") == held_out_season

    batter_runs = F.col("batsman_runs").cast("double")
    # Only held-out rows keep the batter, so training rows aggregate to one per season and situation.
    situations = materialize(
        with_match_columns(
            with_wickets_down(deliveries), matches, "season", "match_venue"
        )
        .filter(is_valid & F.col("season").isNotNull())
        .groupBy(
            "season",
            *_SITUATION_COLUMNS,
            F.when(is_held_out, F.col("batsman")).alias("batsman"),
        )
        .agg(
            metrics.balls().alias("balls"),
            metrics.runs_scored().alias("runs"),
            F.sum(batter_runs * batter_runs).alias("squares"),
        ),
        "situations",
    )

    train_levels = ScoringLevels.of(situations.filter(~is_held_out))
    base_rate = F.greatest(
        F.coalesce(
            train_levels.by_season(), F.lit(train_levels.projected(held_out_season))
        ),
        F.lit(0.0),
    )
    rates_df = situations.withColumn("rate", base_rate)
    for keys in _FACTOR_KEYS:
        rates_df = _adjust_rate(rates_df, ~is_held_out, keys, prior_runs)
    held_out_df = rates_df.filter(is_held_out)

    expected = F.round(F.sum(F.col("balls") * F.col("rate")), PREDICTION_DECIMALS)
    comparison = held_out_df.groupBy("batsman", phase().alias("phase")).agg(
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        expected.alias("expected_runs"),
    )
    losses = _sum_squared_errors(F.col("rate")), _sum_squared_errors(
        F.lit(train_levels.overall())
    )
    error = compute_held_out_error(
        f"runs per ball of {held_out_season}", held_out_df, *losses, F.col("balls")
    )
    return EvaluatedPredictions(comparison, error)


def _adjust_rate(
    situations: DataFrame, is_train: Column, keys: Sequence[str], prior_runs: float
) -> DataFrame:
    """Scale ``rate`` by actual over expected runs of the training cells with the same ``keys``."""
    actual = F.greatest(F.sum("runs"), F.lit(0))
    expected = F.sum(F.col("balls") * F.col("rate"))
    factor = ((actual + prior_runs) / (expected + prior_runs)).alias("factor")
    factors = materialize(
        situations.filter(is_train).groupBy(*keys).agg(factor), "run-factors"
    )
    rate = F.col("rate") * F.coalesce("factor", F.lit(1.0))
    return (
        join_lookup(situations, factors, keys).withColumn("rate", rate).drop("factor")
    )


def _sum_squared_errors(rate: Column) -> Column:
    """Compute an aggregated row's total per-ball squared error from its sum of squares."""
    return F.col("squares") - 2 * rate * F.col("runs") + F.col("balls") * rate * rate
