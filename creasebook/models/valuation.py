"""Estimate each player's fair auction value from the market values of other players."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.concurrency import run_concurrently
from creasebook.models.evaluation import (
    PREDICTION_DECIMALS,
    EvaluatedPredictions,
    compute_held_out_error,
    squared_error,
)
from creasebook.operators.totals import compute_player_stats
from creasebook.players.profiles import has_valid_price, with_auction_value
from creasebook.sources.scratch import materialize
from creasebook.thresholds import (
    BASE_PRICE,
    ORDINARY_RUNS_PER_BALL,
    ORDINARY_WICKETS_PER_BALL,
    RUNS_PER_WICKET,
)

# Rates are smoothed with this many average balls, shrinking small samples towards the prior rate.
_PRIOR_BALLS = 100

# Bound on the log estimate's magnitude, so that its exponential is a positive, finite double.
_LOG_LIMIT = 700.0


def fit_auction_value_model(
    deliveries: DataFrame,
    player_values: DataFrame,
    num_folds: int = 5,
    min_labelled: int = 10,
) -> EvaluatedPredictions:
    """Predict each player's ``estimated_value`` and return it with the listed ``auction_value``.

    The model is a ridge regression of log value on batting and bowling volume and rates. Players
    are hashed by name into ``num_folds`` folds and predictions are out-of-fold, so a player's own
    value never leaks into their estimate. Estimates are null if there are fewer than
    ``min_labelled`` valid labels.
    """
    features = _feature_columns()
    players = materialize(
        with_auction_value(
            compute_player_stats(deliveries, exclude_na=True), player_values
        ).select(
            "player",
            "auction_value",
            F.when(has_valid_price(), F.ln("auction_value")).alias("label"),
            F.array(*features).alias("features"),
            F.pmod(F.xxhash64("player"), F.lit(num_folds)).cast("int").alias("fold"),
        ),
        "player-features",
    )
    labelled = players.filter(F.col("label").isNotNull())
    fold_size_exprs = (F.count_if(F.col("fold") == fold) for fold in range(num_folds))
    mean_label, *fold_sizes = labelled.agg(F.avg("label"), *fold_size_exprs).first()

    def fit_excluding_fold(fold: int) -> list[float]:
        """Train on the other folds and return the intercept followed by the feature weights."""
        if fold_sizes[fold] == sum(fold_sizes):
            return [math.log(BASE_PRICE)] + [0.0] * len(features)
        other_folds = labelled.filter(F.col("fold") != fold)
        train_df = other_folds.select(
            "label", array_to_vector("features").alias("features")
        )
        model = LinearRegression(regParam=0.01, solver="normal").fit(train_df)
        return [model.intercept, *map(float, model.coefficients)]

    log_estimate = F.lit(None).cast("double")
    if sum(fold_sizes) >= min_labelled:
        fold_weights = run_concurrently(
            players.sparkSession, fit_excluding_fold, range(num_folds)
        )
        weights = F.lit(fold_weights)[F.col("fold")]
        terms = (weights[i + 1] * F.col("features")[i] for i in range(len(features)))
        clipped = F.least(
            F.greatest(sum(terms, weights[0]), F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT)
        )
        log_estimate = F.round(clipped, PREDICTION_DECIMALS)

    label = F.col("label")
    losses = squared_error(label, log_estimate), squared_error(label, mean_label or 0.0)
    return EvaluatedPredictions(
        players.select(
            "player", "auction_value", F.exp(log_estimate).alias("estimated_value")
        ),
        compute_held_out_error("logarithm of the auction value", labelled, *losses),
    )


def _feature_columns() -> list[Column]:
    def non_negative(column: str) -> Column:
        return F.greatest(column, F.lit(0))

    def smoothed_log_rate(count: Column, balls: Column, prior_rate: float) -> Column:
        return F.ln((count + prior_rate * _PRIOR_BALLS) / (balls + _PRIOR_BALLS))

    balls_faced = non_negative("total_balls_faced")
    balls_bowled = non_negative("total_balls_bowled")
    runs = non_negative("total_runs")
    wickets = non_negative("total_wickets")
    return [
        F.log1p(balls_faced),
        F.log1p(balls_bowled),
        F.log1p(balls_faced + balls_bowled),
        F.log1p((runs + RUNS_PER_WICKET * wickets) / _PRIOR_BALLS),
        smoothed_log_rate(runs, balls_faced, ORDINARY_RUNS_PER_BALL),
        smoothed_log_rate(non_negative("outs"), balls_faced, ORDINARY_WICKETS_PER_BALL),
        smoothed_log_rate(
            non_negative("total_runs_conceded"), balls_bowled, ORDINARY_RUNS_PER_BALL
        ),
        smoothed_log_rate(wickets, balls_bowled, ORDINARY_WICKETS_PER_BALL),
    ]
