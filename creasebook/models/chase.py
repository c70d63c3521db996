"""Win probability model for the chasing team at the start of each over."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import WICKETS_PER_INNINGS
from creasebook.models.evaluation import (
    PREDICTION_DECIMALS,
    EvaluatedPredictions,
    compute_held_out_error,
    squared_error,
)
from creasebook.operators.chases import build_chase_situations, overs_left
from creasebook.operators.enrich import filter_to_dated_matches
from creasebook.sources.scratch import materialize

# Cap the required rate at six sixes per over. Any chase above that is treated as equally lost.
_MAX_RUNS_PER_OVER = 36


def chase_win_probability(
    deliveries: DataFrame, matches: DataFrame
) -> EvaluatedPredictions:
    """Predict ``win_probability`` before each over of the latest season's chases.

    The model is a logistic regression trained on chases from earlier seasons. Labels are derived
    from the runs scored in each chase; the recorded match result is never read.
    """
    situations = materialize(
        filter_to_dated_matches(build_chase_situations(deliveries), matches), "chases"
    )
    held_out_season = situations.agg(F.max("season")).first()[0] or 0
    train_df = situations.filter(F.col("season") < held_out_season)
    label = F.col("chase_won").cast("double")

    n_examples, n_wins = train_df.agg(F.count("*"), F.count_if("chase_won")).first()
    base_rate = (n_wins + 1) / (n_examples + 2)
    probability = (
        _fit_win_probability(train_df, label)
        if 0 < n_wins < n_examples
        else F.lit(base_rate)
    )

    predictions = (
        situations.filter(F.col("season") == held_out_season)
        .drop("match_date", "season")
        .withColumn("win_probability", F.round(probability, PREDICTION_DECIMALS))
    )
    losses = squared_error(label, F.col("win_probability")), squared_error(
        label, base_rate
    )
    return EvaluatedPredictions(
        predictions,
        compute_held_out_error(f"chases of {held_out_season}", predictions, *losses),
    )


def _feature_columns() -> list[Column]:
    """Return features in which the log odds of winning are approximately linear.

    The mean of the remaining runs scales with the overs left, and their standard deviation scales
    with the square root of the overs left.
    """
    runs_needed = F.least(
        F.greatest("runs_needed", F.lit(0)), overs_left() * _MAX_RUNS_PER_OVER
    )
    wicket_fraction = (
        F.least("wickets_down", F.lit(WICKETS_PER_INNINGS)) / WICKETS_PER_INNINGS
    )
    sqrt_overs = F.sqrt(overs_left())
    return [
        runs_needed / sqrt_overs,
        sqrt_overs,
        wicket_fraction * sqrt_overs,
        wicket_fraction * wicket_fraction * sqrt_overs,
        wicket_fraction,
    ]


def _fit_win_probability(train_df: DataFrame, label: Column) -> Column:
    features = _feature_columns()
    examples = train_df.select(array_to_vector(F.array(*features)), label).toDF(
        "features", "label"
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
    log_odds = sum(
        (float(w) * x for w, x in zip(model.coefficients, features)), model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))
