"""Helpers for evaluating model predictions on held-out data."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.sources.warehouse import Warehouse

HELD_OUT_ERROR_TABLE = "held_out_error"

# Floating-point sums vary slightly with task order, so round predictions to keep them reproducible.
PREDICTION_DECIMALS = 6


@dataclass(frozen=True)
class HeldOutError:
    """RMSE of a model and of a constant baseline; both are None if there are no examples."""

    subject: str
    examples: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class EvaluatedPredictions:
    predictions: DataFrame
    error: HeldOutError

    def reported_in(self, warehouse: Warehouse) -> DataFrame:
        """Write the error metrics to a single-row table, print them and return the predictions."""
        table = warehouse[HELD_OUT_ERROR_TABLE]
        metrics_df = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.error.subject).alias("subject"),
            F.lit(self.error.examples).cast("long").alias("examples"),
            F.lit(self.error.model).cast("double").alias("model_rmse"),
            F.lit(self.error.baseline).cast("double").alias("baseline_rmse"),
        )
        table.write(metrics_df, "overwrite")
        print(f"{self.error}, stored in {table}")
        return self.predictions


def compute_held_out_error(
    subject: str,
    df: DataFrame,
    model_loss: Column,
    baseline_loss: Column,
    example_count: Column | None = None,
) -> HeldOutError:
    """Compute the model and baseline RMSE from the squared errors in ``df``.

    Each row represents one example, or ``example_count`` examples if given.
    """
    weight = F.lit(1) if example_count is None else example_count
    count, *losses = df.agg(
        F.sum(weight), F.sum(model_loss), F.sum(baseline_loss)
    ).first()
    rmses = (
        None if loss is None else math.sqrt(max(loss, 0) / count) for loss in losses
    )
    return HeldOutError(subject, count or 0, *rmses)


def squared_error(actual: Column, predicted: Column | float) -> Column:
    return F.pow(actual - predicted, 2)
