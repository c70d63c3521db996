"""Bootstrap confidence intervals for strike rates, to show which differences are significant."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.operators.totals import aggregate_batting_innings
from creasebook.thresholds import MIN_BALLS


def estimate_strike_rate_intervals(
    deliveries: DataFrame,
    confidence: float = 0.9,
    min_innings: int = 10,
    min_balls: int = MIN_BALLS,
    n_resamples: int = 1000,
) -> DataFrame:
    """Return each qualifying batter's strike rate with ``low`` and ``high`` bootstrap bounds.

    Whole innings are resampled. Each career is first aggregated into a histogram of (runs, balls)
    pairs. Only a few thousand distinct pairs exist, so the histogram stays small for any number of
    innings, and one multinomial draw from it is equivalent to one bootstrap resample. Draws are
    seeded with a hash of the batter's name.
    """
    frequency = F.col("times")
    histograms = (
        aggregate_batting_innings(deliveries)
        .groupBy("batsman", "runs", "balls")
        .agg(F.count("*").alias("times"))
        .groupBy("batsman")
        .agg(
            F.sum(frequency).alias("innings"),
            F.sum(frequency * F.col("runs")).alias("career_runs"),
            F.sum(frequency * F.col("balls")).alias("career_balls"),
            F.sort_array(F.collect_list(F.array("runs", "balls", "times"))).alias(
                "tally"
            ),
        )
        .where((F.col("innings") >= min_innings) & (F.col("career_balls") >= min_balls))
    )
    bounds = _make_bootstrap_udf(confidence, n_resamples)(
        F.xxhash64("batsman"), F.flatten("tally")
    )
    # The histograms are small but slow to resample, so avoid coalescing them into a few partitions.
    n_partitions = deliveries.sparkSession.sparkContext.defaultParallelism
    resampled = histograms.repartition(n_partitions, F.xxhash64("batsman")).withColumn(
        "bounds", bounds
    )
    return resampled.select(
        "batsman",
        "innings",
        metrics.batting_strike_rate("career_runs", "career_balls").alias("strike_rate"),
        "bounds.*",
    )


def _make_bootstrap_udf(
    confidence: float, n_resamples: int
) -> Callable[[Column, Column], Column]:
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(seed: int, histogram: np.ndarray) -> np.ndarray:
        runs, balls, counts = histogram.reshape(-1, 3).T
        rng = np.random.default_rng(int(seed) % 2**64)
        draws = rng.multinomial(counts.sum(), counts / counts.sum(), size=n_resamples)
        return np.quantile(100 * (draws @ runs) / (draws @ balls), quantiles)

    @F.pandas_udf("low double, high double")
    def intervals(seeds: pd.Series, histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(bootstrap_interval, seeds, histograms), columns=["low", "high"]
        )

    return intervals
