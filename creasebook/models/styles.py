"""K-means clustering of batting styles, as a check on the rule-based auction categories.

Each iteration is a single aggregation shared by all restarts. Initial centroids are sampled using a
hash of the batter's name and all sums use integers, so the result does not depend on partitioning.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.players.batting import STYLE_SHARES, styles
from creasebook.thresholds import MIN_BALLS

# Coordinates are fixed-point integers with this many units per standard deviation.
_FIXED_POINT_SCALE = 1e6
_MAX_ITERATIONS = 100


def cluster_batting_styles(
    deliveries: DataFrame,
    k: int = 3,
    min_balls: int = MIN_BALLS,
    restarts: int = 4,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each qualifying batter's shares of dots, fours, sixes and outs, and k-means ``style``.

    Styles are numbered from 0 in ascending order of boundary share. The restart with the lowest
    inertia is selected once its centroids move by at most ``tolerance`` standard deviations.
    """
    scaled_point = F.transform(
        "point", lambda z: F.round(z * _FIXED_POINT_SCALE).cast("long")
    )
    batters = styles(deliveries, min_balls).withColumn("point", scaled_point)
    if batters.isEmpty():
        return batters.select("batsman", *STYLE_SHARES, F.lit(0).alias("style"))

    centroids = _init_centroids(batters, k, restarts)
    for _ in range(_MAX_ITERATIONS):
        previous, (centroids, best) = centroids, _update_centroids(batters, centroids)
        if (
            np.abs(centroids[best] - previous[best]).max()
            <= tolerance * _FIXED_POINT_SCALE
        ):
            break

    four_idx = STYLE_SHARES.index("four_share")
    six_idx = STYLE_SHARES.index("six_share")
    distinct = np.unique(centroids[best], axis=0)
    sorted_centroids = distinct[
        np.argsort(distinct[:, four_idx] + distinct[:, six_idx], kind="stable")
    ]
    return batters.select(
        "batsman",
        *STYLE_SHARES,
        _nearest_centroid(_array_literal(sorted_centroids)).alias("style")
    )


def _array_literal(values: np.ndarray) -> Column:
    depth = values.ndim
    schema = "array<" * depth + "double" + ">" * depth
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)


def _squared_distances(centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroids, squared_distance)


def _nearest_centroid(centroids: Column) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _init_centroids(batters: DataFrame, k: int, restarts: int) -> np.ndarray:
    """Choose initial centroids with k-means++, using exponential keys for the weighted sampling."""
    centroids = np.zeros((restarts, 0, len(STYLE_SHARES)))
    for i in range(k):
        uniform = (
            F.pmod(F.xxhash64("batsman", "restart", F.lit(i)), F.lit(2**40)) + 1
        ) / 2**40
        weight = F.coalesce(
            F.array_min(_squared_distances(F.col("centres"))), F.lit(1.0)
        )
        sample_key = F.coalesce(
            F.try_divide(-F.log(uniform), weight), F.lit(float("inf"))
        )
        samples = (
            batters.select(
                "*", F.posexplode(_array_literal(centroids)).alias("restart", "centres")
            )
            .groupBy("restart")
            .agg(F.min_by("point", F.struct(sample_key, "batsman")))
        )
        new_centroids = [[point] for _, point in sorted(samples.collect())]
        centroids = np.concatenate([centroids, new_centroids], axis=1)
    return centroids


def _update_centroids(
    batters: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the updated cluster means and the index of the restart with the lowest inertia."""
    cluster_totals = (
        batters.select(
            "point", F.posexplode(_array_literal(centroids)).alias("restart", "centres")
        )
        .withColumn("style", _nearest_centroid(F.col("centres")))
        .groupBy("restart", "style")
        .agg(
            F.count("*"),
            *(F.sum(F.col("point")[axis]) for axis in range(len(STYLE_SHARES)))
        )
    )
    means = centroids.copy()
    explained_sum_squares = np.zeros(len(centroids))
    for restart, style, count, *sums in sorted(cluster_totals.collect()):
        means[restart, style] = np.array(sums) / count
        explained_sum_squares[restart] += count * np.square(means[restart, style]).sum()
    return means, int(explained_sum_squares.argmax())
