"""Like-for-like replacements for unavailable batters, found by nearest-neighbour search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.operators.neighbours import find_nearest_neighbours
from creasebook.players.batting import STYLE_SHARES, styles
from creasebook.sources.scratch import materialize
from creasebook.thresholds import MIN_BALLS


def find_replacement_batters(
    deliveries: DataFrame,
    unavailable_players: DataFrame,
    min_balls: int = MIN_BALLS,
    n: int = 3,
) -> DataFrame:
    """Find the ``n`` available batters closest in style to each qualifying unavailable batter."""
    unavailable_flags = unavailable_players.select(
        F.col("player").alias("batsman"), F.lit(True).alias("is_listed")
    )
    batters = materialize(
        styles(deliveries, min_balls).join(
            unavailable_flags.distinct(), "batsman", "left"
        ),
        "batters",
    )
    unavailable_batters = batters.filter("is_listed").select(
        F.col("batsman").alias("seeker"), "point"
    )
    available_batters = batters.filter(F.col("is_listed").isNull()).select(
        F.col("batsman").alias("neighbour"), "point"
    )
    neighbours = find_nearest_neighbours(
        unavailable_batters, available_batters, len(STYLE_SHARES), n
    )
    return neighbours.withColumnsRenamed(
        {"seeker": "player", "neighbour": "replacement"}
    )
