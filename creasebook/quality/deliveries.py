"""Row-level validation and deduplication of deliveries."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import (
    LAST_OVER,
    all_not_null,
    is_dismissal,
    is_valid_name,
)
from creasebook.operators.joins import BitmapSplit, join_lookup, split_by_key_bitmap
from creasebook.schemas import BALL_KEY, INNINGS_KEY
from creasebook.sources.warehouse import SaveMode, StoredTable


def get_validation_rules() -> dict[str, Column]:
    """Return the validation predicates by rule name. A null result counts as a failure."""
    batsman_runs = F.col("batsman_runs").cast("long")
    extra_runs = F.col("extra_runs")
    return {
        "position": F.col("match_id").isNotNull()
        & (F.col("inning") >= 1)
        & F.col("over").between(0, LAST_OVER)
        & (F.col("ball") >= 1),
        "players": is_valid_name("batsman")
        & is_valid_name("bowler")
        & ~F.col("batsman").eqNullSafe(F.col("non_striker")),
        "runs": (batsman_runs >= 0)
        & (extra_runs >= 0)
        & (F.col("total_runs") == batsman_runs + extra_runs),
        "wicket": F.col("is_wicket") == is_dismissal().cast("int"),
    }


def passes_all_rules() -> Column:
    """Return a predicate that is true when a delivery passes every rule; never null."""
    return reduce(and_, get_validation_rules().values()).eqNullSafe(True)


def with_failed_rules(deliveries: DataFrame) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list that is empty for a valid delivery."""
    failures = [
        F.when(predicate, None).otherwise(name)
        for name, predicate in get_validation_rules().items()
    ]
    return deliveries.withColumn("failed_rules", F.array_join(F.array(*failures), ","))


def quarantine_invalid_deliveries(
    deliveries: DataFrame,
    clean_table: StoredTable,
    quarantine_table: StoredTable,
    mode: SaveMode = "error",
) -> None:
    """Write valid deliveries to ``clean_table`` and quarantine the rest with ``failed_rules``.

    ``mode`` applies to the clean table, which is written last, so an interrupted run can be retried.
    """
    if clean_table.should_write(mode):
        is_valid = passes_all_rules()
        quarantine_table.write(
            with_failed_rules(deliveries.filter(~is_valid)), "overwrite"
        )
        clean_table.write(deliveries.filter(is_valid), mode)


def split_duplicate_candidates(deliveries: DataFrame) -> BitmapSplit:
    """Split deliveries into duplicate candidates and rows whose ball key is known to be unique.

    Candidates are whole overs with more rows than distinct ball numbers. Finding them shuffles only
    a count and a bitmask per over.
    """
    over_key = (*INNINGS_KEY, "over")
    ball_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.zeroifnull("ball"))
    has_repeat = F.count("*") > F.bit_count(F.bit_or(ball_bit))
    overs = deliveries.groupBy(*over_key).agg(has_repeat.alias("has_repeat"))
    return split_by_key_bitmap(deliveries, overs.filter("has_repeat"), over_key)


def deduplicate(deliveries: DataFrame) -> DataFrame:
    """Remove exact duplicates, recording each row's original count in ``copies``.

    ``is_conflict`` flags rows that share a ball key but differ in other columns. All are kept, as
    there is no way to tell which is correct. Only rows from overs with a repeated ball are shuffled
    and compared.
    """
    candidates, unique_rows = split_duplicate_candidates(deliveries)
    distinct_rows = candidates.groupBy(*deliveries.columns).agg(
        F.count("*").alias("copies")
    )
    # Expressing the check in terms of ``copies`` lets both sides of the join reuse one shuffle.
    conflicting_keys = (
        distinct_rows.groupBy(*BALL_KEY)
        .agg((F.sum("copies") > F.max("copies")).alias("is_conflict"))
        .filter("is_conflict")
    )
    is_conflict = all_not_null([*BALL_KEY, "is_conflict"])
    deduplicated = join_lookup(distinct_rows, conflicting_keys, BALL_KEY).withColumn(
        "is_conflict", is_conflict
    )
    unique_row_defaults = {"copies": F.lit(1).cast("long"), "is_conflict": F.lit(False)}
    return unique_rows.withColumns(unique_row_defaults).unionByName(deduplicated)
