"""Skew-tolerant top-N, row numbers, ranks and running totals that split large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def desc_nulls_first(column: str) -> Column:
    """Sort descending with null as the largest value, so a batter who was never out comes first."""
    return F.desc_nulls_first(column)


def asc_nulls_last(column: str) -> Column:
    """Sort ascending with null as the largest value, so a bowler without a wicket comes last."""
    return F.asc_nulls_last(column)


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``rank``.

    Spark pushes the limit below the shuffle, so each task emits at most ``n`` rows per group. This
    applies only up to a configured threshold; a larger ``n`` uses range-partitioned row numbering.
    """
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= pushdown_threshold:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = rows.withColumn("rank", row_number)
    else:
        ranked = with_row_number(rows, group, order, "rank")
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties."""
    return with_running_sums(rows, group, order, {output_col: F.lit(1)})


def with_preceding_row_count(
    rows: DataFrame, group: Sequence[str], sort_key: str, output_col: str = "rows_ahead"
) -> DataFrame:
    """Add the number of rows in the same group with a strictly lower ``sort_key``; nulls sort last.

    Rows are aggregated by key before sorting, so large ties do not cause skew. ``rows`` is scanned
    twice and should be cheap to read.
    """
    key_counts = rows.groupBy(*group, sort_key).agg(F.count("*").alias("_tied"))
    running_counts = with_running_sums(
        key_counts, group, [asc_nulls_last(sort_key)], {output_col: F.col("_tied")}
    )
    preceding_counts = running_counts.select(
        *group, sort_key, (F.col(output_col) - F.col("_tied")).alias(output_col)
    )
    return join_lookup(rows, preceding_counts, [*group, sort_key])


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each non-null value within its group, including the current row."""
    return _with_running_aggregate(
        rows,
        group,
        order,
        values,
        F.sum,
        lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def with_running_maxima(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running maximum of each value within its group, including the current row."""
    return _with_running_aggregate(rows, group, order, values, F.max, F.greatest)


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate as a parallel prefix scan.

    Rows are range-partitioned evenly, regardless of group size. Each partition is scanned
    independently, then combined with its group's carry from the preceding partitions. The
    partitions are materialized first because their boundaries come from sampling and would change
    if Spark recomputed them.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    carry_cols = {name: f"_carried_{name}" for name in values}
    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        partitioned.groupBy(*group, "_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *group,
            "_slice",
            (F.row_number().over(group_window) > 1).alias("_continues"),
            *(
                aggregate(F.col(name)).over(preceding_window).alias(carry_cols[name])
                for name in values
            ),
        )
        .filter("_continues")
        .drop("_continues")
    )
    running_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        name: combine(aggregate(value).over(running_window), F.col(carry_cols[name]))
        for name, value in values.items()
    }
    # Only a partition's first group can have a carry, so this broadcasts at most one row for each.
    with_carry = join_lookup(partitioned, F.broadcast(carries), [*group, "_slice"])
    return with_carry.withColumns(running_exprs).drop("_slice", *carry_cols.values())


def with_rolling_sums(
    rows: DataFrame,
    group: Sequence[str],
    position_col: str,
    window_size: int,
    values: Mapping[str, Column],
    block_rows: int = 4096,
) -> DataFrame:
    """Add each value's rolling sum over the current row and the ``window_size - 1`` preceding rows.

    ``position_col`` must number each group's rows without gaps. Large groups are split into blocks,
    and each block's trailing rows are replicated into the next block to complete its first windows.
    """
    block_size = F.lit(max(block_rows, window_size))
    row_block = F.call_function("div", F.col(position_col), block_size)
    last_block = F.call_function(
        "div", F.col(position_col) + (window_size - 1), block_size
    )
    rolling_window = (
        Window.partitionBy(*group, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        rows.withColumn("_block", F.explode(F.sequence(row_block, last_block)))
        .withColumns(
            {name: F.sum(value).over(rolling_window) for name, value in values.items()}
        )
        .filter(F.col("_block") == row_block)
        .drop("_block")
    )
