"""Helpers for previewing and profiling a table after loading it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import NA
from creasebook.operators.enrich import with_season


def preview(
    df: DataFrame, n: int = 5, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``n`` arbitrary rows for manual inspection."""
    return df.select(*(columns or df.columns)).limit(n)


def preview_seasons(
    deliveries: DataFrame, matches: DataFrame, n: int = 10
) -> DataFrame:
    """Return up to ``n`` arbitrary deliveries with their assigned season.

    The sample is collected to the driver first, which reads only as many input splits as needed.
    Inside a join, the limit would launch a task for every split of the table.
    """
    sample = preview(deliveries, n, ["match_id", "inning", "batsman", "bowler"])
    arrow_table = sample.toArrow()
    sample_matches = matches.filter(
        F.col("match_id").isin(arrow_table["match_id"].to_pylist())
    )
    return with_season(
        sample.sparkSession.createDataFrame(arrow_table, sample.schema), sample_matches
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and 'NA' strings in each column in a single pass."""
    row_count = F.count("*")
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("null_count"),
            F.count_if(F.col(name) == NA if dtype == "string" else F.lit(False)).alias(
                "na_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_profiles).alias("profiles")).select(
        F.inline("profiles")
    )
