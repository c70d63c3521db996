"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing here deletes anything, because results stay lazy and may read their intermediate tables at
any later time. Give the folder the same expiry rule as any other checkpoint folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creasebook.session import get_shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, prefixed with ``label`` to identify its contents."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame that reads them back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    Spark accurate size statistics, which it uses to decide whether to broadcast the result in a join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
