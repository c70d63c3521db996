"""Helpers for keying and looking up documents whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creasebook.llm.columns import coalesce_to_empty

# Composite key: rows with equal keys have the same id and the same text.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

_SIEVE_SLOTS = 1 << 23
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The default batch size is tens of megabytes, and an executor holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def key() -> list[Column]:
    return [doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), coalesce_to_empty("text").alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and ``text``, replacing null text with an empty string."""
    return docs.select(*key(), coalesce_to_empty("text").alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the key columns and a ``row`` struct holding all input columns.

    Nesting the caller's columns prevents name collisions with intermediate columns.
    """
    return docs.select(*key(), F.struct("*").alias("row"))


def fetch_packed_rows(
    keys_df: DataFrame, packed_df: DataFrame, on: Sequence[str] = DOC_KEY_COLUMNS
) -> DataFrame:
    """Join each row of ``keys_df`` to one matching packed ``row``, chosen deterministically.

    Duplicates in ``packed_df`` are dropped before the shuffle, and the join needs no second one.
    """
    join_key = F.struct(*on).alias("identity")
    window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked = packed_df.select(join_key, "row").withColumn(
        "copy", F.row_number().over(window)
    )
    joined = keys_df.select("*", join_key).join(ranked.filter("copy = 1"), "identity")
    return joined.drop("identity", "copy")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], rest: bool = False
) -> DataFrame:
    """Drop most rows of ``df`` that have no match in ``keys_df``, without shuffling ``df``.

    Keys are hashed into a fixed number of buckets and only the occupied buckets are broadcast, so
    the broadcast size is bounded regardless of the size of ``keys_df``. Matching rows are never
    dropped. If ``rest`` is true, return the dropped rows instead.
    """
    bucket = F.pmod(F.xxhash64(*on), F.lit(_SIEVE_SLOTS))
    occupied_buckets = keys_df.select(bucket.alias("occupied_slot")).distinct()
    join_type = "left_anti" if rest else "left_semi"
    return df.join(
        F.broadcast(occupied_buckets), bucket == F.col("occupied_slot"), join_type
    )
