"""Skew-tolerant many-to-one joins and bitmap pre-filtering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_MATCH_COLUMN = "_among_keys"

# Maximum number of 64-bit words that ``split_by_key_bitmap`` broadcasts, regardless of key count.
_SIEVE_WORDS = 2**21


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` with null-safe equality, tolerating skewed keys.

    Spark broadcasts ``lookup_df`` only if it is under the session's broadcast threshold. Otherwise
    it shuffles, and adaptive query execution splits skewed partitions of ``df`` across tasks.

    That split requires the join to introduce both shuffles itself. A plain equi-join would reuse
    the partitioning of a ``lookup_df`` just aggregated on the same key, sending the whole hot key
    to one task. A null-safe join hashes differently, so it always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class BitmapSplit:
    """Rows flagged in ``KEY_MATCH_COLUMN``: true or false if membership is certain, otherwise null.

    Unpacks into possible matches and definite non-matches. Each of these scans the full input
    separately, whereas ``marked`` provides both in a single pass.
    """

    marked: DataFrame

    def __getitem__(self, index: int) -> DataFrame:
        might_match = F.coalesce(KEY_MATCH_COLUMN, F.lit(True))
        return self.marked.filter((might_match, ~might_match)[index]).drop(
            KEY_MATCH_COLUMN
        )


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> BitmapSplit:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that do not.

    Each key sets one bit in a fixed-size bitmap, like a single-hash Bloom filter, and matching is
    null-safe. There are no false negatives. The false positive rate is under 1% per million keys,
    so possible matches still need an exact check.

    If ``keys`` has a single column, each bitmap word is broadcast with its minimum key instead of
    its index. Rows with those keys are definite matches and need no exact check.
    """

    def hash_to_word_and_mask(columns: Sequence[str]) -> tuple[Column, Column]:
        key_types = (df.schema[key].dataType for key in on)
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in zip(columns, key_types))
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftright(key_hash, 6).bitwiseAND(_SIEVE_WORDS - 1), mask

    word_index, mask = hash_to_word_and_mask(on)
    keys_by_word = keys.groupBy(word_index.alias("_word"))
    bits = F.bit_or(mask).alias("_bits")
    match_flag = F.when(F.zeroifnull("_bits").bitwiseAND(mask) == 0, False)
    if len(keys.columns) == 1:
        bitmap = keys_by_word.agg(bits, F.min(on[0]).alias("_least")).drop("_word")
        bitmap_word_index, _ = hash_to_word_and_mask(["_least"])
        match_flag = match_flag.when(F.col(on[0]) == F.col("_least"), True)
    else:
        bitmap = keys_by_word.agg(bits)
        bitmap_word_index = F.col("_word")
    joined = df.join(F.broadcast(bitmap), word_index == bitmap_word_index, "left")
    return BitmapSplit(
        joined.withColumn(KEY_MATCH_COLUMN, match_flag).drop(*bitmap.columns)
    )
