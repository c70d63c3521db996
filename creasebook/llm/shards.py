"""Partition documents into shards of a few megabytes for multi-pass text operators.

A pass is a function of one shard, optionally cogrouped with the results of earlier passes for that
shard. All passes belong to one lazy plan and reuse the same exchange, so the text is shuffled once.
A row's shard and its position in it depend on its content, so task retries are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creasebook.llm import rows
from creasebook.llm.arrays import counts_to_offsets, run_start_mask, to_utf8_bytes
from creasebook.llm.columns import ceil_div, index_array
from creasebook.sources.scratch import materialize

SHARD_BYTES = 2 << 20

# Memory used per row in addition to its text.
_ROW_OVERHEAD_BYTES = 64
_WINDOW_BATCH_SIZE = _COPIES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Shard:
    """The documents of one shard, sorted by id (nulls last) and then by row hash."""

    number: int
    doc_ids: pa.ChunkedArray
    texts: list[bytes]
    copies: pa.ChunkedArray

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        ordered = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "row_hash", "copies")]
        )
        shard_id = table["shard"][0].as_py()
        return cls(
            shard_id,
            ordered["doc_id"],
            to_utf8_bytes(ordered["text"]),
            ordered["copies"],
        )


@dataclass(frozen=True)
class Shards:
    documents: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Assign documents to shards of about ``shard_bytes``.

        A row with enough duplicates to overflow a shard is collapsed into two rows: one for the
        first copy and one for all remaining copies.
        """
        hashed = rows.texts(docs).withColumn("row_hash", F.xxhash64("doc_id", "text"))
        size = F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
        sizes = hashed.groupBy("row_hash").agg(size, F.count("*").alias("n"))
        sizes = materialize(sizes, "row-sizes")
        n_shards = (sizes.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1

        hot_keys = sizes.where((F.col("n") > 2) & (F.col("size") > shard_bytes))
        collapsed = (
            rows.prefilter_by_keys(hashed, hot_keys, ["row_hash"])
            .groupBy(*hashed.columns)
            .count()
            .selectExpr(*hashed.columns, "explode(array(1, count - 1)) AS copies")
            .where("copies > 0")
        )
        uncollapsed = rows.prefilter_by_keys(
            hashed, hot_keys, ["row_hash"], rest=True
        ).withColumn("copies", F.lit(1))
        # Range-partition the hash so rows with equal ids keep their order for any number of shards.
        shard_id = F.shiftright(
            (F.shiftright("row_hash", 32) + (1 << 31)) * n_shards, 32
        ).cast("int")
        return cls(uncollapsed.union(collapsed).withColumn("shard", shard_id), n_shards)

    def apply(self, func: Callable[[Shard], dict], schema: pa.Schema) -> DataFrame:
        """Apply ``func`` to every shard. It must return a dict of arrays keyed by column name."""

        def process_shard(table: pa.Table) -> pa.Table:
            return pa.table(func(Shard.of(table)), schema)

        return self.documents.groupBy("shard").applyInArrow(
            process_shard, from_arrow_schema(schema)
        )

    def join(
        self,
        other: DataFrame,
        func: Callable[[Shard, pa.Table], dict],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like ``apply``, but ``func`` also receives the rows of ``other`` for that ``shard``."""

        def process_shard(table: pa.Table, other_table: pa.Table) -> pa.Table:
            return pa.table(func(Shard.of(table), other_table), schema)

        cogrouped = self.documents.groupBy("shard").cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, from_arrow_schema(schema))

    def finish(
        self,
        other: DataFrame,
        func: Callable[[Shard, pa.Table], dict],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like ``join``, but expand collapsed duplicates to return one row per input row.

        ``func`` must return one row per document in the shard.
        """
        with_copies = self.join(
            other,
            lambda shard, other_table: func(shard, other_table)
            | {"copies": shard.copies},
            schema.append(pa.field("copies", pa.int64())),
        )
        remaining = F.col("copies") - F.col("lot") * _COPIES_AT_ONCE
        return (
            with_copies.withColumn("lots", ceil_div(F.col("copies"), _COPIES_AT_ONCE))
            .withColumn("lot", F.explode(index_array(F.col("lots"))))
            .withColumn(
                "copy",
                F.explode(index_array(F.least(remaining, F.lit(_COPIES_AT_ONCE)))),
            )
            .select(*schema.names)
        )


@dataclass(frozen=True)
class SeedRuns:
    """Runs of consecutive windows with the same seed, the minimum hash in a window (minimizer).

    Equal windows have equal seeds, so a window can only repeat where its seed does. Because many
    windows share one seed, this finds all candidate repeats with a much smaller shuffle (Schleimer
    et al., "Winnowing", 2003).
    """

    seeds: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        hash_seeds: Callable[[int, int], np.ndarray],
        text_offsets: np.ndarray,
        window: int,
        seed_length: int,
    ) -> "SeedRuns":
        """Compute the seed runs of the concatenated texts.

        ``hash_seeds(a, b)`` must hash the ``seed_length`` units at each position in [a, b).
        """
        n_candidates = window - seed_length + 1
        n_windows = max(text_offsets[-1] - window + 1, 0)
        boundaries = [np.zeros(0, np.int64)]
        seeds = [np.zeros(0, np.uint64)]
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, n_windows)
            minimizers = _sliding_minimum(
                hash_seeds(start, end + n_candidates - 1), n_candidates
            )
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            boundaries.append(start + run_starts)
            seeds.append(minimizers[run_starts])
        boundaries = np.concatenate(boundaries)
        seeds = np.concatenate(seeds)
        boundaries = boundaries[run_start_mask(seeds)]
        seeds = seeds[run_start_mask(seeds)]

        starts = np.union1d(boundaries, text_offsets[text_offsets < n_windows])
        text_ends = text_offsets[np.searchsorted(text_offsets, starts, side="right")]
        counts = (
            np.minimum(np.append(starts, n_windows)[1:], text_ends - window + 1)
            - starts
        )
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return cls(
            seeds[np.searchsorted(boundaries, starts, side="right") - 1], starts, counts
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Removal:
    """Merged spans to remove from concatenated texts delimited by ``text_offsets``."""

    text_offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text_offsets: np.ndarray, spans: pa.Table) -> "Removal":
        """Merge overlapping or adjacent ``spans`` (start, end) within each text."""
        ordered = spans.sort_by("start")
        starts = ordered["start"].to_numpy()
        max_ends = np.maximum.accumulate(ordered["end"].to_numpy())
        text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
        is_first = run_start_mask(text_idx)
        is_first[1:] |= starts[1:] > max_ends[:-1]
        return cls(
            text_offsets,
            text_idx[is_first],
            starts[is_first],
            max_ends[np.roll(is_first, -1)],
        )

    def sizes(self) -> np.ndarray:
        return np.diff(counts_to_offsets(self.ends - self.starts)[self._span_offsets()])

    def spans(self) -> pa.ListArray:
        """Return the removed spans of each text, relative to the start of that text."""
        base = self.text_offsets[self.owners]
        spans = pa.StructArray.from_arrays(
            [self.starts - base, self.ends - base], ["start", "end"]
        )
        return pa.ListArray.from_arrays(self._span_offsets().astype(np.int32), spans)

    def remainders(self) -> list[list[tuple[int, int]]]:
        """Return the non-empty spans that remain in each text after removal."""
        text_offsets = self.text_offsets.tolist()
        span_offsets = self._span_offsets().tolist()
        starts = self.starts.tolist()
        ends = self.ends.tolist()
        return [
            [(a, b) for a, b in zip([begin, *ends[i:j]], [*starts[i:j], end]) if a < b]
            for begin, end, i, j in zip(
                text_offsets, text_offsets[1:], span_offsets, span_offsets[1:]
            )
        ]

    def _span_offsets(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(len(self.text_offsets)))
