"""Deduplicate long byte substrings with a suffix array, keeping only the first occurrence.

A suffix array of the whole corpus would be many times its size, and nearly all of its suffixes
would be unique. Only the part that can contain a match is built:

1. Count seeds across the corpus. A window whose seed occurs once cannot have a duplicate.
2. Shuffle the remaining windows by seed, as text segments, so identical windows land in the same
   block. Windows with a frequent seed are hash-partitioned individually instead, to avoid skew.
   Identical segments are deduplicated both before and after the shuffle.
3. Sort each block's suffixes bucket by bucket using a difference cover. Among adjacent suffixes
   that share a full window, mark all but the earliest as duplicates.
4. Join the marked ranges back to their documents and remove them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creasebook.llm.arrays import (
    sliding_uint64_view,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    hash_windows,
)
from creasebook.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    Removal,
    SeedRuns,
    Shard,
    Shards,
)
from creasebook.llm.suffix_array import SuffixSorter

# Hash collisions only add work, so seeds are truncated to six bytes for the shuffle.
_SEED_MASK = np.uint64((1 << 48) - 1)
_SEGMENT_WINDOWS = 256
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_SEED_SCHEMA = pa.schema({"seed": pa.int64(), "shard": pa.int32(), "n": pa.int32()})
# A segment with null text is a known duplicate that spans ``start`` to ``end``.
_SEGMENT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text": pa.binary(),
    }
)
_REPEAT_RANGE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "start": pa.int64(), "end": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "kept_bytes": pa.binary(),
    }
)

# (document id, shard, offset within the shard). Tuple order defines corpus order.
CorpusPosition = tuple[int, int, int]


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    seed_bytes: int = 32,
    frequent_seed: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (zero-based, end
    exclusive) and ``kept_bytes`` for each row. ``kept_bytes`` may be invalid UTF-8 if a span splits
    a character. Earlier means a smaller ``doc_id``, or a smaller start offset in the same text;
    matches never cross document boundaries. The other parameters affect performance but not the
    result.

    Null texts are treated as empty, and long texts are searched in full. Null ids sort last. Rows
    with the same id are ordered by text hash, and one of each set of duplicate rows counts as the
    first occurrence. Empty input produces empty output, and other columns are ignored.
    """
    if min(window, seed_bytes) < 8:
        raise ValueError("windows and seeds need eight bytes")
    shards = Shards.of(docs, shard_bytes)
    finder = _RepeatFinder(window, min(seed_bytes, window), n_blocks=shards.count)
    # Counts are pre-aggregated per shard, so even the most frequent seed has only one row per shard.
    seed_counts = shards.apply(finder.count_seeds, _SEED_SCHEMA)
    seed_totals = seed_counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("seed"))
    )
    is_frequent = (F.col("total") > frequent_seed).alias("frequent")
    repeated_seeds = seed_totals.where("total > 1").select("shard", "seed", is_frequent)
    segments = shards.join(repeated_seeds, finder.cut_segments, _SEGMENT_SCHEMA)

    def find_duplicate_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return finder.mark_block(batches)

    duplicate_ranges = segments.groupBy("block").applyInArrow(
        find_duplicate_ranges, from_arrow_schema(_REPEAT_RANGE_SCHEMA)
    )
    return shards.finish(duplicate_ranges, _remove_spans, _RESULT_SCHEMA)


class _FirstOccurrences(dict[bytes, CorpusPosition]):
    """Maps each distinct segment to the earliest corpus position seen for it."""

    def absorb(
        self, segments: Iterable[tuple[bytes, CorpusPosition]]
    ) -> list[tuple[int, int, int]]:
        """Add segments and return ``(shard, start, end)`` for each duplicate occurrence found."""
        duplicates = []
        for text, position in segments:
            existing = self.setdefault(text, position)
            if existing is not position:
                self[text], (_, shard, start) = sorted((existing, position))
                duplicates.append((shard, start, start + len(text)))
        return duplicates


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    seed_bytes: int
    n_blocks: int

    def seed_runs(self, data: bytes, offsets: np.ndarray) -> SeedRuns:
        uint64_view = sliding_uint64_view(data)

        def hash_seeds(start: int, end: int) -> np.ndarray:
            chunk_hashes = mix64(uint64_view[start : end + self.seed_bytes - 8].copy())
            return hash_windows(chunk_hashes, self.seed_bytes, 8)

        runs = SeedRuns.of(hash_seeds, offsets, self.window, self.seed_bytes)
        seeds = mix64(runs.seeds) & _SEED_MASK
        return SeedRuns(seeds.view(np.int64), runs.starts, runs.counts)

    def count_seeds(self, shard: Shard) -> dict:
        data, offsets = _concat_with_offsets(shard.texts)
        runs = self.seed_runs(data, offsets)
        occurrences = np.concatenate(
            [runs.seeds, runs.seeds[self._may_repeat_itself(data, runs)]]
        )
        seeds, counts = np.unique(occurrences, return_counts=True)
        return {"seed": seeds, "shard": np.full(len(seeds), shard.number), "n": counts}

    def _may_repeat_itself(self, data: bytes, runs: SeedRuns) -> np.ndarray:
        """Return a mask of the runs that may contain two identical windows.

        Every window in a run contains the bytes from the start of the last window to the end of the
        first. If two windows are identical, those bytes must occur again later in the run.
        """
        last_starts = runs.starts + runs.counts - 1
        bounds = zip(last_starts.tolist(), (runs.starts + self.window).tolist())
        match_offsets = (
            data.find(data[a:b], a + 1, a + self.window) for a, b in bounds
        )
        return np.fromiter(match_offsets, dtype=np.int64) >= 0

    def cut_segments(self, shard: Shard, repeated_seeds: pa.Table) -> dict:
        data, offsets = _concat_with_offsets(shard.texts)
        runs = self.seed_runs(data, offsets)
        is_repeated = np.isin(runs.seeds, repeated_seeds["seed"].to_numpy())
        segment_counts = -(-runs.counts[is_repeated] // _SEGMENT_WINDOWS)
        starts = concat_ranges(
            runs.starts[is_repeated], segment_counts, _SEGMENT_WINDOWS
        )
        run_ends = np.repeat((runs.starts + runs.counts)[is_repeated], segment_counts)
        ends = np.minimum(starts + _SEGMENT_WINDOWS, run_ends) + self.window - 1
        seed_by_start = dict(
            zip(
                starts.tolist(),
                np.repeat(runs.seeds[is_repeated], segment_counts).tolist(),
            )
        )
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        doc_ids = shard.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[doc_indices]

        segments = _FirstOccurrences()
        windows = _FirstOccurrences()
        bounds = zip(doc_ids.tolist(), starts.tolist(), ends.tolist())
        duplicates = segments.absorb(
            (data[a:b], (doc_id, shard.number, a)) for doc_id, a, b in bounds
        )
        frequent_seeds = set(
            repeated_seeds.filter(repeated_seeds["frequent"])["seed"].to_pylist()
        )
        records = []
        for text, (doc_id, shard_number, start) in segments.items():
            if seed_by_start[start] not in frequent_seeds:
                records.append(
                    (
                        seed_by_start[start] % self.n_blocks,
                        doc_id,
                        shard_number,
                        start,
                        None,
                        text,
                    )
                )
                continue
            duplicates += windows.absorb(
                (text[i : i + self.window], (doc_id, shard_number, start + i))
                for i in range(len(text) - self.window + 1)
            )
        for text, position in windows.items():
            records.append(
                (xxhash.xxh3_64_intdigest(text) % self.n_blocks, *position, None, text)
            )
        records += [
            (shard.number % self.n_blocks, None, *duplicate, None)
            for duplicate in duplicates
        ]
        return _records_to_columns(records, _SEGMENT_SCHEMA)

    def mark_block(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _FirstOccurrences()
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                _REPEAT_RANGE_SCHEMA.names
            )
            pending = batch.filter(batch["text"].is_valid())
            texts = pending["text"].to_numpy(zero_copy_only=False)
            positions = zip(
                *(pending[c].to_numpy().tolist() for c in ("doc_id", "shard", "start"))
            )
            yield pa.record_batch(
                _records_to_columns(
                    segments.absorb(zip(texts, positions)), _REPEAT_RANGE_SCHEMA
                ),
                _REPEAT_RANGE_SCHEMA,
            )
        if segments:
            yield pa.record_batch(self._later_windows(segments), _REPEAT_RANGE_SCHEMA)

    def _later_windows(self, segments: _FirstOccurrences) -> dict:
        """Return the byte ranges covered by windows that duplicate an earlier window.

        Segments are concatenated in corpus order, so the leftmost occurrence is the earliest.
        """
        texts = sorted(segments, key=segments.get)
        data, offsets = _concat_with_offsets(texts)
        sorter = SuffixSorter(data)
        is_duplicate = np.zeros(len(data), dtype=bool)
        for suffixes in sorter.buckets(
            concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        ):
            is_run_start = np.append(
                True, ~sorter.share_prefix(suffixes[:-1], suffixes[1:], self.window)
            )
            earliest = np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))
            is_duplicate[suffixes] = suffixes != earliest[np.cumsum(is_run_start) - 1]

        duplicate_starts = np.flatnonzero(is_duplicate)
        is_run_start = run_start_mask(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        first_starts = duplicate_starts[is_run_start]
        last_starts = duplicate_starts[np.roll(is_run_start, -1)]
        segment_indices = np.searchsorted(offsets, first_starts, side="right") - 1
        _, shards, segment_starts = np.array([segments[text] for text in texts])[
            segment_indices
        ].T
        shift = segment_starts - offsets[segment_indices]
        return {
            "shard": shards,
            "start": first_starts + shift,
            "end": last_starts + shift + self.window,
        }


def _concat_with_offsets(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    return b"".join(texts), counts_to_offsets([len(text) for text in texts])


def _records_to_columns(records: list[tuple], schema: pa.Schema) -> dict:
    return {
        name: [record[i] for record in records] for i, name in enumerate(schema.names)
    }


def _remove_spans(shard: Shard, marks: pa.Table) -> dict:
    data, offsets = _concat_with_offsets(shard.texts)
    removal = Removal.of(offsets, marks)
    return {
        "doc_id": shard.doc_ids,
        "n_bytes": np.diff(offsets),
        "n_removed": removal.sizes(),
        "spans": removal.spans(),
        "kept_bytes": [
            b"".join(data[a:b] for a, b in kept_ranges)
            for kept_ranges in removal.remainders()
        ],
    }
