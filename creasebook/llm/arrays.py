"""Vectorised NumPy and Arrow helpers for slicing, tokenising and hashing text batches in tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has ``counts[i]`` values starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any column changes value."""
    mask = np.zeros(len(columns[0]), dtype=bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, using a hash table instead of a sort."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose ``sizes`` sum to at most ``target_size`` plus one element."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def text_chunk_ranges(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of about ``target_bytes`` each. ``texts`` must not contain nulls."""
    return chunk_ranges(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` to bound memory use."""
    for batch in batches:
        for start, end in text_chunk_ranges(batch["text"], target_bytes):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer ``column`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(run_start_mask(combined[column].to_numpy()))[
            -1
        ]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element i is the uint64 in bytes i to i + 7, zero-padded at the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _GOLDEN
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _FIRST
    return mixed


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[starts[i]:ends[i]]`` to 64 bits by summing its 8-byte block hashes."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, 8)
    remaining = np.repeat(ends, block_counts) - block_starts
    blocks = (
        sliding_uint64_view(data)[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    mixed = mix64(mix64(blocks) + remaining.view(np.uint64) * _GOLDEN)
    return np.diff(
        counts_to_offsets(mixed.view(np.int64))[counts_to_offsets(block_counts)]
    ).view(np.uint64)


def hash_windows(hashes: np.ndarray, window_size: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``window_size`` units, given hashes of ``span`` units each."""
    while span < window_size:
        step = min(span, window_size - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised on ASCII whitespace, with words indexed across the whole batch.

    Word i is ``data[starts[i]:ends[i]]``, and text t contains the words from ``offsets[t]`` to
    ``offsets[t + 1]`` (exclusive). Each word in ``data`` is followed by a single space.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        raw = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
        in_word = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
        prev_in_word = np.concatenate([[False], in_word])[:-1]
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        offsets = np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), text_starts)
        keep_mask = in_word | prev_in_word
        data = raw[keep_mask]
        ends = np.flatnonzero(~in_word[keep_mask])
        data[ends] = 0x20
        return cls(data.tobytes(), np.concatenate([[0], ends + 1])[:-1], ends, offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def passages(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words of each half-open word range. Ranges must be non-empty."""
        bounds = zip(
            self.starts[word_starts].tolist(), self.ends[word_ends - 1].tolist()
        )
        return (self.data[start:stop] for start, stop in bounds)
