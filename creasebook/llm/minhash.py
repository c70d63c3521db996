"""Executor-side steps of the near-duplicate join: signatures, candidate pairs and verification."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creasebook.llm.arrays import (
    Words,
    chunk_ranges,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_batches,
    to_utf8_bytes,
    align_batches_to_groups,
    hash_windows,
)

# A posting packs a signature coordinate's index in the low byte and 40 bits of its value above it.
_COORDINATE_BITS, _VALUE_BITS = 8, 40

# Within a tile, BOTH members are compared with all others, and LEFT members with RIGHT members.
BOTH, LEFT, RIGHT = range(3)


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    The false negative probability is at most ``miss_rate`` for a pair exactly at the threshold,
    and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        in_range = (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and self.coordinates <= 256
        )
        if not in_range or self.min_matches < 1:
            raise ValueError(f"no signature can find the links of {self}")

    @property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that stays within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashed_shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per text. Short texts are padded to a shingle."""
        words = Words.of([text.lower() for text in texts])
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        hashes = mix64(hash_windows(padded, self.shingle_words))
        n_words = np.diff(words.offsets)
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
        return [values[run_start_mask(values)] for values in sorted_hashes]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set size and digest, postings and 8-bit signature."""
        coordinate_ids = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = mix64(coordinate_ids + np.uint64(1)) | np.uint64(1)
        for batch in split_batches(batches, 1 << 19):
            shingle_sets = self.hashed_shingles(to_utf8_bytes(batch["text"]))
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            hashes, starts = (
                np.concatenate(shingle_sets),
                counts_to_offsets(sizes)[:-1][sizes > 0],
            )
            min_hashes = np.column_stack(
                [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
            )
            signatures = mix64(min_hashes) >> np.uint64(64 - _VALUE_BITS)
            postings = (
                signatures << np.uint64(_COORDINATE_BITS) | coordinate_ids
            ).view(np.int64)
            byte_signatures = iter(signatures.astype(np.uint8))
            digests = [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sizes,
                    "set_digest": pa.array(digests, pa.binary()),
                    "postings": to_list_array(
                        counts_to_offsets(sizes > 0) * len(coordinate_ids),
                        postings.ravel(),
                    ),
                    "marks": [
                        next(byte_signatures).tobytes() if size else b""
                        for size in sizes
                    ],
                }
            )

    def collide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield members of candidate pairs with their partners. Input is sorted by tile, side."""
        for batch in align_batches_to_groups(batches, "tile"):
            left, right = map(np.concatenate, zip(*self._colliding_pairs(batch)))
            candidate_rows = np.union1d(left, right)
            offsets = np.append(np.searchsorted(left, candidate_rows), len(left))
            partners = to_list_array(offsets, batch["node"].take(right))
            members = batch.select(
                ["tile", "node", "leader", "doc_id", "text_hash"]
            ).take(candidate_rows)
            yield members.append_column("partners", partners)

    def _colliding_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tile, side, leader, size = (
            batch[name].to_numpy() for name in ("tile", "side", "leader", "n_shingles")
        )
        signatures = np.frombuffer(
            b"".join(to_utf8_bytes(batch["marks"])), np.uint8
        ).reshape(len(batch), -1)
        halves = [
            np.ascontiguousarray(half) for half in np.array_split(signatures, 2, axis=1)
        ]
        rarer_postings = np.full(signatures.shape, -1)
        postings = batch["rarer"].flatten().to_numpy()
        posting_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["rarer"]).to_numpy()
        )
        rarer_postings[posting_rows, postings & (1 << _COORDINATE_BITS) - 1] = postings

        tile_key = np.cumsum(run_start_mask(tile)) * (RIGHT + 1)
        right_start = np.searchsorted(tile_key + side, tile_key + RIGHT)
        partner_start = np.where(side == BOTH, np.arange(len(batch)) + 1, right_start)
        tile_end = np.searchsorted(tile_key + side, tile_key + RIGHT, side="right")
        pair_counts = np.where(side == RIGHT, 0, tile_end - partner_start)
        for start, end in chunk_ranges(pair_counts, 1 << 14):
            a = np.repeat(np.arange(start, end), pair_counts[start:end])
            b = concat_ranges(partner_start[start:end], pair_counts[start:end])
            min_size = np.minimum(size[a], size[b])
            max_size = np.maximum(size[a], size[b])
            passes_size_filter = 100 * min_size >= self.percent * max_size
            is_candidate = passes_size_filter & (leader[a] != leader[b])
            mismatches = np.zeros(len(a), dtype=np.int64)
            for half in halves:
                a, b = a[is_candidate], b[is_candidate]
                mismatches = mismatches[is_candidate] + (half[a] != half[b]).sum(
                    axis=1, dtype=np.uint8
                )
                is_candidate = mismatches <= self.coordinates - self.min_matches
            a, b = a[is_candidate], b[is_candidate]
            # Deduplicate pairs that share several postings by emitting them only for the rarest.
            rarer_a = rarer_postings[a]
            is_rarest = ~((rarer_a == rarer_postings[b]) & (rarer_a >= 0)).any(axis=1)
            yield a[is_rarest], b[is_rarest]

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield edges that connect all true matches.

        Input rows are members with their partners and texts, sorted by tile.
        """
        edges = []
        for _, members in groupby(self._members(batches), lambda member: member.tile):
            edges += self._spanning_links({member.node: member for member in members})
            if len(edges) >= 4096:
                yield _edges_to_batch(edges)
                edges = []
        yield _edges_to_batch(edges)

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator["_Member"]:
        for batch in split_batches(batches, 1 << 20):
            texts = to_utf8_bytes(batch["text"])
            columns = (batch[name].to_pylist() for name in ("tile", "node", "leader"))
            partners = batch["partners"].to_numpy(zero_copy_only=False)
            yield from map(
                _Member, *columns, partners, texts, self.hashed_shingles(texts)
            )

    def _spanning_links(
        self, members: dict[int, "_Member"]
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges for one tile, skipping pairs already in the same component."""
        components = {node: member.leader for node, member in members.items()}
        unique_hashes, shingle_ids = np.unique(
            np.concatenate([member.hashes for member in members.values()]),
            return_inverse=True,
        )
        offsets = counts_to_offsets([len(member.hashes) for member in members.values()])
        id_sets = dict(zip(members, np.split(shingle_ids, offsets[1:-1])))
        shingle_mask = np.zeros(len(unique_hashes), dtype=bool)
        for node, member in members.items():
            shingle_mask[id_sets[node]], shingles = True, None
            for other in member.partners.tolist():
                if components[node] == components[other]:
                    continue
                overlap = np.count_nonzero(shingle_mask[id_sets[other]])
                if not self._similar(overlap, len(id_sets[node]), len(id_sets[other])):
                    continue
                shingles = shingles or self.shingles(member.text)
                other_shingles = self.shingles(members[other].text)
                if self._similar(
                    len(shingles & other_shingles), len(shingles), len(other_shingles)
                ):
                    yield node, other
                    old_label, new_label = components[other], components[node]
                    components = {
                        key: new_label if label == old_label else label
                        for key, label in components.items()
                    }
            shingle_mask[id_sets[node]] = False

    def _similar(self, overlap: int, size: int, other_size: int) -> bool:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@dataclass(frozen=True)
class _Member:
    tile: int
    node: int
    leader: int
    partners: np.ndarray
    text: bytes
    hashes: np.ndarray


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes, others = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "other": others})
