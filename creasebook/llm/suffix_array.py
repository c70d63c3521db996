"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Suffixes are sorted one bucket at a time by their first ``PERIOD`` bytes. For any two suffixes that
still tie, some shift below ``PERIOD`` moves both onto sampled positions, whose precomputed ranks
break the tie in constant time (Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting",
2007).
"""

from collections.abc import Iterator

import numpy as np

from creasebook.llm.arrays import sliding_uint64_view, run_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COVER_SHIFT = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)


class _SuffixSortState:
    """Partially sorted suffixes.

    ``tied`` holds the indices that are still tied, and ``group`` maps each of them to the first
    index of its tie group.
    """

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.group = np.zeros(len(suffixes), dtype=np.int64)
        self.tied = np.arange(len(suffixes))

    def undecided(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, and split it where the keys differ."""
        group = self.group[self.tied]
        is_unsorted = np.zeros(len(self.group), dtype=bool)
        is_unsorted[group[1:][(keys[1:] < keys[:-1]) & (group[1:] == group[:-1])]] = (
            True
        )
        unsorted_idx = np.flatnonzero(is_unsorted[group])
        by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
        sorted_idx = by_key[
            np.sort(group[by_key] << 32 | np.arange(len(unsorted_idx))) & 0xFFFFFFFF
        ]
        self.suffixes[self.tied[unsorted_idx]] = self.suffixes[self.tied[sorted_idx]]
        keys[unsorted_idx] = keys[sorted_idx]

        is_group_start = run_start_mask(group, keys)
        self.group[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    def __init__(self, text: bytes):
        self._size = len(text)
        self._eight_bytes = sliding_uint64_view(text + bytes(PERIOD), ">")
        sample = (np.arange(0, len(text), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample), dtype=np.int32)
        state = self._by_first_bytes(sample[sample < len(text)])
        prefix_length = PERIOD
        self._ranks[self._sample_index(state.suffixes)] = state.group
        while len(tied_idx := state.tied):
            state.refine(self._rank(state.undecided() + prefix_length))
            self._ranks[self._sample_index(state.suffixes[tied_idx])] = state.group[
                tied_idx
            ]
            prefix_length *= 2

    def buckets(
        self, suffixes: np.ndarray, size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in buckets of about ``size``.

        Suffixes that share their first eight bytes are always in the same bucket.
        """
        prefixes = self._bytes(suffixes)
        stride = min(size, 64)
        splitters = np.unique(np.sort(prefixes[::stride])[:: size // stride])[
            1:
        ].tolist()
        for low, high in zip([0, *splitters], [*splitters, 1 << 64]):
            state = self._by_first_bytes(
                suffixes[(prefixes >= low) & (prefixes <= high - 1)]
            )
            self._break_long_ties(state)
            yield state.suffixes

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each suffix pair shares a prefix of ``length`` bytes (must be >= 8)."""
        matching = np.arange(len(left))
        for depth in (length - 8, *range(0, length - 8, 8)):
            is_equal = self._bytes(left[matching] + depth) == self._bytes(
                right[matching] + depth
            )
            matching = matching[is_equal]
        return np.bincount(matching, minlength=len(left)) > 0

    def _bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._eight_bytes[positions].astype(np.uint64)

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & PERIOD - 1]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes.

        Positions past the end get decreasing negative ranks, so shorter suffixes sort first.
        """
        ranks = self._ranks.take(self._sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _by_first_bytes(self, suffixes: np.ndarray) -> _SuffixSortState:
        state = _SuffixSortState(suffixes)
        for depth in range(0, PERIOD, 8):
            state.refine(self._bytes(state.undecided() + depth))
        return state

    def _break_long_ties(self, state: _SuffixSortState) -> None:
        """Run a vectorised quicksort over all tie groups, comparing by the sampled ranks."""
        rng = np.random.default_rng(0)
        while len(suffixes := state.undecided()):
            group_starts = np.flatnonzero(run_start_mask(state.group[state.tied]))
            group_sizes = np.diff(group_starts, append=len(suffixes))
            pivots = np.repeat(
                suffixes[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shift = _COVER_SHIFT[suffixes & PERIOD - 1, pivots & PERIOD - 1]
            state.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )
