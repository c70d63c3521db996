"""A gap-weighted subsequence kernel on words, and its Nyström approximation.

Two words are similar when they share subsequences of four characters, counting the start and end
markers as characters. Each skipped character lowers a subsequence's weight, and up to three may be
skipped (Lodhi et al., "Text Classification using String Kernels", 2002). The kernel is normalised
and squared to downweight chance overlaps of a few characters.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from creasebook.llm.arrays import (
    combine_hashes,
    chunk_ranges,
    concat_ranges,
    run_start_mask,
    mix64,
)

LENGTH, MAX_GAPS, DECAY = 4, 3, 0.55

_GAP_PATTERNS = list(combinations(range(1, LENGTH + MAX_GAPS), LENGTH - 1))
_KEY_BITS, _GAP_BITS, _SCREEN_BITS = 44, 2, 20
_CHARS_PER_BATCH = 4096


def subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse features as arrays of word index, subsequence hash and weight."""
    delimited = "".join(f"\x02{word}\x03" for word in words)
    char_hashes = mix64(
        np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    char_to_word = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    hashes, packed = {(): char_hashes}, []
    for pattern in _GAP_PATTERNS:
        for size, offset in enumerate(pattern, 1):
            if pattern[:size] not in hashes:
                tail = char_hashes[offset:]
                hashes[pattern[:size]] = combine_hashes(
                    hashes[pattern[: size - 1]][: len(tail)], tail
                )
        last = pattern[-1]
        keys = (hashes[pattern] >> np.uint64(64 - _KEY_BITS)).view(np.int64)
        entries = (char_to_word[last:] << _KEY_BITS | keys) << _GAP_BITS | (
            last + 1 - LENGTH
        )
        packed.append(entries[char_to_word[last:] == char_to_word[:-last]])

    entries = np.sort(np.concatenate(packed))
    features = entries >> _GAP_BITS
    is_first = run_start_mask(features)
    gap_weights = (DECAY ** np.arange(MAX_GAPS + 1))[entries & (1 << _GAP_BITS) - 1]
    weights = np.bincount(np.cumsum(is_first) - 1, gap_weights)
    features = features[is_first]
    word_idx = features >> _KEY_BITS
    norms = np.sqrt(np.bincount(word_idx, weights * weights))
    return word_idx, features & (1 << _KEY_BITS) - 1, weights / norms[word_idx]


class Landmarks:
    """The landmark words against which the kernel is evaluated for all other words."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        landmark_idx, keys, weights = subsequence_features(self.words)
        order = np.argsort(keys, kind="stable")
        self._landmark = landmark_idx[order]
        self._weights = weights[order]
        self._keys, self._first, self._holders = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of ``words`` by landmarks in blocks of a few hundred rows."""
        n_landmarks = len(self.words)
        bit_mask = (1 << _SCREEN_BITS) - 1
        key_filter = np.zeros(bit_mask + 1, dtype=bool)
        key_filter[self._keys & bit_mask] = True
        yield np.zeros((0, n_landmarks))
        for start, end in chunk_ranges(
            np.array([len(word) + 2 for word in words]), _CHARS_PER_BATCH
        ):
            word_idx, keys, weights = subsequence_features(words[start:end])
            candidates = np.flatnonzero(key_filter[keys & bit_mask])
            key_idx = np.searchsorted(self._keys[:-1], keys[candidates])
            n_matches = np.where(
                self._keys[key_idx] == keys[candidates], self._holders[key_idx], 0
            )
            word_entries = np.repeat(candidates, n_matches)
            landmark_entries = concat_ranges(self._first[key_idx], n_matches)
            flat_idx = (
                word_idx[word_entries] * n_landmarks + self._landmark[landmark_entries]
            )
            products = weights[word_entries] * self._weights[landmark_entries]
            cosines = np.bincount(flat_idx, products, (end - start) * n_landmarks)
            yield np.square(cosines).reshape(end - start, n_landmarks)

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [block @ coefficients for block in self.kernel_blocks(words)]
        )

    def projection(self) -> np.ndarray:
        """Return the matrix that projects kernel values to Nyström features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel_blocks(self.words)))
        )
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
