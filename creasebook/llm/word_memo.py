"""A size-bounded, Arrow-backed cache for expensive per-word functions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creasebook.llm.arrays import hash_slices

_SLOT_BITS = 22


class WordCache:
    """Memoises ``compute_fn`` per word, caching the first words seen and never evicting them.

    Frequent words tend to appear early, so this works nearly as well as caching the most frequent.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 40 << 20
    ):
        self._function = compute_fn
        self._max_bytes = max_bytes
        self._entry_in_slot = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self._words = pa.array([""], pa.large_string())
        self._values = compute_fn(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.cast(pa.large_string())
        _, offsets_buffer, data_buffer = words.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[words.offset :][
            : len(words) + 1
        ]
        slots = hash_slices(bytes(data_buffer), offsets[:-1], offsets[1:]) >> np.uint64(
            64 - _SLOT_BITS
        )
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        computed = self._function(words.take(misses))

        if self._words.nbytes + self._values.nbytes < self._max_bytes:
            insertable = np.flatnonzero(entries[misses] == 0)
            self._entry_in_slot[slots[misses[insertable]]] = len(
                self._words
            ) + np.arange(len(insertable))
            self._words = pa.concat_arrays(
                [self._words, words.take(misses[insertable])]
            )
            self._values = pa.concat_arrays([self._values, computed.take(insertable)])
        return pc.replace_with_mask(self._values.take(entries), is_miss, computed)
