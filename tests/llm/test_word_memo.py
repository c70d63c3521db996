"""Test that WordCache returns the wrapped function's results regardless of cache capacity."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from creasebook.llm.word_memo import WordCache


@pytest.mark.parametrize("max_bytes, most_calls", [(0, 20_001), (1 << 20, 8_100)])
def test_values_are_correct_and_cached_within_size_limit(max_bytes, most_calls):
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words)
        return pc.utf8_upper(words)

    cache = WordCache(to_upper, max_bytes)
    for start in 0, 1000, 2000, 3000:
        words = ["", *(f"wörd{i}" for i in range(start, start + 5000))]
        assert cache(pa.array(["cut", *words])[1:]).to_pylist() == [
            word.upper() for word in words
        ]
    assert 8000 < len(cache_misses) <= most_calls
