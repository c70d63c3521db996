"""Test passage and byte-level deduplication and suffix sorting against brute-force references."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creasebook.llm.repeated_bytes import remove_repeated_bytes
from creasebook.llm.repeated_passages import remove_repeated_passages
from creasebook.llm.shards import Shards
from creasebook.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    Document,
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def make_repetitive_corpus() -> list[Document]:
    """Build a corpus covering several kinds of repetition.

    Includes exact and near duplicates, shared and nested passages, periodic text, and random text
    over a small alphabet.
    """
    rng = random.Random(1)
    passage = generate_text(1, 80)
    base = generate_text(2, 300)
    nested_passage = " ".join(passage.split()[20:58])
    texts = [base, base, *(apply_random_edits(base, seed, 4) for seed in range(8))]
    texts += [
        f"{generate_text(seed, 30)}\n{passage}  {generate_text(-seed - 500, 9)}"
        for seed in range(10, 40)
    ]
    texts += [
        nested_passage,
        f"{nested_passage} {generate_text(3, 5)}",
        f"{generate_text(4, 50)} {generate_text(5, 9)} {generate_text(4, 50)}",
    ]
    texts += [
        *[generate_text(6, 35), generate_text(7, 34)] * 2,
        "x" * 99,
        "y" * 101,
        "z" * 900,
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "tick tock " * 60,
        "p q r " * 13 + generate_text(8, 40),
        "\0" * 300,
    ]
    texts += [
        " ".join(rng.choices("ab", (9, 1), k=rng.randrange(200))) for _ in range(40)
    ]
    ids = rng.sample(range(1000), len(texts))
    return [
        *zip(ids, texts),
        *make_edge_case_documents(),
        (None, passage),
        *[(1001, generate_text(9, 50))] * 40,
    ]


def to_spans(removed: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def remove_repeated_passages_brute_force(
    corpus: list[Document], window: int
) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in corpus for ngram in get_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in corpus:
        words = split_words(text)
        removed = [False] * len(words)
        for i, ngram in enumerate(get_ngrams(words)):
            if ngram_counts[ngram] > 1:
                removed[i : i + window] = [True] * window
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        expected[doc_id, len(words), sum(removed), to_spans(removed), deduped_text] += 1
    return expected


def remove_repeated_bytes_brute_force(corpus: list[Document], window: int) -> Counter:
    seen, expected = set(), Counter()
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removed[i : i + window] = [True] * window
            seen.add(data[i : i + window])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        expected[doc_id, len(data), sum(removed), to_spans(removed), deduped_bytes] += 1
    return expected


def collect_result_counts(result) -> Counter:
    rows = result.collect()
    return Counter((*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in rows)


@pytest.mark.parametrize(
    "window, seed_words, shard_bytes",
    [(35, 10, 1 << 21), (35, 10, 9000), (12, 3, 30000), (2, 5, 90000)],
)
def test_repeated_passages_match_brute_force(spark, window, seed_words, shard_bytes):
    corpus = make_repetitive_corpus()
    result = remove_repeated_passages(
        documents(spark, corpus), window, seed_words, shard_bytes
    )
    assert collect_result_counts(result) == remove_repeated_passages_brute_force(
        corpus, window
    )


@pytest.mark.parametrize(
    "window, seed_bytes, frequent_seed, shard_bytes",
    [(100, 32, 4096, 1 << 21), (100, 32, 3, 9000), (21, 8, 20, 30000)],
)
def test_repeated_bytes_match_brute_force(
    spark, window, seed_bytes, frequent_seed, shard_bytes
):
    corpus = make_repetitive_corpus()
    docs = documents(spark, corpus)
    result = remove_repeated_bytes(docs, window, seed_bytes, frequent_seed, shard_bytes)
    assert collect_result_counts(result) == remove_repeated_bytes_brute_force(
        corpus, window
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, corpus):
    docs = documents(spark, corpus)
    assert collect_result_counts(
        remove_repeated_passages(docs)
    ) == remove_repeated_passages_brute_force(corpus, 35)
    assert collect_result_counts(
        remove_repeated_bytes(docs)
    ) == remove_repeated_bytes_brute_force(corpus, 100)


def test_duplicate_id_ordering_is_independent_of_shard_size(spark):
    docs = documents(
        spark,
        [
            (1, f"{generate_text(seed, 3)} {generate_text(0, 40)}")
            for seed in range(1, 30)
        ],
    )
    large_shard_result, small_shard_result = (
        collect_result_counts(remove_repeated_bytes(docs, shard_bytes=n))
        for n in (1 << 20, 1000)
    )
    assert large_shard_result == small_shard_result
    assert sum(n_removed == 0 for _, _, n_removed, _, _ in large_shard_result) == 1


@pytest.mark.parametrize(
    "operator, passes", [(remove_repeated_passages, 5), (remove_repeated_bytes, 3)]
)
def test_all_passes_reuse_one_text_shuffle(spark, tmp_path, operator, passes):
    documents(spark, make_repetitive_corpus()[:20]).write.parquet(
        str(tmp_path / "docs")
    )
    result = operator(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"ReusedExchange \[[^]]*text#", plan)) == passes - 1


def test_heavily_duplicated_row_does_not_skew_shard(spark):
    docs = spark.range(70_000).selectExpr("7 AS doc_id", "repeat('word ', 20) AS text")
    assert Shards.of(docs).documents.count() == 2
    assert collect_row_counts(remove_repeated_bytes(docs), "n_removed") == {
        (0,): 1,
        (100,): 69_999,
    }


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("ab\0ÿ", min_size=1, max_size=5), st.integers(1, 90)),
        min_size=1,
    )
)
def test_buckets_form_suffix_array_with_long_common_prefixes(repeats):
    text = "".join(pattern * count for pattern, count in repeats).encode("latin-1")
    suffix_array = np.concatenate(
        list(SuffixSorter(text).buckets(np.arange(len(text)), size=128))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
