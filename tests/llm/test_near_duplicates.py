"""Test near-duplicate groups against connected components from an all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations

import pytest

from creasebook.llm import near_duplicates
from creasebook.llm.minhash import MinHash
from creasebook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from creasebook.llm.rows import select_keyed_texts
from tests.llm.corpora import (
    Document,
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def make_near_duplicate_corpus() -> list[Document]:
    """Build a corpus of exact duplicates, near-threshold groups with and without their original
    text, a transitive chain and documents that share boilerplate."""
    base_text = generate_text(1, 150)
    omitted_text = generate_text(2, 120)
    words = generate_text(3, 400).split()
    texts = [base_text] * 5 + [
        base_text.replace("ba", "BA"),
        base_text.replace(" ", "\n"),
    ]
    texts += [apply_random_edits(base_text, seed, 1 + seed % 12) for seed in range(60)]
    texts += [
        apply_random_edits(omitted_text, seed, 1 + seed % 7) for seed in range(100, 150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 10)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(seed, seed % 30)}"
        for seed in range(200, 250)
    ]
    texts += [generate_text(seed, 40) for seed in range(300, 320)]
    texts += [
        generate_text(5, 81),
        generate_text(5, 101),
        generate_text(6, 80),
        generate_text(6, 101),
        "a b",
        "b a",
        "a b a",
    ]
    return [*enumerate(reversed(texts)), *make_edge_case_documents(), (None, base_text)]


def components(corpus: list[Document], length: int) -> tuple[list[set], list[set[int]]]:
    shingle_sets = []
    for _, text in corpus:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, 1))
        shingle_sets.append(
            {tuple(words[start : start + length]) for start in starts if words}
        )
    groups = [{index} for index in range(len(corpus))]
    for a, b in combinations(range(len(corpus)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    return shingle_sets, groups


def get_min_doc_id(corpus: list[Document], group: set[int]) -> int | None:
    return min(
        (corpus[index][0] for index in group if corpus[index][0] is not None),
        default=None,
    )


@pytest.mark.parametrize("length, crowded, tile_size", [(2, 32, 256), (2, 4, 5)])
def test_groups_match_brute_force(spark, length, crowded, tile_size):
    corpus = make_near_duplicate_corpus()
    expected = Counter(
        (
            doc_id,
            len(shingles),
            get_min_doc_id(corpus, group),
            doc_id == get_min_doc_id(corpus, group),
        )
        for (doc_id, _), shingles, group in zip(corpus, *components(corpus, length))
    )
    groups_df = group_near_duplicates(
        documents(spark, corpus), MinHash(length), crowded, tile_size
    )
    assert collect_row_counts(groups_df) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    corpus = make_near_duplicate_corpus()
    docs = documents(spark, corpus)
    deduped_df = drop_near_duplicates(docs)
    groups = {frozenset(group) for group in components(corpus, 5)[1]}
    assert deduped_df.dtypes == docs.dtypes
    assert collect_row_counts(deduped_df, "doc_id", "row") == Counter(
        (get_min_doc_id(corpus, g), "row") for g in groups
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_texts(spark, corpus):
    expected = Counter((doc_id, 0, doc_id, True) for doc_id, _ in corpus)
    assert (
        collect_row_counts(group_near_duplicates(documents(spark, corpus))) == expected
    )


def test_large_group_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    original_materialize = near_duplicates.materialize
    candidates = []

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        if label == "collisions":
            candidates.extend(
                node for row in materialized_df.collect() for node in row.partners
            )
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    corpus = [
        (seed, apply_random_edits(generate_text(1, 200), seed, 2))
        for seed in range(1500)
    ]
    groups_df = group_near_duplicates(documents(spark, corpus), MinHash(2))
    assert collect_row_counts(groups_df, "component_id") == {(0,): len(corpus)}
    assert len(candidates) < 3 * len(corpus)


def test_fetches_only_member_texts_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("creasebook.llm.rows._SIEVE_SLOTS", 1)
    texts = select_keyed_texts(documents(spark, make_edge_case_documents()))
    members = texts.filter("doc_id IS NULL OR doc_id = 9008").drop("text")
    assert collect_row_counts(
        near_duplicates._fetch_member_texts(members, texts), "doc_id", "text"
    ) == Counter(
        [(9008, generate_text(908, 70)), (None, generate_text(912, 70)), (None, "")]
    )


def test_match_threshold_bounds_false_negative_rate():
    minhash = MinHash()
    n = minhash.coordinates
    probabilities = [
        math.comb(n, k) * 0.8**k * 0.2 ** (n - k)
        for k in range(minhash.min_matches + 1)
    ]
    assert sum(probabilities[:-1]) <= minhash.miss_rate < sum(probabilities)
    with pytest.raises(ValueError):
        MinHash(percent=1)
