"""Test mix targets and block allocation against iterative references, and output against the plan."""

from collections import Counter
from fractions import Fraction

import pytest

from creasebook.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

BLOCK, SHARD = 16, 100
# Document count per source, in code-point order with null last.
SOURCES = {
    "": 2,
    "B": 150,
    "a": 60,
    "b": 1,
    "blank": 0,
    "Ｆ": 90,
    "\U0001d406": 400,
    None: 200,
}


def corpus() -> list[tuple]:
    source_names = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 3 + n % 150), source)
        for n, source in enumerate(source_names)
    ]
    return [
        *rows,
        (8000, " ", "blank"),
        *((*row, "a") for row in make_edge_case_documents()),
    ]


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id="int64", text="string", source="string")
    )


def compute_sizes_and_targets() -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len(split_words(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}
    capped_targets = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return make_source_documents_df(spark, corpus())


def build_mix_plan(docs):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    return plan_mix(docs, weights, block_words=BLOCK, blocks_per_shard=SHARD)


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix_plan(docs)


def test_each_source_is_within_two_blocks_of_target(mix):
    (sizes, targets), usage, sampled_words = (
        compute_sizes_and_targets(),
        mix.usage().collect(),
        Counter(),
    )
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in corpus()
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in SOURCES) >= 2
    assert all(
        abs(sampled_words[source] - targets[source]) <= 2 * BLOCK for source in SOURCES
    )


def test_shard_quotas_match_sainte_lague_allocation(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    allocated, expected = Counter(), Counter()
    for block_index in range(
        round(sum(row.target for row in sources.values()) / BLOCK)
    ):
        eligible = [
            source for source in SOURCES if allocated[source] < sources[source].capacity
        ]
        selected = max(
            eligible,
            key=lambda source: sources[source].target / (2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        expected[block_index // SHARD, selected] += 1
    assert {
        (shard, source): n for shard, source, n in mix.quotas().collect()
    } == expected


def test_blocks_have_equal_size_and_do_not_overlap_within_epoch(mix):
    words = [
        (span.seat, (span.entry, span.epoch, word_index))
        for span in mix.pieces().collect()
        for word_index in range(span.first_word, span.end_word)
    ]
    assert set(Counter(block_index for block_index, _ in words).values()) == {BLOCK}
    assert (
        len({word_key for _, word_key in words})
        == len(words)
        == BLOCK * mix.blocks.count()
    )


def test_output_matches_plan_regardless_of_partitioning(docs, mix):
    assert collect_row_counts(
        build_mix_plan(docs.repartition(5)).usage()
    ) == collect_row_counts(mix.usage())
    mixed_df = mix.apply_to(docs)
    actual = Counter()
    expected = Counter()
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.select("doc_id", "text", "source").collect()
    for doc_id, text, _ in rows:
        actual[doc_id] += len(split_words(text))
    for row in mix.usage().collect():
        expected[row.doc_id] += row.taken
    assert actual == expected
    assert len(set(map(tuple, rows)) - set(corpus())) <= 3 * len(SOURCES)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "no weight", "b")]])
def test_empty_or_unweighted_input_produces_empty_mix(spark, rows):
    docs = make_source_documents_df(spark, rows)
    mix = plan_mix(docs, table(spark, [("a", 1.0)], source="string", weight="double"))
    assert collect_row_counts(mix.usage(), "doc_id", "target", "taken") == Counter(
        (row[0], 0, 0) for row in rows
    )
    assert mix.apply_to(docs).isEmpty()
