"""Test benchmark contamination detection against brute-force shingle containment."""

import re
from collections import Counter

import pytest

from creasebook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_contamination_report,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BOILERPLATE_PHRASE = "choose the best answer to the following question from the list"
BENCHMARK_ITEMS = [
    *((size, generate_text(size, size)) for size in (4, 5, 6, 11, 14, 20, 36, 59, 140)),
    *(
        (200 + seed, f"{BOILERPLATE_PHRASE} {generate_text(200 + seed, 12)}")
        for seed in range(5)
    ),
    *[
        (300, None),
        (301, ""),
        (None, generate_text(302, 20)),
        (20, generate_text(20, 20)),
        (303, generate_text(20, 20)),
    ],
    (304, " ".join(generate_text(907, 60_000).split()[-15:])),
    (305, generate_text(909, 30)),
    (306, generate_text(912, 30)),
    (307, generate_text(908, 30)),
]


def make_contaminated_corpus() -> list[tuple]:
    passages = [text for _, text in BENCHMARK_ITEMS if text]
    for size in 36, 59, 140:
        passages += [
            apply_random_edits(generate_text(size, size), seed, 1 + seed % 6)
            for seed in range(12)
        ]
    passages += [
        generate_text(14, 12),
        generate_text(14, 11),
        generate_text(36, 36).title().replace(" ", ",\n"),
    ]
    passages.append(BOILERPLATE_PHRASE)
    passages.append(
        f"{generate_text(11, 11)} {generate_text(59, 59)} {generate_text(11, 11)}"
    )
    texts = [
        f"{generate_text(n, 60)} {text} {generate_text(2 * n, 9)}"
        for n, text in enumerate(passages, 1000)
    ]
    return [
        *enumerate([*texts, generate_text(5, 5), generate_text(14, 12)]),
        *make_edge_case_documents(),
    ]


def find_contamination_brute_force(
    corpus: list[tuple], length: int, percent: int
) -> set[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(length))))

    items = [(item_id, get_shingles(text)) for item_id, text in BENCHMARK_ITEMS]
    return {
        (doc_id, text, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, text in corpus
        for doc_shingles in [get_shingles(text)]
        for item_id, item_shingles in items
        if item_shingles
        and 100 * len(doc_shingles & item_shingles) >= percent * len(item_shingles)
    }


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, item_id="int64", text="string"))


@pytest.mark.parametrize("length, percent", [(5, 80), (3, 50)])
def test_contamination_matches_brute_force(spark, length, percent):
    corpus = make_contaminated_corpus()
    docs = documents(spark, corpus)
    expected = find_contamination_brute_force(corpus, length, percent)
    contamination_df = find_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS), length, percent
    )
    assert collect_row_counts(
        contamination_df, "doc_id", "item_id", "containment"
    ) == Counter(
        (doc_id, item_id, containment) for doc_id, _, item_id, containment in expected
    )

    n_items = Counter(match[:2] for match in expected)
    assert collect_row_counts(
        build_contamination_report(docs, contamination_df),
        "doc_id",
        "contaminated",
        "n_items",
    ) == Counter((row[0], row in n_items, n_items[row]) for row in corpus)
    clean_df = drop_contaminated(docs, contamination_df)
    assert clean_df.dtypes == docs.dtypes
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        row for row in corpus if row not in n_items
    )


@pytest.mark.parametrize(
    "corpus, items", [([], BENCHMARK_ITEMS[:3]), ([(1, generate_text(1, 30))], [])]
)
def test_empty_corpus_or_benchmark_has_no_contamination(spark, corpus, items):
    docs = documents(spark, corpus)
    contamination_df = find_contamination(docs, benchmark(spark, items))
    assert contamination_df.isEmpty()
    assert drop_contaminated(docs, contamination_df).count() == len(corpus)
