"""Test that each pipeline stage consumes the previous stage's output. Toxic text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(7000, 20)
CLEAN_DOCS = [(seed, generate_text(seed, 200)) for seed in range(60)]
TOXIC_DOCS = [
    (seed, f"{generate_text(seed, 30)} blockhead {generate_text(-seed, 30)}")
    for seed in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, apply_random_edits(CLEAN_DOCS[1][1], 1, 2)),
]
DUPLICATE_DOCS += [(9008, generate_text(908, 70)), (9005, "ONE")]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 90)} {BENCHMARK_ITEM}")]


def write_tables(spark, data_dir, corpus):
    docs = table(spark, corpus, doc_id="int64", text="string").withColumns(
        {
            "source": F.when(F.col("doc_id") % 2 == 0, "even"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in corpus]
    tables = {
        "documents": with_conflicting_columns(docs),
        "labels": table(spark, labels, doc_id="int64", toxic="int32"),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"]


@pytest.fixture
def stage_outputs(monkeypatch):
    original_materialize = corpus_pipeline.materialize
    outputs = []

    def materialize_spy(df, label):
        outputs.append(original_materialize(df, label))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    return outputs


def test_removes_only_toxic_duplicate_and_contaminated_docs(
    spark, tmp_path, stage_outputs
):
    valid_docs = [
        *CLEAN_DOCS,
        *dict.fromkeys(
            row for row in make_edge_case_documents() if row != (9005, "ONE")
        ),
    ]
    docs = write_tables(
        spark, tmp_path, valid_docs + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    index_df = corpus_pipeline.run(spark, str(tmp_path))
    non_toxic_df, deduped_df, decontaminated_df, mixed_df, _ = stage_outputs

    assert all(
        df.dtypes == docs.dtypes
        for df in (non_toxic_df, deduped_df, decontaminated_df, mixed_df)
    )
    assert collect_row_counts(non_toxic_df, "doc_id", "text") == Counter(
        valid_docs + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        valid_docs + CONTAMINATED_DOCS
    )
    assert collect_row_counts(decontaminated_df, "doc_id", "text") == Counter(
        valid_docs
    )

    words_by_source = Counter()
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        words_by_source[row.source] += len(row.text.split())
    assert words_by_source["even"] > 2.9 * 30 * 200
    assert set(collect_row_counts(mixed_df, "doc_id")) <= set(
        collect_row_counts(decontaminated_df, "doc_id")
    )
    assert collect_row_counts(index_df, "doc_id") == collect_row_counts(
        mixed_df, "doc_id"
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
