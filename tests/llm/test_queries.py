"""Test the built-in corpus queries on sample data against expected schemas or reference SQL."""

import pytest

from creasebook.llm import queries, sql
from creasebook.llm.__main__ import main
from tests.comparison import assert_matches_sql

COLUMNS = {
    "source_mix": "size bigint, source_size bigint, target double, taken bigint, source string",
    "toxicity_scores": "held_out boolean, score double, predicted int",
    "token_export": "start bigint, n_tokens bigint, ids_crc32 bigint",
    "benchmark_leaks": "contaminated boolean, n_items bigint, containment double",
    "licence_report": "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    "quality_verdicts": "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, failed_rules string, "
    "policy_version int",
}


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "passage_dedup", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result, sample_dir, getattr(sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", COLUMNS)
def test_query_returns_expected_schema_and_one_row_per_document(
    spark, sample_dir, name
):
    result = getattr(queries, name)(spark, sample_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == f"doc_id bigint, {COLUMNS[name]}"
    id_rows = (
        queries.read_table(spark, sample_dir, "documents").select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in result.collect()) == sorted(
        row.doc_id for row in id_rows
    )


def test_cli_runs_job_and_writes_output(spark, sample_dir, tmp_path):
    main(["licence_report", sample_dir, str(tmp_path / "report")])
    assert (
        not spark.read.parquet(str(tmp_path / "report"))
        .filter("labels = 'mit'")
        .isEmpty()
    )
