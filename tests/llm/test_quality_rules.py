"""Test quality metrics against a Python reference, and policies and ablations on fixed examples."""

import random
from collections import Counter

from creasebook.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    ablate_rules,
    apply_policy,
    write_quality_metrics,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "ab ", "#<", " ", "\r\n", "\n", "😀\t", "\xa0"]
    corpus = [(size, "".join(rng.choices(fragments, k=size))) for size in range(150)]
    corpus += [*make_edge_case_documents(), (200, "again " * 50_000)]
    corpus.append((201, f"{generate_text(1, 100_000)} {generate_text(1, 9)}"))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_row_counts(
        write_quality_metrics(documents(spark, corpus)), *columns
    ) == Counter((doc_id, *compute_expected_metrics(text)) for doc_id, text in corpus)


def test_policies_and_ablations_read_only_stored_metrics(spark, tmp_path):
    texts = [
        generate_text(0, 50),
        generate_text(1, 49),
        f"{generate_text(2, 20)} ####",
        f"- {generate_text(3, 60)}",
        f"- {generate_text(4, 70)}... ",
        f"{generate_text(5, 60)} {'|' * 7}",
    ]
    metrics_df = write_quality_metrics(
        documents(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    assert all("/ledger/" in file for file in metrics_df.inputFiles())
    for policy, expected_ids in (
        (BASE_POLICY, {0, 3, 4, 5}),
        (STANDARD_POLICY, {0, 3}),
        (STRICT_POLICY, {0}),
    ):
        assert {
            row.doc_id for row in apply_policy(metrics_df, policy).collect() if row.kept
        } == expected_ids
    assert set(collect_row_counts(ablate_rules(metrics_df))) == {
        ("few_words", 2, 1, 49, "", "symbols"),
        ("symbols", 2, 1, 61, "", "few_words"),
        ("bullet_lines", 2, 1, 71, "", "ellipsis_lines"),
        ("ellipsis_lines", 1, 1, 71, "bullet_lines", "bullet_lines"),
    }


def test_empty_input_returns_empty_results(spark):
    metrics_df = write_quality_metrics(documents(spark, []))
    assert apply_policy(metrics_df).isEmpty() and ablate_rules(metrics_df).isEmpty()
