"""Test that token files round-trip the tokenizer output when read with or without Spark."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from creasebook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

EDGE_CASE_TEXT = (
    "It's  e\u0301 \u0301x\t'll <|endoftext|>a 12,5\u2003ΟΔΟΣ\r\n\x1c" + "w" * 90
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, end_id, word_by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_round_trip_in_doc_id_order(
    spark, tmp_path, many_tasks, name, end_id, word_by_word
):
    corpus = [
        *make_edge_case_documents(),
        (5, EDGE_CASE_TEXT),
        *((500 - n, generate_text(n, n)) for n in range(120)),
    ]
    output_dir = tmp_path / "token files"
    docs = documents(spark, corpus)
    tokenizer_path = get_tokenizer_path(name)
    write_token_files(
        docs,
        tokenizer_path,
        end_id,
        str(output_dir),
        word_by_word,
        tokens_per_file=4000,
    )
    # Simulate an orphaned partial file from a task that failed mid-write.
    (output_dir / "000000-0000-lost.tokens").write_bytes(b"\x01")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for doc_id, text in corpus
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in corpus),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    parts = pq.read_table(output_dir / "manifest").sort_by("base").to_pylist()
    tokens = [
        np.memmap(Path(output_dir, f"{p['name']}.tokens"), p["dtype"], "r")
        for p in parts
    ]
    offsets = [
        np.fromfile(output_dir / f"{p['name']}.offsets", "<u8")[:-1] + p["base"]
        for p in parts
    ]
    assert len(parts) > 7
    assert np.concatenate(tokens).astype("<u4").tobytes() == b"".join(
        row.ids for row in rows
    )
    assert np.concatenate(offsets).tolist() == [row.start for row in rows]


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        get_tokenizer_path("word_bpe_49k.json"),
        2,
        str(tmp_path),
    )
    assert read_token_files(spark, write_token_files(*args)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
