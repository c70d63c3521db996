"""Test the string kernel against a reference and the toxicity classifier on unseen text.

The toxic examples are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creasebook.llm import queries, toxicity
from creasebook.llm.string_kernel import DECAY, LENGTH, MAX_GAPS, Landmarks
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ("blockhead", "nincompoop", "dimwitted")
EXAMPLES = [
    (
        seed,
        f"{generate_text(seed, 6)} {INSULTS[seed % 3] * (seed % 4 == 0)} {generate_text(-seed - 999, 4)}.",
    )
    for seed in range(400)
]
LABELS = [(seed, int(seed % 4 == 0)) for seed, _ in EXAMPLES]


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, doc_id="int64", toxic="int32"))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (9001, 0),
        (9007, 0),
        (9009, 0),
        (77777, 1),
    ]
    docs = documents(spark, EXAMPLES + make_edge_case_documents())
    return toxicity.fit_toxicity(docs, make_labels_df(spark, LABELS + edge_case_labels))


def compute_reference_kernel(first: str, second: str) -> float:
    def extract_features(word: str) -> dict[str, float]:
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded)), LENGTH):
            gaps = positions[-1] - positions[0] + 1 - LENGTH
            if gaps <= MAX_GAPS:
                weights["".join(padded[i] for i in positions)] += DECAY**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    second_features = extract_features(second)
    return (
        sum(
            weight * second_features.get(key, 0)
            for key, weight in extract_features(first).items()
        )
        ** 2
    )


def test_kernel_matches_reference_and_features_reconstruct_it():
    rng = random.Random(0)
    words = ["".join(rng.choices("abñ😀", k=size % 12)) for size in range(48)]
    landmarks = Landmarks(words[:20])
    kernel = np.vstack(list(landmarks.kernel_blocks(words)))
    assert np.allclose(
        kernel, [[compute_reference_kernel(a, b) for b in words[:20]] for a in words]
    )
    features = kernel @ landmarks.projection()
    assert np.allclose(features @ features[:20].T, kernel)


@pytest.mark.parametrize(
    "insult",
    [
        *("blockhead", "NINCOMPOOP!", "b l o c k h e a d", "d.i.m.w.i.t.t.e.d"),
        *("blocxkhead", "nincompooop", "bloooooockheeeead", "ninxcompoqop"),
    ],
)
def test_detects_obfuscated_insults(model, insult):
    texts = [
        f"{generate_text(5000, 5)} {word} {generate_text(5001, 5)}"
        for word in (insult, "friend")
    ]
    toxic_score, benign_score = model.probabilities(pa.array(texts))
    assert toxic_score > 0.5 > benign_score


def test_scores_full_text_and_drops_only_toxic_rows(spark, model):
    toxic_rows = [
        (1, f"{generate_text(1, 50_000)} blockhead"),
        (9009, "nincompoop"),
        (None, "so dimwitted"),
    ]
    docs = documents(spark, make_edge_case_documents() + toxic_rows)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert Counter(doc_id for doc_id, score in scores if score >= 0.5) == {
        1: 1,
        9009: 1,
        None: 1,
    }
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_without_toxic_examples_drops_no_rows(spark, labels):
    docs = documents(spark, EXAMPLES[:8])
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, labels))
    assert toxicity.drop_toxic(docs, model).count() == 8


def test_training_sample_is_bounded_and_excludes_held_out_labels(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(toxicity, "fit_examples", lambda texts, *_: texts)
    docs = documents(spark, EXAMPLES)
    labels = make_labels_df(spark, LABELS)
    assert len(toxicity.fit_toxicity(docs, labels, texts_per_class=7)) == 14
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    training_texts = sorted(
        row.text for row in docs.filter(~queries.held_out()).collect()
    )
    assert queries.fit_toxicity_model(docs, str(tmp_path)) == training_texts


def test_f1_score_on_held_out_documents(spark, large_dir):
    labels = queries.read_table(spark, large_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion = collect_row_counts(predictions_df, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.88
    )


def test_repeated_benign_word_is_not_toxic(model):
    assert model.probabilities(pa.array(["head " * 500]))[0] < 0.5


@pytest.mark.parametrize("between", ["", " "])
def test_long_word_is_scored_in_chunks_without_truncation(model, between):
    letters = generate_text(6000, 20_000).replace(" ", "")
    text = between.join(letters)
    chunks = [
        t
        for t in toxicity.Sentences.of(pa.array([text])).tokens.to_pylist()
        if len(t) > 1
    ]
    assert max(map(len, chunks)) <= 64
    assert "".join(chunks) == letters
    toxic_score, benign_score = model.probabilities(
        pa.array([f"{text}. So dimwitted!", text])
    )
    assert toxic_score > 0.5 > benign_score
