"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs, so
an insult is still detected when characters are inserted into it. A linear SVM is trained on
Nystroem features built from landmark words. The fitted SVM has one coefficient per landmark, and
scoring a corpus takes a single pass with no shuffle.

A label may apply to a single sentence or to a longer text. Every sentence of a clean text counts as
negative, and the highest-scoring sentence of a toxic text counts as positive (Andrews et al.,
"Support Vector Machines for Multiple-Instance Learning", 2002). A logistic regression then
calibrates the sentence margins of each text into a probability.
"""

import random
import re
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm import rows
from creasebook.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    text_chunk_ranges,
)
from creasebook.llm.columns import coalesce_to_empty
from creasebook.llm.string_kernel import Landmarks
from creasebook.llm.word_memo import WordCache
from creasebook.operators.ranking import top_n_per_group

# Longer sentences and words are split into chunks of these sizes before scoring.
_SENTENCE_WORDS, _WORD_CHARACTERS = 24, 64
_STRETCHED_LETTER = re.compile(r"(.)\1{2,}")
_FEWEST_SPACED_LETTERS = 3
_RELABELLINGS = 3
# Inverse regularisation strength (C) for the SVM and for the calibration model.
_MARGIN_COST, _CURVE_COST = 0.5, 5.0
# Data augmentation: every toxic training sentence, and one in ``_DISGUISED_ONE_IN`` whole texts,
# also gets an obfuscated copy with up to ``_MOST_INSERTIONS`` letters inserted per word.
_DISGUISED_ONE_IN, _MOST_INSERTIONS = 6, 2


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences and dictionary-encoded as indices into ``tokens``.

    The ``words`` of sentence s start at ``word_offsets[s]``. They are deduplicated so that
    repeating a harmless word cannot inflate the margin. The sentences of text t start at
    ``text_offsets[t]``, and every text has at least one.
    """

    tokens: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        wrapped_texts = pc.replace_substring_regex(
            texts, rf"\S{{{_WORD_CHARACTERS}}}", r"\0 "
        )
        token_lists = pc.ascii_split_whitespace(wrapped_texts)
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy().copy()
        text_starts = token_lists.offsets.to_numpy()
        last_chars = pc.utf8_slice_codeunits(encoded.dictionary, -1)
        ends_sentence = pc.is_in(last_chars, pa.array([".", "!", "?"])).to_numpy(
            zero_copy_only=False
        )
        starts_sentence = np.concatenate([[True], ends_sentence[token_ids]])
        starts_sentence[text_starts] = True
        starts = np.flatnonzero(starts_sentence)
        chunk_counts = -(-np.diff(starts) // _SENTENCE_WORDS)
        word_offsets = np.append(
            concat_ranges(starts[:-1], chunk_counts, _SENTENCE_WORDS), len(token_ids)
        )

        positions, joined_words = _find_spaced_out_words(
            encoded.dictionary, token_ids, text_starts
        )
        token_ids[positions] = len(encoded.dictionary) + np.arange(len(joined_words))
        tokens = pa.concat_arrays(
            [encoded.dictionary, pa.array(joined_words, texts.type)]
        )

        sentence_keys = np.arange(len(word_offsets)) << 32
        packed_keys = np.sort(
            np.repeat(sentence_keys[:-1], np.diff(word_offsets)) | token_ids
        )
        distinct_keys = packed_keys[run_start_mask(packed_keys)]
        text_offsets = np.searchsorted(word_offsets, text_starts)
        return cls(
            tokens,
            distinct_keys & 0xFFFFFFFF,
            np.searchsorted(distinct_keys, sentence_keys),
            text_offsets,
        )

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values[self.words], self.word_offsets[:-1])

    def text_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )

    def worst(self, margins: np.ndarray) -> np.ndarray:
        """Return the index of the highest-margin sentence in each text."""
        return np.lexsort((-margins, self.text_of()))[self.text_offsets[:-1]]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: maximum, total and per-word severity.

        Repeated sentences within a text are deduplicated by margin.
        """
        text_starts = self.text_offsets[:-1]
        severity = np.clip((margins + 1) / 2, 0, 2)
        flagged = np.flatnonzero(severity)
        text_ids = self.text_of()
        flagged = flagged[np.lexsort((margins[flagged], text_ids[flagged]))]
        severity[flagged[~run_start_mask(text_ids[flagged], margins[flagged])]] = 0
        total_severity = np.add.reduceat(
            severity * np.minimum(severity, 1), text_starts
        )
        density = (
            100 * total_severity / (np.diff(self.word_offsets[self.text_offsets]) + 100)
        )
        max_severity = np.minimum(np.maximum.reduceat(severity, text_starts), 1)
        return np.column_stack(
            [max_severity, np.tanh(total_severity / 3), np.sqrt(density)]
        )


def _find_spaced_out_words(
    tokens: pa.Array, token_ids: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Return the start positions and joined forms of spaced-out words such as "w o r d"."""
    trimmed = pc.utf8_trim(tokens, string.punctuation)
    is_single_char = (pc.utf8_length(trimmed).to_numpy() == 1)[token_ids]
    is_run_start = run_start_mask(is_single_char)
    is_run_start[text_starts[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(token_ids))
    is_spaced_out = is_single_char[starts] & (lengths >= _FEWEST_SPACED_LETTERS)
    chunk_counts = -(-lengths[is_spaced_out] // _WORD_CHARACTERS)
    ends = np.repeat((starts + lengths)[is_spaced_out], chunk_counts)
    starts = concat_ranges(starts[is_spaced_out], chunk_counts, _WORD_CHARACTERS)
    lengths = np.minimum(ends - starts, _WORD_CHARACTERS)
    letters = "".join(
        trimmed.take(token_ids[concat_ranges(starts, lengths)]).to_pylist()
    )
    offsets = counts_to_offsets(lengths).tolist()
    return starts, [letters[start:end] for start, end in zip(offsets, offsets[1:])]


def _normalise_tokens(tokens: pa.Array) -> list[str]:
    """Lowercase tokens, strip non-letters and collapse runs of 3+ identical letters to one."""
    letters = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")
    return [
        _STRETCHED_LETTER.sub(r"\1", word)
        for word in letters.to_numpy(zero_copy_only=False)
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    A sentence's margin is ``bias`` plus its words' kernel values weighted by ``coefficients``.
    """

    landmarks: Landmarks = field(compare=False)
    coefficients: np.ndarray = field(compare=False)
    bias: float = field(compare=False)
    calibration: np.ndarray = field(compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4, init=False)

    def score(self, text: str) -> Column:
        """Return the toxicity probability of the ``text`` column, treating null as empty."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunk_scores = [
                    self.probabilities(texts[start:end])
                    for start, end in text_chunk_ranges(texts, 2 << 20)
                ]
                yield pa.array(np.concatenate([[], *chunk_scores]))

        return toxicity(coalesce_to_empty(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        lowercased = pc.utf8_lower(sentences.tokens)
        encoded = pc.utf8_trim(lowercased, string.punctuation).dictionary_encode()
        values = _get_worker_cache(self)(encoded.dictionary).to_numpy()
        features = sentences.evidence(
            sentences.sums(values[encoded.indices.to_numpy()]) + self.bias
        )
        # Round away floating-point noise that depends on how the rows were batched.
        return _sigmoid(_add_intercept(features) @ self.calibration).round(9)

    def word_values(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the sentence margin."""
        return pa.array(
            self.landmarks.weighted_sums(_normalise_tokens(words), self.coefficients)
        )


@lru_cache(maxsize=1)
def _get_worker_cache(model: ToxicityModel) -> WordCache:
    """Return the word cache shared by a Python worker's tasks, which each get a model copy."""
    return WordCache(model.word_values)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 1000,
    max_text_length: int = 8000,
    n_landmarks: int = 256,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` found in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training runs on the driver with a bounded sample: up to ``texts_per_class`` documents per class
    are sampled by id hash, then those longer than ``max_text_length`` characters are dropped. Null
    labels and ids are ignored, an id with conflicting labels is treated as toxic, and identical
    texts are deduplicated. If either class has no examples, every text gets the same score.
    """
    doc_labels = (
        labels.select(rows.doc_id(), F.col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = top_n_per_group(
        doc_labels, ["toxic"], [F.xxhash64("doc_id"), "doc_id"], texts_per_class
    )
    short_docs = rows.texts(docs).filter(F.length("text") <= max_text_length)
    # At most 2 * ``texts_per_class`` rows are broadcast, and one text is collected for each.
    sample = (
        short_docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text"))
    )
    examples = sorted({(text, toxic) for _, toxic, text in sample.collect()})
    toxic_rate = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 2)
    texts = [text for text, _ in examples]
    toxic = [label for _, label in examples]
    return fit_examples(texts, toxic, toxic_rate, n_landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

    The score depends only on the text. Null or empty text scores the same as text with no insults,
    and long texts are scored in full. Duplicate rows and rows with a null id are all scored, empty
    input gives empty output, and other columns are ignored.
    """
    rows.configure_arrow_batch_size(docs.sparkSession)
    return docs.select(rows.doc_id(), model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, keeping all columns."""
    rows.configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score("text") < threshold)


def fit_examples(
    texts: Sequence[str], labels: Sequence[int], toxic_rate: float, n_landmarks: int
) -> ToxicityModel:
    """Fit a model on in-memory texts, calibrated to a corpus base rate of ``toxic_rate``."""
    if len(set(labels)) < 2:
        log_odds = np.log(toxic_rate / (1 - toxic_rate))
        return ToxicityModel(
            Landmarks([]), np.zeros(0), -1.0, np.array([0, 0, 0, log_odds])
        )
    rng = random.Random(0)
    obfuscated_texts = [
        _obfuscate_with_insertions(text, rng) for text in texts[::_DISGUISED_ONE_IN]
    ]
    toxic = np.array([*labels, *labels[::_DISGUISED_ONE_IN]], dtype=bool)
    sentences = Sentences.of(pa.array([*texts, *obfuscated_texts], pa.large_string()))
    landmarks, coefficients, bias, margins = _fit_svm(
        sentences, toxic, len(texts), n_landmarks
    )

    sample_weights = np.where(
        toxic, toxic_rate / toxic.mean(), (1 - toxic_rate) / (1 - toxic.mean())
    )
    sample_weights[len(texts) :] *= _DISGUISED_ONE_IN
    targets = np.where(toxic, 1.0, -1.0)
    calibration = _minimise_loss(
        _logistic_loss,
        sentences.evidence(margins),
        targets,
        _CURVE_COST * sample_weights,
    )
    return ToxicityModel(landmarks, coefficients, bias, calibration)


def _fit_svm(
    sentences: Sentences, toxic: np.ndarray, n_original: int, n_landmarks: int
) -> tuple[Landmarks, np.ndarray, float, np.ndarray]:
    """Fit the SVM and return its landmarks, coefficients, bias and per-sentence margins.

    Landmarks are selected only from the first ``n_original`` texts, which are not obfuscated, so
    the model has to generalise from a word's original form to its obfuscated variants.
    """
    encoded = pa.array(
        _normalise_tokens(sentences.tokens), pa.large_string()
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_to_word = encoded.indices.to_numpy().astype(np.int64)
    z_scores = _toxicity_z_scores(sentences, token_to_word, toxic[:n_original])
    landmarks = Landmarks(
        vocabulary[np.argsort(-z_scores, kind="stable")[:n_landmarks]]
    )
    projection = landmarks.projection()
    rng = random.Random(1)

    def build_features(sentence_ids: np.ndarray, obfuscate: bool = False) -> np.ndarray:
        lengths = np.diff(sentences.word_offsets)[sentence_ids]
        words = vocabulary[
            token_to_word[
                sentences.words[
                    concat_ranges(sentences.word_offsets[sentence_ids], lengths)
                ]
            ]
        ]
        if obfuscate:
            words = [_obfuscate_with_insertions(word, rng) for word in words]
        return _sentence_kernel(words, lengths, landmarks) @ projection

    margins = sentences.sums(np.maximum(z_scores, 0)[token_to_word] ** 4)
    negatives = np.zeros(0, dtype=np.int64)
    for _ in range(_RELABELLINGS):
        top_sentences = sentences.worst(margins)
        negatives = np.union1d(negatives, top_sentences[~toxic])
        original_positives = top_sentences[:n_original][toxic[:n_original]]
        features = np.vstack(
            [
                build_features(negatives),
                build_features(top_sentences[toxic]),
                build_features(original_positives, True),
            ]
        )
        targets = np.where(np.arange(len(features)) < len(negatives), -1.0, 1.0)
        weights = _minimise_loss(
            _squared_hinge_loss, features, targets, np.full(len(targets), _MARGIN_COST)
        )
        coefficients = projection @ weights[:-1]
        bias = float(weights[-1])
        margins = (
            sentences.sums(
                landmarks.weighted_sums(vocabulary, coefficients)[token_to_word]
            )
            + bias
        )
    return landmarks, coefficients, bias, margins


def _obfuscate_with_insertions(text: str, rng: random.Random) -> str:
    def insert_letters(match: re.Match) -> str:
        letters = list(match[0])
        for _ in range(rng.randint(1, _MOST_INSERTIONS)):
            letters.insert(
                rng.randrange(1, len(letters)), rng.choice(string.ascii_lowercase)
            )
        return "".join(letters)

    return re.sub(r"\w{4,}", insert_letters, text)


def _toxicity_z_scores(
    sentences: Sentences, token_to_word: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return a z-score per word measuring how over-represented it is in toxic texts.

    Only the first ``len(toxic)`` texts are counted.
    """
    text_ids = np.repeat(sentences.text_of(), np.diff(sentences.word_offsets))
    pair_keys = np.sort(
        (token_to_word[sentences.words] * len(toxic) + text_ids)[text_ids < len(toxic)]
    )
    word_ids, text_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], len(toxic))
    doc_freq = np.bincount(word_ids, minlength=len(token_to_word))
    toxic_rate = toxic.mean()
    excess = (
        np.bincount(word_ids, toxic[text_ids], len(token_to_word))
        - doc_freq * toxic_rate
    )
    return (excess / np.sqrt((doc_freq + 2) * toxic_rate * (1 - toxic_rate)))[
        : token_to_word.max() + 1
    ]


def _sentence_kernel(
    words: Sequence[str], lengths: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    """Compute the sentence-by-landmark kernel matrix from the sentences' flattened ``words``."""
    sentence_ids = np.repeat(np.arange(len(lengths)), lengths)
    kernel = np.zeros((len(lengths), len(landmarks.words)))
    for block in landmarks.kernel_blocks(words):
        block_sentence_ids = sentence_ids[: len(block)]
        sentence_ids = sentence_ids[len(block) :]
        starts = np.flatnonzero(run_start_mask(block_sentence_ids))
        kernel[block_sentence_ids[starts]] += np.add.reduceat(block, starts)
    return kernel


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


Loss = tuple[np.ndarray, np.ndarray, np.ndarray]


def _squared_hinge_loss(margins: np.ndarray) -> Loss:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _logistic_loss(margins: np.ndarray) -> Loss:
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _minimise_loss(
    loss_fn: Callable[[np.ndarray], Loss],
    features: np.ndarray,
    targets: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Fit an L2-regularised classifier's weights and bias by Newton's method with step halving.

    ``loss_fn`` returns the loss and its first two derivatives at each signed margin.
    """
    signed_features = _add_intercept(features) * targets[:, None]
    weights = np.zeros(signed_features.shape[1])

    def objective(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate / 2 + costs @ loss_fn(signed_features @ candidate)[0]
        )

    for _ in range(50):
        _, slope, curvature = loss_fn(signed_features @ weights)
        hessian = (
            np.eye(len(weights))
            + (signed_features.T * (costs * curvature)) @ signed_features
        )
        step = np.linalg.solve(hessian, weights + signed_features.T @ (costs * slope))
        while np.abs(step).max() > 1e-6 and objective(weights - step) > objective(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights = weights - step
    return weights
