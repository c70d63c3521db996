"""Detect licence notices and SPDX tags in documents and score how much they restrict reuse.

An Aho-Corasick automaton matches all phrases in a single pass over the words of a text. When it
finds an SPDX tag, the expression that follows is converted to postfix notation with the
shunting-yard algorithm and evaluated.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from creasebook.llm import rows
from creasebook.llm.arrays import split_batches, to_utf8_bytes

# Maps each notice phrase to its licence family.
LICENCE_PHRASES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0": "cc0",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "unlicense",
}

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse permitted). An SPDX
# identifier is mapped to a family by longest prefix match.
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "cc-by": 0.2,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}

UNKNOWN_LICENCE = "unknown"

_SPDX_TAG_PHRASE = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+:() \t-]*)")
_EXPRESSION_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

_NOTICE_TYPE = pa.struct(
    [("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]
)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("notices", pa.list_(_NOTICE_TYPE)),
        ("expressions", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def to_postfix(expression: str) -> list[str]:
    """Convert an SPDX expression to lowercase postfix tokens. Precedence is WITH > AND > OR."""
    output, operators, expects_operand = [], [], True
    for token in _EXPRESSION_TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand == (token == ")" or token in _OPERATOR_PRECEDENCE):
            raise ValueError(f"unexpected {token!r} in {expression!r}")
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                raise ValueError(f"unmatched bracket in {expression!r}")
            operators.pop()
        elif token in _OPERATOR_PRECEDENCE:
            while (
                operators
                and _OPERATOR_PRECEDENCE.get(operators[-1], 0)
                >= _OPERATOR_PRECEDENCE[token]
            ):
                output.append(operators.pop())
            operators.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _OPERATOR_PRECEDENCE
    if expects_operand or "(" in operators:
        raise ValueError(f"incomplete expression {expression!r}")
    return output + operators[::-1]


@dataclass(frozen=True)
class LicencePolicy:
    """Notice phrases and restriction scores. A WITH exception scales a licence's score."""

    phrases: Mapping[str, str] = field(default_factory=LICENCE_PHRASES.copy)
    restrictions: Mapping[str, float] = field(default_factory=RESTRICTION_SCORES.copy)
    unknown_restriction: float = 0.8
    exception_factor: float = 0.75

    def restriction(self, label: str) -> float:
        return self.restrictions.get(label, self.unknown_restriction)

    def family(self, identifier: str) -> str:
        name = identifier.rstrip("+.") + "-"
        prefix_matches = (
            family for family in self.restrictions if name.startswith(f"{family}-")
        )
        return max(prefix_matches, key=len, default=UNKNOWN_LICENCE)

    def evaluate(self, expression: str) -> tuple[float, set[str]]:
        """Return the restriction score and licence families of an SPDX expression.

        OR lets the user choose, so it takes the lower score. AND imposes both licences, so it takes
        the higher one. A malformed expression is treated as an unknown licence.
        """
        try:
            postfix = to_postfix(expression)
        except ValueError:
            return self.unknown_restriction, {UNKNOWN_LICENCE}
        stack = []
        for token in postfix:
            if token not in _OPERATOR_PRECEDENCE:
                family = self.family(token)
                stack.append((self.restriction(family), {family}))
                continue
            (right_score, right_families), (left_score, left_families) = (
                stack.pop(),
                stack.pop(),
            )
            if token == "with":
                stack.append((left_score * self.exception_factor, left_families))
            else:
                combine = min if token == "or" else max
                stack.append(
                    (combine(left_score, right_score), left_families | right_families)
                )
        return stack[0]


def scan_licences(docs: DataFrame, policy: LicencePolicy | None = None) -> DataFrame:
    """Scan each document for licence notices and SPDX expressions.

    Returns ``doc_id``, ``n_words``, ``notices``, ``expressions``, ``labels`` and ``score`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice
    is a phrase match on consecutive words, and its ``word`` field is the zero-based index of the
    first one. Overlapping matches are all reported. ``score`` is the highest restriction score of
    any notice or SPDX expression, or 0 if there are none. It ignores phrases nested in a longer
    phrase or in an expression.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with
    a null id are each reported. An empty input gives an empty result. Other columns are ignored.
    """
    rows.configure_arrow_batch_size(docs.sparkSession)
    scan = partial(_scan_batches, policy or LicencePolicy())
    return rows.texts(docs).mapInArrow(scan, from_arrow_schema(_RESULT_SCHEMA))


def _normalise_words(text: bytes) -> str:
    """Return the words separated and surrounded by single spaces, one character per byte."""
    return b" ".join(
        [b"", *text.translate(_WORD_TRANSLATION_TABLE).split(), b""]
    ).decode("latin-1")


class _LicenceScanner:
    def __init__(self, policy: LicencePolicy):
        self.policy = policy
        self.automaton = ahocorasick.Automaton()
        for phrase in (*policy.phrases, _SPDX_TAG_PHRASE):
            pattern = _normalise_words(phrase.encode())
            self.automaton.add_word(pattern, (len(pattern), phrase))
        self.automaton.make_automaton()

    def matches(self, normalised_text: str) -> list[tuple[int, int, str]]:
        """Return (start, end, phrase) for every match, in leftmost-longest order."""
        raw_matches = self.automaton.iter(normalised_text)
        spans = (
            (end + 1 - length, end, phrase) for end, (length, phrase) in raw_matches
        )
        return sorted(spans, key=lambda match: (match[0], -match[1]))

    def strictest(self, matches: list[tuple[int, int, str]]) -> float:
        score, max_end = 0.0, -1
        for _, end, phrase in matches:
            if end > max_end and phrase != _SPDX_TAG_PHRASE:
                score = max(score, self.policy.restriction(self.policy.phrases[phrase]))
                max_end = end
        return score

    def scan(self, text: bytes) -> dict:
        normalised_text = _normalise_words(text)
        matches = self.matches(normalised_text)
        notices, word_index, prev_start = [], 0, 0
        for start, _, phrase in matches:
            word_index = word_index + normalised_text.count(" ", prev_start, start)
            prev_start = start
            if phrase != _SPDX_TAG_PHRASE:
                notices.append((word_index, phrase, self.policy.phrases[phrase]))

        expressions = []
        if len(notices) < len(matches):
            expressions = [
                tag.decode().strip(" \t-")
                for tag in _SPDX_TAG_PATTERN.findall(text.lower())
            ]
            matches = self.matches(
                _normalise_words(
                    _SPDX_TAG_PATTERN.sub(_SPDX_TAG_PHRASE.encode(), text.lower())
                )
            )
        evaluations = [self.policy.evaluate(expression) for expression in expressions]
        labels = {label for _, _, label in notices}.union(
            *(families for _, families in evaluations)
        )
        return {
            "n_words": normalised_text.count(" ") - 1,
            "notices": notices,
            "expressions": expressions,
            "labels": sorted(labels),
            "score": max(
                [self.strictest(matches), *(score for score, _ in evaluations)]
            ),
        }


def _scan_batches(
    policy: LicencePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = _LicenceScanner(policy)
    for batch in split_batches(batches, 4 << 20):
        documents = zip(batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"]))
        results = [
            {"doc_id": doc_id, **scanner.scan(text)} for doc_id, text in documents
        ]
        yield pa.RecordBatch.from_pylist(results, schema=_RESULT_SCHEMA)
