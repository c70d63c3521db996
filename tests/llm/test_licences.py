"""Test licence notices against a brute-force search and SPDX expressions against known values."""

import random
import re
from collections import Counter

import pytest

from creasebook.llm.licences import (
    LICENCE_PHRASES,
    LicencePolicy,
    scan_licences,
    to_postfix,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def test_notices_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *LICENCE_PHRASES,
        "CC-BY",
        "cc\n\nby",
        "xcc by",
        "cc byé",
        "ALL",
        "rights_reserved",
        "sa",
    ]
    fragments.append("1")
    texts = [
        rng.choice(" ,\t").join(rng.choices(fragments, k=size % 9))
        for size in range(200)
    ]
    corpus = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (None, f"{generate_text(1, 30_000)} cc by cc by"),
    ]

    expected = Counter()
    for doc_id, text in corpus:
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        ngrams = {
            (i, " ".join(words[i : i + n]))
            for i in range(len(words))
            for n in range(1, 9)
        }
        expected[
            doc_id,
            len(words),
            tuple(sorted(ngram for ngram in ngrams if ngram[1] in LICENCE_PHRASES)),
        ] += 1
    assert expected == Counter(
        (row.doc_id, row.n_words, tuple(sorted(notice[:2] for notice in row.notices)))
        for row in scan_licences(documents(spark, corpus)).collect()
    )
    assert scan_licences(documents(spark, [])).isEmpty()


def test_assigns_licence_labels_and_scores(spark):
    # These notices are test data only and do not license anything.
    tag = "SPDX-License-Identifier:"
    cases = {
        "nothing to see": ([], 0.0),
        "MIT License. All rights reserved.": (["mit", "reserved"], 1.0),
        "under CC BY-NC 4.0": (["cc-by", "cc-by-nc"], 0.9),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
        f"/* {tag} CC-BY-NC-4.0 OR MIT */\ncode": (["cc-by", "cc-by-nc", "mit"], 0.1),
        f"<!-- {tag} MIT -->\n# {tag} GPL-2.0+": (["gpl", "mit"], 0.6),
        f"{tag} (MIT": (["unknown"], 0.8),
    }
    results = (
        scan_licences(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [(row.labels, row.score) for row in results] == list(cases.values())


@pytest.mark.parametrize(
    "expression, restriction",
    [
        ("MIT OR GPL-3.0-only AND AGPL-3.0", 0.1),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0", 0.7),
        ("MPL-2.0 and GPL-2.0 WITH Classpath-exception-2.0", 0.45),
        ("LicenseRef-own", 0.8),
        ("(" * 5000 + "CC0-1.0" + ")" * 5000, 0.0),
    ],
    ids=["precedence", "brackets", "exception", "unknown", "deep"],
)
def test_evaluates_spdx_expressions(expression, restriction):
    assert LicencePolicy().evaluate(expression)[0] == pytest.approx(restriction)


@pytest.mark.parametrize(
    "expression", ["", "a b", "a and", "or a", "(a", "a)", "()", "a (b)"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)
