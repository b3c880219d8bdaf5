"""Test license scanning against a naive search and expression parsing against known results."""

import random
import re
import tracemalloc

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
)
from tickwake.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    read_tokens,
    to_postfix,
)
from tickwake.llm.licenses import NOTICES, _automaton, _scan, scan_licenses


def reference_notice_search(
    text: str | None, notices=NOTICES
) -> tuple[int, set[tuple]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(phrase, phrase.split()) for phrase in notices]
    return len(words), {
        (phrase, notices[phrase], i)
        for i, word in enumerate(words)
        for phrase, phrase_words in phrases
        if word == phrase_words[0] and words[i : i + len(phrase_words)] == phrase_words
    }


def test_finds_all_notice_occurrences(spark):
    rng = random.Random(3)
    fragments = [
        *list(NOTICES)[:8],
        "CC BY-NC",
        "cc by",
        "nc",
        "Under\nThe",
        "é",
        "K",
        "2",
    ]
    random_texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", ", ", "_", "", "\xa0"])
            for _ in range(12)
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[0],
        generate_prose(3, 50_000) + " cc by nc cc by nc",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    actual = [(row.n_words, set(map(tuple, row.notices))) for row in rows]
    assert actual == [reference_notice_search(text) for text in texts]
    assert [notice.word for notice in rows[-1].notices] == [50_000, 50_003]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_extracts_licenses_from_spdx_tags_and_prose(spark):
    cases = {
        None: ([], None, 0.0),
        "We submit licenses in the SPDX license identifier format.": ([], None, 0.0),
        "/* SPDX-License-Identifier: MIT OR GPL-2.0-only */ int x;": (
            ["gpl-2", "mit"],
            "mit OR gpl-2.0-only",
            0.2,
        ),
        "é <!-- SPDX-License-Identifier: (MIT) -->\nand more": (["mit"], "(mit)", 0.2),
        "SPDX-License-Identifier: MIT AND": (["unreadable-tag"], "unreadable-tag", 1.0),
        "Under the MIT License or, if you like, the GNU General Public License, version 3.": (
            ["gpl", "gpl-3", "mit"],
            "mit OR gpl-3",
            0.2,
        ),
        "MIT license or BSD license. Pictures: CC BY-NC. Maps: CC BY-NC.": (
            ["bsd", "cc-by-nc", "mit"],
            "(mit OR bsd) AND cc-by-nc",
            0.8,
        ),
    }
    rows = collect_sorted_by_id(scan_licenses(documents(spark, list(cases))))
    assert [(row.licenses, row.expression, row.restriction) for row in rows] == list(
        cases.values()
    )


def test_scan_is_independent_of_chunk_boundaries(spark):
    license_text = (
        "BSD license or, should you like it better: Permission is hereby granted, free of charge."
        " é SPDX-License-Identifier: GPL-2.0-only OR ISC\n"
    )
    # Texts are chunked at 256 KB, so the padding moves the boundary across every license byte.
    texts = [
        "x" * (2**18 - offset) + " " + license_text
        for offset in range(len(license_text) + 3)
    ]
    baseline, *chunked_rows = collect_sorted_by_id(
        scan_licenses(documents(spark, ["x " + license_text, *texts])).drop("text")
    )
    assert baseline.expression == "(gpl-2.0-only OR isc) AND (bsd OR mit)"
    for column in ("n_words", "notices", "licenses", "expression", "restriction"):
        assert [row[column] for row in chunked_rows] == [baseline[column]] * len(texts)


def test_scan_has_no_per_word_memory_overhead():
    text = b"so it is " * 1_000_000 + b"cc by nc"
    automaton = _automaton(NOTICES)
    tracemalloc.start()
    n_words, notices, *_ = _scan(automaton, 20, NOTICES, text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_words, notices) == (3_000_003, [("cc by nc", "cc-by-nc", 3_000_000)])
    assert peak < 3 * len(text)


@pytest.mark.parametrize(
    "expression, postfix",
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b and c or ((d))", "a b and c and d or"),
    ],
)
def test_to_postfix_respects_operator_precedence(expression, postfix):
    assert to_postfix(read_tokens(expression)) == postfix.split()


@pytest.mark.parametrize(
    "expression, restriction",
    [
        ("cc0-1.0 or gpl-3.0+ and busl-1.1", 0.0),
        ("(cc0-1.0 or gpl-3.0+) and busl-1.1", 0.8),
        ("gpl-2.0-only with classpath-exception-2.0", 0.4),
        ("gpl-2.0-only with some-exception", 0.6),
        ("apache-2.0 with llvm-exception", 0.2),
        ("mit and licenseref-ours", 1.0),
        ("(" * 5000 + "mit" + ")" * 5000, 0.2),
    ],
    ids=lambda value: str(value)[:40],
)
def test_evaluate_selects_least_restrictive_option(expression, restriction):
    assert evaluate(read_tokens(expression)).restriction == restriction


@pytest.mark.parametrize(
    "expression", ["", "or a", "a or", "(a", "a)", "()", "(a or b) with c"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(read_tokens(expression))
