"""Detect the licenses declared in documents.

A single Aho-Corasick pass over a text's words finds every notice phrase and SPDX identifier tag.
The expression after each tag, and any notices offered as alternatives, are then evaluated.
Long texts are scanned in chunks, so only one chunk's words are held in memory at a time.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tickwake.llm.columns import text_bytes, with_udf_columns
from tickwake.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    read_tokens,
    format_expression,
)
from tickwake.llm.words import pieces

# The most common notice phrases (lowercase), mapped to labels. Reports count these separately.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# All notice phrases, mapped to license labels.
NOTICES = {
    **BASE_NOTICES,
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2": "apache-2",
    "apache 2 0 license": "apache-2",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0-1",
    "cc by 3 0": "cc-by-3",
    "cc by 4 0": "cc-by-4",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"
UNREADABLE_TAG = "unreadable-tag"

_RESULT_SCHEMA = (
    "n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>,"
    " licenses array<string>, expression string, restriction double"
)
# Notices are alternatives when separated by at most this many words, one of which is "or".
_OR_LOOKBACK_WORDS = 6
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


class _PhraseMatch(NamedTuple):
    """A matched phrase with its word span and exclusive end byte offset.

    ``last_or`` is the word index of the last "or" in the lookback window, or -1 if there is none.
    """

    start: int
    end: int
    phrase: str
    end_byte: int
    last_or: int


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan each document's full ``text`` and add license metadata columns.

    - ``n_words``: the word count. Phrase matching ignores ASCII case, punctuation and line breaks.
    - ``notices``: the ``phrase``, ``label`` and 0-based starting ``word`` index of every match of
      the given phrases, in order and including overlapping matches.
    - ``licenses``: the sorted, distinct labels from notices and tags.
    - ``expression``: all license terms in the text, combined with AND; null if there are none.
    - ``restriction``: the restriction score of the most permissive option under these terms, from
      0 (no terms, or public domain) to 1 (all rights reserved, or unparseable terms).

    Null text is treated as empty. All rows are kept, including duplicates; empty input stays empty.
    """
    overlap = (
        max(len(phrase.split(" ")) for phrase in (*notices, SPDX_TAG))
        + _OR_LOOKBACK_WORDS
    )

    def build_scanner() -> partial:
        return partial(_scan, _automaton(notices), overlap, notices)

    return with_udf_columns(documents, build_scanner, _RESULT_SCHEMA, text_bytes())


def _automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _scan(
    automaton: ahocorasick.Automaton,
    overlap: int,
    notices: Mapping[str, str],
    text: bytes,
) -> tuple:
    n_words, matches = _find_phrases(automaton, overlap, text)
    if not matches:
        return n_words, [], [], None, 0.0

    matches.sort(key=lambda match: (match.start, -match.end))
    notice_matches = [match for match in matches if match.phrase != SPDX_TAG]
    tag_matches = [match for match in matches if match.phrase == SPDX_TAG]
    terms = {}
    for tokens in (
        *_tag_clauses(tag_matches, text),
        *_notice_clauses(notice_matches, notices),
    ):
        try:
            terms[format_expression(tokens)] = evaluate(tokens)
        except MalformedExpression:
            terms[UNREADABLE_TAG] = evaluate([UNREADABLE_TAG])

    notice_rows = [
        (match.phrase, notices[match.phrase], match.start) for match in notice_matches
    ]
    labels = {label for _, label, _ in notice_rows}.union(
        *(term.labels for term in terms.values())
    )
    clauses = [
        f"({clause})" if " OR " in clause and len(terms) > 1 else clause
        for clause in terms
    ]
    restriction = max((term.restriction for term in terms.values()), default=0.0)
    return (
        n_words,
        notice_rows,
        sorted(labels),
        " AND ".join(clauses) or None,
        restriction,
    )


def _find_phrases(
    automaton: ahocorasick.Automaton, overlap: int, text: bytes
) -> tuple[int, list[_PhraseMatch]]:
    """Return the word count and phrase matches, carrying ``overlap`` words between chunks."""
    matches, words, n_words, byte_offset = [], [], 0, 0
    for chunk in pieces(text.translate(_NORMALIZATION_TABLE)):
        carryover = words[-overlap:]
        words, base_idx = carryover + chunk.split(), n_words - len(carryover)
        spans = [
            span for span in _iter_matches(automaton, words) if span[1] > len(carryover)
        ]
        word_ends = _word_ends(chunk) if spans else None
        for start, end, phrase in spans:
            lookback = range(max(start - _OR_LOOKBACK_WORDS, 0), start)
            last_or = max(
                (base_idx + i for i in lookback if words[i] == b"or"), default=-1
            )
            end_byte = byte_offset + int(word_ends[end - 1 - len(carryover)])
            matches.append(
                _PhraseMatch(
                    base_idx + start, base_idx + end, phrase, end_byte, last_or
                )
            )
        n_words = base_idx + len(words)
        byte_offset = byte_offset + len(chunk)
    return n_words, matches


def _iter_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, int, str]]:
    line = f" {b' '.join(words).decode('latin-1')} "
    cursor = words_before = 0
    for last_space, phrase in automaton.iter(line):
        words_before += line.count(" ", cursor, last_space)
        cursor = last_space
        yield words_before - phrase.count(" ") - 1, words_before, phrase


def _word_ends(normalized_text: bytes) -> np.ndarray:
    in_word = np.frombuffer(normalized_text + b" ", np.uint8) != 0x20
    return np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1


def _tag_clauses(tags: list[_PhraseMatch], text: bytes) -> Iterator[list[str]]:
    """Yield the tokens after each SPDX tag. Tags without a colon are skipped as prose mentions."""
    if not tags:
        return
    lowercase_text = text.lower().decode("latin-1")
    for tag in tags:
        if lowercase_text.startswith(":", tag.end_byte):
            yield read_tokens(lowercase_text, tag.end_byte + 1)


def _notice_clauses(
    matches: list[_PhraseMatch], notices: Mapping[str, str]
) -> list[list[str]]:
    """Return one token list per group of alternatives, skipping notices nested in a longer one."""
    clauses: list[list[str]] = []
    prev_end = 0
    for match in matches:
        if match.end > prev_end:
            within_lookback = clauses and match.start - prev_end <= _OR_LOOKBACK_WORDS
            if within_lookback and match.last_or >= prev_end:
                clauses[-1] += ["or", notices[match.phrase]]
            else:
                clauses.append([notices[match.phrase]])
            prev_end = match.end
    return clauses
