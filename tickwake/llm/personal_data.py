"""Detect and redact personal data (PII) by parsing around anchor matches.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digits and keywords.
A small parser then expands each anchor to the enclosing address or number and validates it. Each
parser resumes where its last candidate ended, valid or not, so the scan is linear in text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.llm.columns import apply_row_udf, sanitize_text

# Base kinds are detected by format alone. The order of KINDS breaks ties when sorting spans.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    *(
        "spelt_email",
        "ipv6",
        "login",
        "dialled",
        "iban",
        "ssn",
        "account",
        "street",
        "secret",
    ),
)

_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>,"
    " redactions array<struct<start: bigint, end: bigint, replacement: string>>, text string"
)

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+"
)
_LAST_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_IPV6_GROUPS = re.compile(r"[0-9A-Fa-f:]*[0-9A-Fa-f]|:*")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[\w.~%!$&'*+,;=:-]+(?=@\w)")
# The separator allowed between a keyword and its value, followed by the value patterns.
_KEYWORD_SUFFIX = r"(?ai)(?: (?:number|no|nr|id))?[ .:#=]{1,4}"
_LOCAL_PHONE = re.compile(_KEYWORD_SUFFIX + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])\b")
_IBAN = re.compile(_KEYWORD_SUFFIX + r"(?-i:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))\b")
_SSN = re.compile(
    _KEYWORD_SUFFIX + r"((?!000|666|9)\d{3}[ -]?(?!00)\d{2}[ -]?(?!0000)\d{4})\b"
)
_ACCOUNT = re.compile(_KEYWORD_SUFFIX + r"([a-z]{0,3}[0-9](?:[ -]?[0-9]){5,19})\b")
_ASSIGNED_VALUE = re.compile(
    r"""(?a)["']? {0,3}[:=] {0,3}["']?([\w+/~!@#$%^*-]{8,}={0,2})"""
)
# A house number and up to three capitalised words before the street suffix, such as "Road".
_STREET_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w.'-]{0,19}){1,3}$"
)
_MAX_STREET_PREFIX_LENGTH = 70


class _Candidate(NamedTuple):
    start: int
    end: int
    valid: bool = True


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Scan the full ``text`` of each document and add its PII spans and redacted text.

    - ``spans``: ``kind``, ``start`` and ``end`` (exclusive) in code points, sorted by start and
      then by the order of :data:`KINDS`. Only spans of different kinds can overlap.
    - ``redactions``: edits that replace each group of overlapping spans with a placeholder such
      as ``[EMAIL]``. Sorted by descending offset so they can be applied sequentially.
    - ``redacted_text``: the text with these edits applied.

    A null text has no spans and stays null. All rows are preserved, including duplicates, and
    empty input produces empty output.
    """
    result = apply_row_udf(
        lambda: partial(_scan_and_redact, _automaton()), _RESULT_SCHEMA, sanitize_text()
    )
    return documents.withColumns(
        {
            "spans": result["spans"],
            "redactions": result["redactions"],
            "redacted_text": F.coalesce(result["text"], "text"),
        }
    )


def _parse_email(
    text: str, start: int, end: int, floor: int, domain=_DOMAIN
) -> _Candidate | None:
    span_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    domain_match = domain.match(text, end) if span_start < start else None
    return domain_match and _Candidate(span_start, domain_match.end())


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    span_start = _find_run_start(text, start, floor, string.digits)
    if span_start == start or not (match := _LAST_OCTETS.match(text, start)):
        return None
    octets = [octet.lstrip("0") for octet in text[span_start : match.end()].split(".")]
    return _Candidate(
        span_start, match.end(), all((len(o), o) <= (3, "255") for o in octets)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Candidate:
    span_start = _find_run_start(text, start, floor, string.hexdigits)
    span_end = _IPV6_GROUPS.match(text, start).end()
    address = text[span_start:span_end]
    adjacent_chars = text[span_start - 1 : span_start] + text[span_end : span_end + 1]
    # A match with fewer than three groups is more likely a slice or scope operator in source code.
    if sum(map(bool, address.split(":"))) < 3 or any(map(str.isalnum, adjacent_chars)):
        return _Candidate(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _Candidate(span_start, span_end, False)
    return _Candidate(span_start, span_end)


def _parse_card(text: str, start: int, end: int, floor: int) -> _Candidate:
    match = _DIGIT_GROUPS.match(text, start)
    digits = match[0].replace(" ", "").replace("-", "")
    return _Candidate(
        start, match.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _INTERNATIONAL_NUMBER.match(text, start)
    return match and _Candidate(
        start, match.end(), 9 <= sum(map(str.isdigit, match[0])) <= 15
    )


def _parse_login(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _USER_INFO.match(text, end)
    return match and _Candidate(*match.span())


def _parse_after_keyword(
    value: re.Pattern, text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    match = None if text[start - 1 : start].isalnum() else value.match(text, end)
    return match and _Candidate(*match.span(1))


def _parse_local_phone(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    candidate = _parse_after_keyword(_LOCAL_PHONE, text, start, end, floor)
    digit_count = candidate and sum(
        map(str.isdigit, text[candidate.start : candidate.end])
    )
    return candidate and candidate._replace(valid=7 <= digit_count <= 15)


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    candidate = _parse_after_keyword(_IBAN, text, start, end, floor)
    groups = text[candidate.start : candidate.end].split() if candidate else []
    # The match may include trailing uppercase words, so drop groups until the checksum passes.
    while len(iban := "".join(groups)) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return _Candidate(candidate.start, candidate.start + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_secret(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    # The keyword may be a suffix, as in "accessToken". Require both letters and digits to exclude
    # plain words and names.
    match = _ASSIGNED_VALUE.match(text, end)
    has_letters_and_digits = (
        match and any(map(str.isdigit, match[1])) and any(map(str.isalpha, match[1]))
    )
    return match and _Candidate(*match.span(1), has_letters_and_digits)


def _parse_street(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if text[end : end + 1].isalnum() or not text[start + 1].isupper():
        return None
    prefix_match = _STREET_PREFIX.search(
        text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return prefix_match and _Candidate(prefix_match.start(), end)


# Maps each kind to its lowercase anchors and parser. A parser takes the text, the anchor's start
# and end offsets, and ``floor``, the minimum start offset for a candidate.
_PARSERS: dict[str, tuple[list[str], Callable[..., _Candidate | None]]] = {
    "email": (["@"], _parse_email),
    "ip": ([f".{digit}" for digit in string.digits], _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": (["+"], _parse_phone),
    "spelt_email": (
        ["[at]", " [at]", "(at)", " (at)"],
        partial(_parse_email, domain=_OBFUSCATED_DOMAIN),
    ),
    "ipv6": ([":"], _parse_ipv6),
    "login": (["://"], _parse_login),
    "dialled": (
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        _parse_local_phone,
    ),
    "iban": (["iban"], _parse_iban),
    "ssn": (["ssn", "social security"], partial(_parse_after_keyword, _SSN)),
    "account": (
        ["account", "acct", "passport"],
        partial(_parse_after_keyword, _ACCOUNT),
    ),
    "street": (
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        _parse_street,
    ),
    "secret": (
        ["token", "secret", "password", "passwd", "_key", "apikey", "api key"],
        _parse_secret,
    ),
}


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parser) in _PARSERS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parser))
    automaton.make_automaton()
    return automaton


def _scan_and_redact(automaton: ahocorasick.Automaton, text: str) -> tuple:
    spans = []
    resume_offsets: dict[str, int] = {}
    # Lowercasing via ASCII keeps one character per code point, which preserves offsets.
    lowercase_text = text.encode("ascii", "replace").lower().decode()
    for last_index, (kind, length, parser) in automaton.iter(lowercase_text):
        start = last_index + 1 - length
        floor = resume_offsets.get(kind, 0)
        if start >= floor and (candidate := parser(text, start, last_index + 1, floor)):
            resume_offsets[kind] = candidate.end
            if candidate.valid:
                spans.append((kind, candidate.start, candidate.end))
    if not spans:
        return [], [], None
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return spans, *_redact(text, spans)


def _redact(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[tuple], str]:
    edits, segments, cursor = [], [], 0
    for kind, start, end in spans:
        if start >= cursor:
            edits.append((start, end, f"[{kind.upper()}]"))
            segments += [text[cursor:start], edits[-1][2]]
        elif end > cursor:
            edits[-1] = (edits[-1][0], end, edits[-1][2])
        cursor = max(cursor, end)
    return edits[::-1], "".join(segments) + text[cursor:]


def _find_run_start(text: str, end: int, floor: int, allowed_chars) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
