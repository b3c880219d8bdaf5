"""Test anchor-based PII detection against regexes. All addresses, numbers and secrets are fake."""

import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
)
from tickwake.llm.personal_data import BASE_KINDS, find_personal_data


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(card_digits: list[int]) -> bool:
    terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(card_digits))]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(digits(m)) <= 19 and is_luhn_valid(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_expansion_matches_regex_scan(spark):
    rng = random.Random(4)
    fragments = [
        *"a@..+- ()0179é🙂İ٣",
        "255",
        "256",
        "0001",
        "1.2.3",
        "x.org",
        "+49 30",
    ]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        generate_prose(4, 50_000) + " last@example.org",
    ]
    rows = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    actual = [
        [tuple(span) for span in row.spans if span.kind in BASE_KINDS] for row in rows
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_KINDS)
    for row in rows:
        text = row.text
        for start, end, placeholder in row.redactions:
            text = text[:start] + placeholder + text[end:]
        assert text == row.redacted_text


def test_redacts_each_pii_kind(spark):
    cases = {
        "🙂 mailto:Ann.Lee@example.org.": "🙂 mailto:[EMAIL].",
        "ann [at] example [dot] org, bo(at)example.org": "[SPELT_EMAIL], [SPELT_EMAIL]",
        "from 192.0.2.7 and 2001:db8::8a2e:7334.": "from [IP] and [IPV6].",
        "see https://ann:secret@localhost/x": "see https://[LOGIN]@localhost/x",
        "Tel: (030) 555-0100, or +1 (202) 555-0143": "Tel: [DIALLED], or [PHONE]",
        "IBAN: DE89 3704 0044 0532 0130 00 BIC NONE": "IBAN: [IBAN] BIC NONE",
        "Social Security number 078-05-1120": "Social Security number [SSN]",
        "Account no. 12345678 is due": "Account no. [ACCOUNT] is due",
        "at 12b Old Example Street, left": "at [STREET], left",
        'token = "0a1b2c3d4e5f", {"apiKey": "x9/Yz+12=="}': (
            'token = "[SECRET]", {"apiKey": "[SECRET]"}'
        ),
        "DB_PASSWORD=hunter2hunter2.": "DB_PASSWORD=[SECRET].",
        "4111 1111 1111 1111@example.org!": "[CARD]!",
    }
    rows = collect_sorted_by_id(find_personal_data(documents(spark, list(cases))))
    assert [row.redacted_text for row in rows] == list(cases.values())


def test_near_misses_and_adversarial_inputs_are_not_redacted(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "at 10:30:15, std::vector and a[1::2], @ann, version 1.2.3, 999.1.1.1",
        "card 4111 1111 1111 1112, IBAN DE00 3704 0044 0532 0130 00, SSN 000-12-3456",
        "the hotel 1234567 is 3 miles down the road; https://example.org/a",
        "token = next_token(), the secret: patience, password: 12, primary_key = 20240102",
        *(
            fragment * 100_000
            for fragment in ("1", "1 ", "a@", "+", ":", "a:", "://", "token=")
        ),
    ]
    rows = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    assert [(row.spans, row.redacted_text) for row in rows] == [
        ([], text) for text in texts
    ]
    assert find_personal_data(documents(spark, [])).collect() == []
