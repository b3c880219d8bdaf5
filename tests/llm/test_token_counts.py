"""Compare incremental token counts with a full re-encoding of the edited text."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
)
from tests.llm.test_bpe import PIECES, WORDS, parametrize_tokenizers, expected_ids, load
from tickwake.llm.token_counts import EDITS_TYPE, count_tokens, count_with_edits

EDITED_DOCUMENT_SCHEMA = f"doc_id int, text string, edits {EDITS_TYPE}"
texts = st.lists(st.sampled_from(PIECES + [" w"] * 20 + [" y" * 40]), max_size=120).map(
    "".join
)
edits = st.lists(
    st.tuples(st.integers(-5, 300), st.integers(-2, 90), texts), max_size=5
)
inserts = st.sampled_from(
    [piece for piece in PIECES if piece.strip()] + [*"'re1,|<>=≠İ中。", ""]
)
unspaced_texts = st.lists(inserts, min_size=50, max_size=150).map("".join)


@parametrize_tokenizers
@settings(max_examples=200, deadline=None)
@given(text=texts, changes=edits)
def test_incremental_count_matches_full_encoding(name, text, changes):
    expected, edit_records = text, []
    for start, length, replacement in changes:
        edit_records.append(
            {"start": start, "end": start + length, "replacement": replacement}
        )
        clamped_start = max(start, 0)
        expected = (
            expected[:clamped_start]
            + replacement
            + expected[max(start + length, clamped_start) :]
        )
    edited, _, count_before, count_after, *_ = count_with_edits(
        load(name)[1], text, None, edit_records
    )
    assert edited == (expected if changes else None)
    assert (count_before, count_after) == (
        len(expected_ids(name, text)),
        len(expected_ids(name, expected)),
    )


def test_counts_long_text_after_many_edits_of_mixed_sizes():
    text = generate_prose(3, 20_000)
    rng = random.Random(3)
    edit_records = []
    expected = text
    for n in range(400):
        start = rng.choice([rng.randrange(len(expected) + 1), 4096 * rng.randrange(9)])
        end = start + rng.choices([0, 7, 300, 15_000], [9, 9, 9, 1])[0]
        replacement = generate_prose(n, rng.choices([0, 1, 40, 2500], [9, 9, 9, 1])[0])
        edit_records.append({"start": start, "end": end, "replacement": replacement})
        expected = expected[:start] + replacement + expected[end:]
    edited, _, _, count_after, *_ = count_with_edits(
        load(WORDS)[1], text, None, edit_records
    )
    assert edited == expected and count_after == len(expected_ids(WORDS, expected))


def test_stored_tree_limits_reencoding_to_edited_regions(spark, tmp_path):
    vocabulary = load(WORDS)[0]
    text = generate_prose(2, 30_000)
    rng = random.Random(2)
    count_tokens(table(spark, [(0, text)]), vocabulary).write.parquet(
        str(tmp_path / "counted")
    )
    changes = [
        (offset, offset + 3, " so ") for offset in rng.sample(range(len(text)), 10)
    ]
    stored_df = spark.read.parquet(str(tmp_path / "counted")).join(
        table(spark, [(0, changes)], f"doc_id bigint, edits {EDITS_TYPE}"), "doc_id"
    )
    (row,) = count_tokens(
        stored_df, vocabulary, F.col("edits"), F.col("token_tree")
    ).collect()
    assert row.n_tokens == len(expected_ids(WORDS, row.text)) != row.n_tokens_before
    assert row.n_edits == 10 and 0 < row.reencoded_chars < len(text) / 50


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    text=unspaced_texts,
    changes=st.lists(st.tuples(st.integers(0, 200), st.integers(0, 3), inserts)),
)
def test_incremental_count_matches_full_encoding_for_unspaced_text(name, text, changes):
    edit_records = [
        {"start": start, "end": start + length, "replacement": new}
        for start, length, new in changes
    ]
    edited, _, count_before, count_after, *_ = count_with_edits(
        load(name)[1], text, None, edit_records
    )
    expected = [
        len(expected_ids(name, full_text))
        for full_text in (text, edited if changes else text)
    ]
    assert [count_before, count_after] == expected


@parametrize_tokenizers
def test_editing_unspaced_text_reencodes_bounded_region(name):
    text = "今天天气很好，我们去公园。" * 3000
    edit_records = [
        {"start": start, "end": start + 1, "replacement": "雨"}
        for start in range(5, 30_000, 3000)
    ]
    edited, _, _, count_after, _, reencoded_chars = count_with_edits(
        load(name)[1], text, None, edit_records
    )
    assert count_after == len(expected_ids(name, edited)) and reencoded_chars < 10 * 200


def test_token_tree_is_reused_only_for_matching_text():
    encoder = load(WORDS)[1]
    insertion = {"start": 3, "end": 3, "replacement": " c"}
    tree = count_with_edits(encoder, "a b", None, [insertion])[1]
    assert count_with_edits(None, "a b c", tree, [])[3] == 3
    assert count_with_edits(encoder, "hello", tree, [])[3] == 1
    assert count_with_edits(encoder, "hello!", b"no tree", [])[3] == 2


def test_counts_edge_case_and_duplicate_texts(spark):
    input_texts = EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, input_texts), load(WORDS)[0])
    )
    assert [(row.text, row.n_tokens, row.reencoded_chars) for row in rows] == [
        (text, len(expected_ids(WORDS, text)), 0) for text in input_texts
    ]
    assert count_tokens(documents(spark, []), load(WORDS)[0]).collect() == []


def test_handles_null_and_out_of_range_edits(spark):
    input_rows = [
        (0, None, [(0, 0, "new text")]),
        (1, "one two", None),
        (2, "one two", [None, (None, 2, "x"), (3, 99, None)]),
        (3, "one two", [(3, 0, " and"), (-4, 3, "three")]),
        (4, "one two", [(0, 7, "")]),
    ]
    counts_df = count_tokens(
        table(spark, input_rows, EDITED_DOCUMENT_SCHEMA), load(WORDS)[0], F.col("edits")
    )
    assert [
        (row.text, row.n_edits, row.n_tokens) for row in collect_sorted_by_id(counts_df)
    ] == [
        ("new text", 1, 2),
        ("one two", 0, 2),
        ("one", 1, 1),
        ("three and two", 2, 3),
        ("", 1, 0),
    ]
