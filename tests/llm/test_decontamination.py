"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tickwake.llm.decontamination import (
    ContainmentParams,
    find_contamination,
    remove_contaminated,
)

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", re.sub("[一-鿿]", r" \g<0> ", (text or "").lower()))


def brute_force_matches(rows, items) -> list[tuple]:
    """Search every document for each item's word 5-grams, or for the whole item if it is shorter."""
    matches = []
    texts = [(n, f" {' '.join(split_words(text))} ") for n, text in set(rows)]
    vocabularies = [set(text.split()) for _, text in texts]
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in set(items)
    ):
        ngrams = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for (doc_id, text), vocabulary in zip(texts, vocabularies):
            overlap = sum(
                vocabulary.issuperset(ngram) and f" {' '.join(ngram)} " in text
                for ngram in ngrams
            )
            if ngrams and 5 * overlap >= 4 * len(ngrams):
                matches.append(
                    (doc_id, item_id, overlap, len(ngrams), overlap / len(ngrams))
                )
    return matches


def find(spark, rows, items, rule=ContainmentParams()):
    input_dfs = with_conflicting_columns(table(spark, rows)), with_conflicting_columns(
        table(spark, items, ITEM_SCHEMA)
    )
    return find_contamination(*input_dfs, rule)


@pytest.mark.parametrize(
    "shortest, rule",
    [(40, ContainmentParams()), (5, ContainmentParams(broadcast_values=0))],
)
def test_finds_full_and_partial_matches_across_document_sizes(spark, shortest, rule):
    rng = random.Random(11)
    items = [(n, generate_prose(1000 + n, shortest + 3 * n)) for n in range(30)]
    rows = []
    for n in range(400):
        words = items[0 if n % 2 else n % 30][1].split()
        passage = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        passage = passage.upper().replace(" ", ",\n") if n % 5 == 0 else passage
        prefix = generate_prose(n, 60_000 if n == 1 else 2 ** (n % 11))
        rows.append((n, f"{prefix} {passage} {generate_prose(-n, 3)}"))
    expected = brute_force_matches(rows, items)
    assert 100 < len(expected) < 400 and any(match[-1] < 0.85 for match in expected)
    assert_same_rows(find(spark, rows, items, rule).collect(), expected)


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(39)]
    rows = [(28, " ".join(words[:32])), (27, " ".join(words[:31]))]
    assert find(spark, rows, [(0, " ".join(words))]).collect() == [(28, 0, 28, 35, 0.8)]


@pytest.mark.parametrize(
    "rule", [ContainmentParams(), ContainmentParams(broadcast_values=0)]
)
def test_finds_short_and_unsegmented_items_in_long_documents(spark, rule):
    item_texts = [
        "Iliad",
        "the Odyssey",
        "name that poet",
        "Who wrote this epic?",
        "两个汉字",
    ]
    item_texts += [
        "今天的天气很好。我们一起去公园散步吧。",
        "ประเทศไทยมีเมืองหลวงชื่ออะไร",
        generate_prose(1, 30),
    ]
    items = list(enumerate(item_texts, start=2))
    rows = [
        (n, f"{generate_prose(-n, 3000)} 他说{text}了 {generate_prose(-n, 9)}")
        for n, text in items
    ]
    rows += [
        (
            20,
            f"{generate_prose(20, 3000)} Iliads, an Odyssey; name that other poet who wrote this 汉字",
        )
    ]
    matches_df = find(spark, rows, items, rule)
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (n, n) for n in range(2, 10)
    ]


def test_finds_items_with_shared_boilerplate(spark):
    template = "read the following question and choose the one answer that fits it best"
    items = [(n, f"{template} {generate_prose(n, 1 + n % 20)}") for n in range(60)]
    rows = [
        (n, f"{generate_prose(-n, 80)} {items[n][1] if n % 2 else template}")
        for n in range(1, 30)
    ]
    assert_same_rows(
        find(spark, rows, items).collect(), brute_force_matches(rows, items)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_document_containing_entire_benchmark_matches_every_item(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr("tickwake.operators.joins.TINY_TABLE_BYTES", 0)
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    items = [(n, generate_prose(n, 30)) for n in range(300)]
    rows = [
        (offset, " ".join(text[offset:] for _, text in items)) for offset in (0, 30)
    ] + [(1, "clean")]
    expected = brute_force_matches(rows, items)
    assert 300 < len(expected) < 600
    assert_same_rows(find(spark, rows, items).collect(), expected)


def test_handles_edge_case_rows_and_empty_tables(spark):
    passage = generate_prose(12, 20)
    items = [(0, passage), (0, passage), (1, passage), (None, passage)]
    items += [(2, None), (3, "?"), (4, "X")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (20, "x y z"),
    ]
    assert_same_rows(
        find(spark, rows, items).collect(), brute_force_matches(rows, items)
    )
    assert find(spark, [], items).collect() == find(spark, rows, []).collect() == []


def test_removal_filters_each_row_by_text_without_python_udfs(spark):
    passage = generate_prose(13, 20)
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    corpus_df = with_conflicting_columns(
        table(spark, [*clean_rows, (1, passage), (None, passage)])
    )
    clean_df = remove_contaminated(corpus_df, table(spark, [(0, passage)], ITEM_SCHEMA))
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows([row[:2] for row in clean_df.collect()], clean_rows)
    assert not re.search(
        "Python|Arrow|Pandas", clean_df._jdf.queryExecution().toString()
    )
