"""Test the packed counters against a reference that applies the filters one by one in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tickwake.llm.filter_audit import (
    PackedCounters,
    audit_filter_orders,
    evaluate_filters,
)
from tickwake.llm.queries import filter_interactions

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(rows) -> list[set[str]]:
    min_id_by_text, failed_filters = {}, []
    for doc_id, text in sorted((n, text or "") for n, text, _ in rows if n is not None):
        min_id_by_text.setdefault(text, doc_id)
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        conditions = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and min_id_by_text[text] < doc_id,
        }
        failed_filters.append(
            {filter_id for filter_id, failed in conditions.items() if failed}
        )
    return failed_filters


def reference_audit(rows, labels) -> list[tuple]:
    positive_id_sets = [
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    ]
    evaluated_rows = list(zip(rows, get_failed_filters(rows)))
    result = []
    for group_key in {lang or "" for _, _, lang in rows}:
        group_docs = [
            (n, failures)
            for (n, _, lang), failures in evaluated_rows
            if (lang or "") == group_key
        ]
        steps, shapley_totals = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = group_docs, []
            for step, filter_id in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(
                    filter_id in failures for _, failures in already_removed
                )
                unique = sum(failures == {filter_id} for _, failures in group_docs)
                removed_by_label = [
                    sum(n in ids for n, _ in removed) for ids in positive_id_sets
                ]
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                already_removed += removed
                shapley_totals[filter_id] += len(removed)
        result += [
            (group_key, order, n, *counts, shapley_totals[order[n - 1]])
            for order, n, *counts in steps
        ]
    return sorted(result)


def run_audit(spark, data_dir, rows, labels) -> list:
    with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return sorted(filter_interactions(spark, str(data_dir)).collect())


def test_matches_reference_for_all_masks_with_skewed_duplicates_and_edge_cases(
    spark, tmp_path
):
    rng, rows = random.Random(3), []
    for n in range(900):
        seed = 7 if n % 3 == 0 else rng.randrange(200)
        words = [
            f"w{seed}x{i % (9 if seed & 1 else 999)}"
            for i in range(20 + 90 * (seed & 2))
        ]
        text = " ".join(words) + "#" * (seed & 4)
        rows.append(
            (n, text.upper() if seed & 8 else text, rng.choice(["en", "de", "", None]))
        )
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        rows[5],
        (None, rows[0][1], "en"),
        (2000, generate_prose(1, 120_000), "long"),
    ]
    labels = [(rng.randrange(900), rng.choice([0, 1, None]), n % 2) for n in range(500)]
    labels += [(None, 1, 1), (5000, 1, 1)]
    assert len(set(map(frozenset, get_failed_filters(rows)))) == 32
    assert run_audit(spark, tmp_path, rows, labels) == reference_audit(rows, labels)


def test_empty_tables(spark, tmp_path):
    assert run_audit(spark, tmp_path / "no documents", [], [(0, 1, 1)]) == []
    rows = [(0, None, None)]
    assert run_audit(spark, tmp_path / "no labels", rows, []) == reference_audit(
        rows, []
    )


def test_values_at_threshold_pass_filters(spark):
    def build_text(num_words: int, num_distinct: int) -> str:
        return "\x0b".join(f"w\xa0{min(n, num_distinct - 1)}" for n in range(num_words))

    texts = [
        build_text(100, 80),
        build_text(99, 99),
        build_text(100, 79),
        "A" + "🙂" * 9,
        "A" + "É" * 8,
    ]
    evaluated_df = evaluate_filters(documents(spark, texts), carry=["a.b", "row"])
    assert [row[1:6] for row in collect_sorted_by_id(evaluated_df)] == [
        ("extra", "extra", *failures)
        for failures in [(0, 0, 0), (1, 0, 0), (0, 1, 0), (1, 0, 0), (1, 0, 1)]
    ]


def test_audits_custom_filter_conditions(spark):
    df = spark.range(12).withColumn("mask", F.nullif(F.col("id") % 3, F.lit(1)))
    filters = {"x": F.col("id") % 2 == 0, "y": F.col("mask") == 0}
    assert sorted(audit_filter_orders(df, filters, F.lit(None)).collect()) == [
        ("", "xy", 1, 6, 6, 0, 4, 10),
        ("", "xy", 2, 4, 2, 2, 2, 6),
        ("", "yx", 1, 8, 4, 0, 2, 6),
        ("", "yx", 2, 4, 4, 2, 4, 10),
    ]
    with pytest.raises(ValueError, match="one-letter"):
        audit_filter_orders(df, {"long": F.lit(True)}, F.lit(""))


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters("ABCDE")
    max_count = (2**63 - 1) // 120
    totals = counters.total({0b00001: max_count - 1, 0b00000: 1})
    assert len(counters.steps) == 600
    assert set(totals["shapley"].tolist()) == {0, 120 * (max_count - 1)}
    assert (
        set(totals["kept"].tolist()) == {1, max_count} and not totals["redundant"].any()
    )
    with pytest.raises(OverflowError):
        counters.total({0b00001: max_count + 1})
