"""Test that compaction preserves all rows and skips already compacted month partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, values
from tests.test_jobs import assert_unchanged
from tickwake.jobs import compaction
from tickwake.jobs.compaction import (
    summarize_bars_by_month,
    compact_months,
    find_months_to_compact,
)
from tickwake.jobs.lineage import is_current, record_lineage
from tickwake.jobs.prices import get_bars_with_actions, upsert_price_lines
from tickwake.sources.layouts import SUPERSEDED, UNPLACED
from tickwake.sources.store import Append, Upsert

PRICES = "price_history"
EVENTS = "guidance_events"
JANUARY, FEBRUARY, MARCH = (2024 * 12 + n for n in range(3))


def bars(spark, *versions):
    rows = [
        {"id": n, "company_id": 1, "trade_date": trade_date, "close": n}
        for n, trade_date in versions
    ]
    return Append(PRICES, frame(spark, PRICES, rows))


def make_price_inbox(spark, sent_at, *daily_closes):
    rows = [
        {
            "message_id": close,
            "sent_at": sent_at,
            "raw_line": f"A,{trade_date},,,,{close},,",
        }
        for trade_date, close in daily_closes
    ]
    return frame(spark, "price_inbox", rows)


def files(snapshot, table, month):
    return values(
        snapshot.read(table, [month]).select(F.input_file_name().alias("file")), "file"
    )


@pytest.fixture
def priced(spark, store):
    """Return a store with one company and one price bar each in January and February."""
    company_append = Append(
        "companies", frame(spark, "companies", [{"ticker": "A", "name": "A"}])
    )
    store.snapshot().stage(
        company_append, bars(spark, (1, "2024-01-02"), (2, "2024-02-01"))
    ).publish()
    return store


def test_moves_ingested_bars_to_month_partitions_without_rewriting_others(
    spark, priced
):
    inbox_df = make_price_inbox(
        spark, "2025-01-02", ("2024-02-01", 20), ("2024-03-01", 30)
    )
    merged = upsert_price_lines(priced, inbox_df)
    assert find_months_to_compact(merged, PRICES) == {UNPLACED, FEBRUARY, MARCH}

    compacted = compact_months(priced)
    assert_unchanged(merged, compacted)
    assert values(summarize_bars_by_month(compacted), "month", "bars", "close_sum") == [
        (date(2024, month, 1), 1, close) for month, close in ((1, 1), (2, 20), (3, 30))
    ]
    assert values(compacted.read(PRICES, [SUPERSEDED]), "id") == [2]
    assert files(compacted, PRICES, JANUARY) == files(merged, PRICES, JANUARY) != []
    assert values(get_bars_with_actions(compacted), "action") == [
        "inserted",
        "kept",
        "updated",
    ]

    assert compact_months(priced) == compacted == priced.snapshot()
    after_stale_upsert = upsert_price_lines(
        priced, make_price_inbox(spark, "2025-01-01", ("2024-02-01", 10))
    )
    assert after_stale_upsert.tables[PRICES] == compacted.tables[PRICES]


def test_folder_count_stays_bounded_after_repeated_corrections(
    spark, priced, monkeypatch
):
    monkeypatch.setattr(compaction, "_MOST_SUPERSEDED_PIECES", 1)
    folder_counts = []
    for version in (3, 4, 5):
        priced.snapshot().stage(bars(spark, (version, "2024-02-01"))).publish()
        folder_counts.append(len(compact_months(priced).tables[PRICES].folders))
    assert folder_counts == [2, 3, 2]
    row_partitions = values(priced.snapshot().read(PRICES, notes=True), "id", "_month")
    assert row_partitions == [
        (1, JANUARY),
        *((n, SUPERSEDED) for n in (2, 3, 4)),
        (5, FEBRUARY),
    ]


def test_rewrites_only_fragmented_partitions_and_keeps_reports_current(spark, store):
    staged = store.snapshot()
    for months in ((1, 2), (2, 3)):
        events_df = frame(
            spark, EVENTS, [{"announcement_date": f"2024-0{n}-05"} for n in months]
        )
        staged = staged.stage(Append(EVENTS, events_df))
    before = record_lineage("report", [EVENTS], staged, staged).publish()

    compacted = compact_months(store)
    assert_unchanged(before, compacted)
    assert [
        len(set(files(snapshot, EVENTS, FEBRUARY))) for snapshot in (before, compacted)
    ] == [2, 1]
    assert all(
        files(compacted, EVENTS, m) == files(before, EVENTS, m)
        for m in (JANUARY, MARCH)
    )
    assert is_current(compacted, "report")


def test_merges_incremental_writes_of_unpartitioned_table(spark, store):
    staged = store.snapshot()
    for size in (9, 3, 2):
        staged = staged.stage(
            Upsert("t", spark.range(size).withColumn("n", F.lit(size)), ["id"])
        )
    before = staged.publish()

    compacted = compact_months(store)
    assert_unchanged(before, compacted)
    assert compacted.tables["t"].folders[:-1] == before.tables["t"].folders[:1]
    assert compact_months(store) == compacted


def test_compacting_empty_store_is_noop(store):
    assert compact_months(store).version == 0
