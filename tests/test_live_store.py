"""Tests for a long-lived store: incremental loads, late benchmark bars, reports and SQL queries."""

import re
import shutil
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_file,
    frame,
    get_physical_plan,
    settings,
    values,
    write_tables,
)
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.test_jobs import assert_matches_full_run, assert_unchanged, assert_unique_ids
from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.jobs import announcements, companies, event_study, prices, refresh
from tickwake.jobs.benchmarks import refresh_benchmark
from tickwake.jobs.captures import get_merged_tables, with_merged_captures
from tickwake.jobs.lineage import StaleTable, is_current, get_lineages, read_current
from tickwake.jobs.load import load_tables
from tickwake.jobs.schema import compact_tables, create_scratch_store
from tickwake.jobs.update import event_states, get_metric_states, update_store
from tickwake.plans.dataset import join_dataset
from tickwake.plans.reach import affected_index_ranges
from tickwake.plans.scope import read_unsuperseded_bars, read_store_tables
from tickwake.reports.filters import ReportFilter
from tickwake.reports.views import (
    COMPANY_HOLDINGS_SQL,
    InvalidQuery,
    register_views,
    run_sql,
)
from tickwake.sources.files import Overlay, SourceFolder
from tickwake.sources.ids import MAX_SOURCE_ID, window_id
from tickwake.sources.layouts import BUCKETS_SETTING
from tickwake.sources.schemas import SOURCE_TABLES, STORE_TABLES, get_table_schema
from tickwake.sources.store import Store
from tickwake.streaming import feeds

MESSAGE_METADATA = {"message_id": 1, "sent_at": "2025-01-01"}
ANNOUNCEMENT_DATE = {"announcement_date": "2024-01-02"}


@pytest.fixture(scope="module")
def studied_folder(spark, awkward, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("studied")
    event_study.run_event_study(
        load_tables(awkward, Store(spark, str(store_dir))).store
    )
    return store_dir


@pytest.fixture
def studied(spark, studied_folder, tmp_path) -> Store:
    """Return a per-test store with the edge-case tables loaded and the event study already run."""
    return Store(spark, str(shutil.copytree(studied_folder, tmp_path / "studied")))


def entries(snapshot, tables=STORE_TABLES):
    """Return the manifest entries for ``tables``. Any write to a table changes its entry."""
    return [snapshot.tables[table] for table in tables]


def index_bars(spark, *bars, name="SPY"):
    rows = [
        {"id": bar_id, "index_name": name, "trade_date": day, "close": close}
        for bar_id, day, close in bars
    ]
    return frame(spark, "benchmark_history", rows)


def test_incremental_load_after_update_matches_full_run(awkward, store):
    initial_filters = {
        "guidance_events": "id <= 150",
        "guidance_metrics": "id <= 400 AND event_id <= 150",
        "source_documents": "id <= 200 AND event_id <= 150",
        "price_history": "id <= 900 AND trade_date < '2024-07-01'",
        "benchmark_history": "id <= 60",
    }
    initial_tables = {
        table: awkward.read(table).filter(predicate)
        for table, predicate in initial_filters.items()
    }
    load_tables(Overlay(awkward, initial_tables), store)
    event_study.run_event_study(store)
    updated = update_store(store, awkward)
    reloaded = load_tables(awkward, store)

    assert reloaded.version == updated.version + 1
    assert_matches_definition(
        get_metric_states(reloaded), "daily_store_update", awkward.root
    )
    assert_matches_definition(
        run_sql(reloaded, COMPANY_HOLDINGS_SQL), "store_sql", awkward.root
    )
    expected = [
        list(row.values())[:-1]
        for row in run_sql_definition("event_states", awkward.root)
    ]
    assert_same_rows(event_states(reloaded).collect(), expected)
    assert_matches_full_run(reloaded, awkward)
    for table, (_, first_column, *_) in SOURCE_TABLES.items():
        assert_unique_ids(reloaded.read(table))
        rows_before, rows_after = (
            set(values(s.read(table), "id", first_column.name))
            for s in (updated, reloaded)
        )
        assert rows_before <= rows_after
        rejected_ids = values(reloaded.read(f"rejected_{table}"), "id")
        loaded_ids = [row_id for row_id, _ in rows_after if row_id <= MAX_SOURCE_ID]
        assert sorted(loaded_ids + rejected_ids) == values(awkward.read(table), "id")
    assert entries(load_tables(awkward, store)) == entries(reloaded)


def test_load_rejects_conflicts_with_existing_keys_and_cascades_to_child_rows(
    spark, store, tmp_path
):
    def write_and_load(name, **tables):
        return load_tables(
            SourceFolder(spark, write_tables(tmp_path / name, **tables)), store
        )

    initial_companies = [
        {"ticker": ticker, "name": "from the source"} for ticker in "AB"
    ]
    write_and_load(
        "first",
        companies=initial_companies,
        guidance_events=[{"company_id": 1, **ANNOUNCEMENT_DATE}],
    )
    records = [
        {**MESSAGE_METADATA, "message_id": ord(t), "ticker": t, "name": "by message"}
        for t in "AN"
    ]
    companies.upsert_companies(store, frame(spark, "company_inbox", records))
    reloaded = write_and_load(
        "grown",
        companies=initial_companies
        + [{"ticker": ticker, "name": "a namesake"} for ticker in "NA"],
        guidance_events=[
            {"company_id": company_id, **ANNOUNCEMENT_DATE} for company_id in (2, 3, 1)
        ],
        guidance_metrics=[
            {"event_id": event_id, "metric_type": "eps"} for event_id in (1, 2, 3)
        ],
    )

    def get_rejection_reasons(table):
        return values(reloaded.read(f"rejected_{table}"), "id", "reasons")

    assert get_rejection_reasons("companies") == [
        (3, "ticker: taken"),
        (4, "ticker: taken; ticker: unique"),
    ]
    assert get_rejection_reasons("guidance_events") == [
        (1, "id: taken"),
        (2, "company_id: rejected_parent"),
    ]
    assert get_rejection_reasons("guidance_metrics") == [
        (n, "event_id: rejected_parent") for n in (1, 2)
    ]
    assert values(reloaded.read("guidance_events"), "id", "company_id") == [
        (1, 1),
        (3, 1),
    ]
    assert values(reloaded.read("guidance_metrics"), "event_id") == [3]
    expected_names = [
        ("A", "by message"),
        ("B", "from the source"),
        ("N", "by message"),
    ]
    assert values(reloaded.read("companies"), "ticker", "name") == expected_names


def test_window_ids_are_unique_at_id_range_boundaries(spark):
    boundary_ids = [
        0,
        MAX_SOURCE_ID // 5,
        MAX_SOURCE_ID,
        MAX_SOURCE_ID * 6 // 5,
        2**63 - 5,
        4 - 2**63,
    ]
    rows = [
        {"metric_id": boundary_id + offset, "window_days": days}
        for boundary_id in boundary_ids
        for offset in range(-4, 5)
        for days in DEFAULT_RULES.windows
    ]
    windows_df = frame(spark, "event_windows", rows)
    assert_unique_ids(windows_df.withColumn("id", window_id(DEFAULT_RULES.windows)))


def test_metrics_and_study_results_are_read_without_joins(awkward, studied):
    for snapshot in (studied.snapshot(), update_store(studied, awkward)):
        for table in (
            "guidance_metrics",
            "event_windows",
            event_study.QUARANTINE_TABLE,
        ):
            assert "Join" not in get_physical_plan(snapshot.read(table))
    wide_band_snapshot = event_study.run_event_study(
        studied, StudyRules(reaffirm_band=Decimal("0.5"))
    )
    assert values(
        wide_band_snapshot.read("guidance_metrics"), "revision_type"
    ) != values(snapshot.read("guidance_metrics"), "revision_type")
    assert_unchanged(
        snapshot, event_study.run_event_study(studied, DEFAULT_RULES), STORE_TABLES
    )


def test_announcement_and_price_ingestion_writes_only_new_rows(spark, awkward, studied):
    before = studied.snapshot()
    announcements.study_announcements(studied, awkward.read("announcement_inbox"))
    after = prices.upsert_price_lines(studied, awkward.read("price_inbox"))
    for table in (
        "guidance_events",
        "guidance_metrics",
        "event_windows",
        "price_history",
    ):
        before_df, after_df = (snapshot.read(table) for snapshot in (before, after))
        rows_written = spark.read.parquet(
            *{*after_df.inputFiles()} - {*before_df.inputFiles()}
        ).count()
        assert rows_written == after_df.count() - before_df.count() > 0
    assert rows_written < awkward.read("price_inbox").count()


def test_study_reads_bucketed_bars_without_shuffle_and_skips_superseded_bars(
    spark, awkward, studied
):
    before = studied.snapshot()
    bar_keys_df = before.read("price_history").select(prices.BAR_KEY)
    assert (
        read_unsuperseded_bars(before).count()
        == bar_keys_df.distinct().count()
        < bar_keys_df.count()
    )

    after = prices.upsert_price_lines(studied, awkward.read("price_inbox"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(
            event_study.build_study_plan(after, read_store_tables(after), DEFAULT_RULES)
        )
    # Extract the subplan from the per-company price aggregation down to the last directory scan.
    plan_prefix, *scans, _ = plan.split("\n\n")[0].split("Scan parquet spark_catalog")
    price_subplan = plan_prefix.rpartition("ObjectHashAggregate")[2] + "".join(scans)
    assert len(scans) == 1 and "Exchange" not in price_subplan
    assert re.search(r"Filter[^A-Z]*(ObjectHashAggregate[^A-Z]*){2}Union", plan_prefix)


def test_load_rebuckets_price_history_when_bucket_row_limit_is_exceeded(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickwake.sources.layouts._MOST_BUCKET_ROWS", 10)
    source_dir = write_tables(
        tmp_path / "source",
        companies=[{"ticker": ticker, "name": ticker} for ticker in "ABCDE"],
        guidance_events=[{"company_id": n, **ANNOUNCEMENT_DATE} for n in range(1, 6)],
        guidance_metrics=[{"event_id": n, "metric_type": "eps"} for n in range(1, 6)],
        price_history=[
            {
                "company_id": n % 5 + 1,
                "trade_date": f"2024-01-{n // 5 % 14 + 2:02}",
                "close": n + 1,
            }
            for n in range(80)
        ],
    )
    source = SourceFolder(spark, source_dir)

    def load_and_get_layout(num_bars):
        bars_df = source.read("price_history").filter(f"id <= {num_bars}")
        with settings(spark, {BUCKETS_SETTING: ""}):
            snapshot = load_tables(Overlay(source, {"price_history": bars_df}), store)
        return snapshot.tables["price_history"].buckets, len(
            snapshot.tables["price_history"].folders
        )

    assert [load_and_get_layout(15), load_and_get_layout(30)] == [(2, 1), (2, 2)]
    event_study.run_event_study(store)
    assert load_and_get_layout(80) == (8, 1)
    rebucketed = store.snapshot()
    assert_same_rows(
        rebucketed.read("price_history").collect(),
        source.read("price_history").collect(),
    )
    assert read_unsuperseded_bars(rebucketed).count() == 70
    assert_matches_definition(
        rebucketed.read("event_windows").drop("id"), "event_windows", source_dir
    )


def test_affected_index_ranges_cover_exactly_the_dates_with_changed_window_bars(spark):
    rng, start_date = Random(1), date(2024, 1, 1)
    days = [start_date + timedelta(n) for n in range(400)]
    bars = [
        (n, day, 100) for n, day in enumerate(rng.sample(days[50:150] + days[300:], 60))
    ]
    bar_versions = [(90, bars[0][1], 101), (91, bars[1][1], 100), (-1, bars[2][1], 7)]
    old_bars = bars[:50]
    new_bars = [*bars, *bar_versions, (92, days[9], 1)]
    rules = StudyRules(windows=(0, 2))
    date_ranges = affected_index_ranges(
        index_bars(spark, *old_bars), index_bars(spark, *new_bars), rules
    ).collect()

    def get_window_bars(history, day):
        closes = {
            bar_day: close for _, bar_day, close in sorted(history) if bar_day >= day
        }
        return sorted(closes.items())[:3]

    affected_days = [
        day
        for day in days
        if any((r.first or start_date) <= day <= r.last for r in date_ranges)
    ]
    assert (
        affected_days
        == [
            day
            for day in days
            if get_window_bars(old_bars, day) != get_window_bars(new_bars, day)
        ]
        != days
    )


def test_late_benchmark_bars_backfill_quarantine_and_restore_historical_windows(
    spark, tmp_path
):
    price_bars = [
        {"company_id": 1, "trade_date": f"2024-01-0{n}", "close": n} for n in (4, 5)
    ]
    source_dir = write_tables(
        tmp_path,
        guidance_events=[{"company_id": 1, **ANNOUNCEMENT_DATE}],
        guidance_metrics=[{"event_id": 1, "prior_value": 2, "new_value": 3}],
        price_history=price_bars,
    )
    store = create_scratch_store(SourceFolder(spark, source_dir), list(SOURCE_TABLES))
    event_study.run_event_study(store)

    def refresh_and_get_change(*bars):
        after = refresh_benchmark(store, index_bars(spark, *bars))
        changes_df = after.read(event_study.WINDOW_CHANGES_TABLE).filter(
            "window_days = 1"
        )
        (change,) = values(
            changes_df, "change", "old_abnormal_return", "abnormal_return"
        )
        return (*change, *values(after.read("guidance_metrics"), "pct_change"))

    assert refresh_and_get_change((1, "2024-06-03", 50), (2, "2025-03-03", 55)) == (
        "updated",
        None,
        15,
        50,
    )
    assert refresh_and_get_change((3, "2024-06-03", "0.0001")) == (
        "deleted",
        15,
        None,
        None,
    )
    assert refresh_and_get_change((4, "2024-06-03", 44)) == ("inserted", None, 0, 50)


def test_duplicate_invalid_and_other_index_bars_leave_windows_unchanged(
    spark, awkward, studied
):
    before = studied.snapshot()
    assert entries(
        refresh_benchmark(studied, awkward.read("benchmark_history"))
    ) == entries(before)
    other_index_df = index_bars(
        spark, (900, "2024-05-06", 1), (900, "2024-05-06", 1), name="spy"
    )
    invalid_df = index_bars(spark, (1, "2024-05-06", 1), (901, "2024-05-06", None))
    after = refresh_benchmark(studied, other_index_df.union(invalid_df))
    result_tables = ["guidance_metrics", "event_windows", event_study.QUARANTINE_TABLE]
    assert entries(after, result_tables) == entries(before, result_tables)
    assert values(after.read("benchmark_history").filter("id >= 900"), "id") == [900]
    rejected_df = after.read("rejected_benchmark_history").filter("index_name = 'SPY'")
    assert values(rejected_df, "id", "reasons") == [
        (1, "id: taken"),
        (901, "close: not_null"),
    ]


def test_out_of_order_benchmark_batches_via_stream_and_update_match_full_run(
    awkward, tmp_path
):
    spark = awkward.spark
    bars = generate_edge_case_tables()["benchmark_history"]
    store = create_scratch_store(awkward, [*feeds.BENCHMARK_FEED.static, "companies"])
    for offset in (2, 0):
        append_file(tmp_path, "benchmark_history", bars[offset::3])
    feeds.BENCHMARK_FEED.catch_up(
        SourceFolder(spark, str(tmp_path)), store, files_per_batch=1
    )
    assert_matches_full_run(store.snapshot(), awkward)
    updated = update_store(
        store, awkward, frame(spark, "benchmark_history", bars[1::3])
    )
    assert_matches_full_run(updated, awkward)
    valid_df = awkward.read("benchmark_history").filter("length(index_name) <= 20")
    assert_same_rows(updated.read("benchmark_history").collect(), valid_df.collect())


def test_reports_are_detected_as_stale_until_refreshed(awkward, studied, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    input_snapshot = studied.snapshot()
    request = ReportFilter(["Steel"]).as_request(studied.spark, "data")
    published = refresh.publish_reports(studied, request)
    assert (
        get_lineages(published)[refresh.REPORTS_LINEAGE].version
        == input_snapshot.version
    )
    assert refresh.refresh_reports(studied) == published

    updated = update_store(studied, awkward)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "stage_tabs", raise_connection_error)
        refresh.refresh_reports(studied)
    assert_unchanged(
        published, studied.snapshot(), [refresh.DATASET_TABLE, "data_details"]
    )
    with pytest.raises(
        StaleTable, match=f"version {input_snapshot.version} .* event_windows"
    ):
        read_current(studied.snapshot(), "data_details")

    refreshed = refresh.refresh_reports(studied)
    assert set(values(read_current(refreshed, "data_details"), "sector")) == {"Steel"}
    assert_same_rows(
        refreshed.read(refresh.DATASET_TABLE).collect(), join_dataset(updated).collect()
    )
    update_store(studied, awkward)
    compacted = compact_tables(studied)
    assert is_current(compacted, refresh.REPORTS_LINEAGE) and entries(
        compacted
    ) != entries(refreshed)
    assert_unchanged(refreshed, compacted, STORE_TABLES)


def test_merged_reports_deduplicate_later_captures(spark, store, tmp_path):
    metric = {"metric_type": "eps", "prior_value": 2, "new_value": 3, "unit": "dollars"}
    source_dir = write_tables(
        tmp_path / "source",
        companies=[{"ticker": "A", "name": "A", "sector": "Steel"}],
        guidance_events=[{"company_id": 1, "fiscal_year": 2024, **ANNOUNCEMENT_DATE}]
        * 2,
        # These metrics are equal after the event study, but their source values differ.
        guidance_metrics=[
            {"event_id": 1, **metric},
            {"event_id": 2, "pct_change": 50, **metric},
        ],
        announcement_inbox=[
            {
                **MESSAGE_METADATA,
                **ANNOUNCEMENT_DATE,
                "ticker": "A",
                "figures": [metric],
            }
        ],
    )
    source = SourceFolder(spark, source_dir)
    initial = event_study.run_event_study(load_tables(source, store).store)

    def get_report_counts(snapshot):
        comparison_df = refresh.compare_merged_reports(snapshot).filter(
            "window_days = 1"
        )
        return values(
            comparison_df, "events", "metrics", "captured_events", "captured_metrics"
        )

    published = refresh.publish_reports(
        store, refresh.build_tab_requests(spark, ReportFilter()), merged=True
    )
    assert get_report_counts(published) == [(1, 2, 2, 2)]
    assert (
        entries(published) == entries(initial)
        and refresh.DATASET_TABLE not in published
    )
    assert values(published.read("merged_overview_headlines"), "total_events") == [1]
    assert with_merged_captures(published) == published

    updated = announcements.study_announcements(
        store, source.read("announcement_inbox")
    )
    with pytest.raises(StaleTable):
        get_merged_tables(updated, updated)
    assert get_report_counts(refresh.refresh_reports(store)) == [(1, 2, 3, 3)]


def test_views_and_queries_have_snapshot_isolation(spark, awkward, studied):
    before = studied.snapshot()
    count_sql = "SELECT count(*) AS n, '{a}' FROM companies -- all"
    register_views(before, "then_")
    lazy_count_df = run_sql(before, count_sql)
    after = companies.upsert_companies(studied, awkward.read("company_inbox"))
    assert (
        lazy_count_df.collect() == [(13, "{a}")]
        and run_sql(after, count_sql).first().n > 13
    )

    new_tickers_sql = "SELECT ticker FROM companies ANTI JOIN then_companies USING (id) ORDER BY 1 DESC"
    tickers = [ticker for (ticker,) in run_sql(after, new_tickers_sql).collect()]
    assert "NEW" in tickers and tickers == sorted(tickers, reverse=True)
    for table in STORE_TABLES:
        assert (
            spark.table(f"then_{table}").schema.simpleString()
            == get_table_schema(table).simpleString()
        )
        assert spark.catalog.dropTempView(
            f"then_{table}"
        ) and not spark.catalog.tableExists(table)
    assert studied.snapshot() == after


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE companies SELECT * FROM companies LIMIT 0",
        "SELECT 1) INSERT INTO companies (SELECT * FROM companies",
        "DROP VIEW companies",
        "SELECT * FROM rejected_companies",
    ],
)
def test_run_sql_allows_only_read_queries_on_store_tables(studied, statement):
    with pytest.raises(InvalidQuery):
        run_sql(studied.snapshot(), statement)
