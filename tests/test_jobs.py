"""Tests for batch job outputs, restart recovery and idempotency."""

import re
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.awkward import MISSING_PARENT_ID, generate_edge_case_tables
from tests.builders import broadcast_limit, append_file, frame, values, write_tables
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    connect,
    run_sql_definition,
)
from tickwake.domain import StudyRules
from tickwake.jobs import (
    announcements,
    companies,
    event_study,
    load,
    prices,
    queries,
    refresh,
)
from tickwake.jobs.captures import REPLACED_IDS_TABLE, merge_captures, get_merged_tables
from tickwake.jobs.schema import (
    compact_tables,
    create_tables,
    drop_tables,
    create_scratch_store,
)
from tickwake.jobs.update import update_store
from tickwake.plans.dataset import join_dataset
from tickwake.plans.returns import get_latest_price_bars
from tickwake.quality.constraints import audit_tables
from tickwake.quality.gate import InvalidDataset
from tickwake.reports.filters import ReportFilter
from tickwake.sources.files import SourceFolder
from tickwake.sources.schemas import SOURCE_TABLES, STORE_TABLES
from tickwake.sources.store import Append, Replace
from tickwake.streaming import feeds


@pytest.fixture
def filled(awkward):
    """Return a store seeded with the raw edge-case tables, before any event study has run."""
    return create_scratch_store(awkward, list(SOURCE_TABLES))


def assert_unchanged(before, after, tables=None):
    for table in tables or before.tables:
        assert_same_rows(after.read(table).collect(), before.read(table).collect())


def assert_unique_ids(df):
    ids = values(df, "id")
    assert None not in ids and len(set(ids)) == len(ids)


def assert_matches_full_run(snapshot, source, rules=None):
    """Assert that the snapshot matches a full recompute from the raw metrics and final bars."""
    raw_metrics_df = source.read("guidance_metrics")
    if announcements.METRIC_ORIGINS_TABLE in snapshot:
        inbox_metrics_df = announcements.explode_metrics(
            source.read("announcement_inbox").distinct()
        ).drop("unit")
        origins_df = announcements.get_ingested_metrics(snapshot).selectExpr(
            "message_id", "figure_no", "metric_id AS id", "event_id", "unit"
        )
        ingested_df = inbox_metrics_df.join(
            origins_df, ["message_id", "figure_no"]
        ).select(raw_metrics_df.columns)
        raw_metrics_df = raw_metrics_df.join(
            ingested_df, "id", "left_anti"
        ).unionByName(ingested_df)
    input_tables = ("guidance_events", "price_history", "benchmark_history")
    fresh_snapshot = (
        create_scratch_store(source)
        .snapshot()
        .stage(
            Replace(
                "guidance_metrics",
                raw_metrics_df.join(snapshot.read("guidance_metrics"), "id", "semi"),
            ),
            *(Replace(table, snapshot.read(table)) for table in input_tables),
        )
    )
    expected = event_study.stage_full_study(fresh_snapshot, rules)
    assert_unique_ids(snapshot.read("event_windows"))
    assert_same_rows(
        *(s.read("event_windows").drop("id").collect() for s in (snapshot, expected))
    )
    assert_unchanged(
        expected, snapshot, ["guidance_metrics", event_study.QUARANTINE_TABLE]
    )


def test_created_tables_match_source_schemas(spark, sample_dir):
    schema_df = queries.schema_migrate(spark, sample_dir)
    assert set(values(schema_df, "table_name")) == set(STORE_TABLES)
    for table in SOURCE_TABLES:
        columns_df = schema_df.filter(F.col("table_name") == table)
        source_dtypes = spark.read.parquet(f"{sample_dir}/{table}.parquet").dtypes
        assert values(columns_df, "position", "column_name", "data_type") == [
            (position, *column)
            for position, column in enumerate(source_dtypes, start=1)
        ]


def test_create_tables_is_idempotent_and_drop_tables_deletes_data(store, awkward):
    snapshot = (
        create_tables(store)
        .stage(Append("companies", awkward.read("companies")))
        .publish()
    )
    assert create_tables(store) == snapshot
    assert not drop_tables(store).tables
    assert create_tables(store).read("companies").isEmpty()


def test_load_rejects_constraint_violations_and_cascades_to_child_rows(
    spark, store, tmp_path
):
    date_field = {"announcement_date": "2024-01-02"}
    source_dir = write_tables(
        tmp_path / "source",
        companies=[
            {"ticker": "A", "name": "kept"},
            {"ticker": "B", "name": "shares a ticker"},
            {"ticker": "B", "name": "shares a ticker"},
            {"id": None, "ticker": "C", "name": "has no id"},
        ],
        guidance_events=[{"company_id": c, **date_field} for c in (1, 2, 9)]
        + [{"company_id": 1}],
        guidance_metrics=[
            {"event_id": event_id, "metric_type": "eps"} for event_id in (1, 2)
        ],
        source_documents=[{"id": 5, "event_id": 1}] * 2,
    )
    source = SourceFolder(spark, source_dir)
    snapshot = load.load_tables(source, store)

    def get_rejection_reasons(table):
        return values(snapshot.read(f"rejected_{table}"), "id", "reasons")

    assert get_rejection_reasons("companies") == [
        (None, "id: not_null"),
        (2, "ticker: unique"),
        (3, "ticker: unique"),
    ]
    assert get_rejection_reasons("guidance_events") == [
        (2, "company_id: rejected_parent"),
        (3, "company_id: foreign_key"),
        (4, "announcement_date: not_null"),
    ]
    assert get_rejection_reasons("guidance_metrics") == [
        (2, "event_id: rejected_parent")
    ]
    assert get_rejection_reasons("source_documents") == [(5, "id: unique")] * 2
    (valid_company,) = snapshot.read("companies").collect()
    assert valid_company.name == "kept" and valid_company.created_at is not None
    assert set(map(tuple, audit_tables(source).collect())) == {
        tuple(row.values())
        for row in run_sql_definition("constraint_violations", source_dir)
    }


def test_load_is_idempotent(spark, awkward, store):
    first_load = load.load_tables(awkward, store)
    with broadcast_limit(spark, -1):
        second_load = load.load_tables(awkward, store)
    assert_unchanged(first_load, second_load)
    assert_matches_definition(
        load.summarize_load(awkward, second_load), "store_load", awkward.root
    )


def test_event_study_is_idempotent(awkward, filled):
    snapshot = event_study.run_event_study(filled)
    assert_matches_definition(join_dataset(snapshot), "full_dataset", awkward.root)
    assert_matches_full_run(event_study.run_event_study(filled), awkward)


def test_quarantined_metrics_keep_source_values(awkward, filled):
    quarantined_df = event_study.run_event_study(filled).read(
        event_study.QUARANTINE_TABLE
    )
    assert set(values(quarantined_df, "reason")) == {
        "change_overflow",
        "return_overflow",
    }
    assert (
        quarantined_df.drop("reason")
        .exceptAll(awkward.read("guidance_metrics"))
        .isEmpty()
    )


@pytest.mark.parametrize("writes", [2, 3])
def test_restart_recovers_from_partial_writes(awkward, filled, writes):
    recovered = event_study.simulate_restart(filled, writes)
    assert_matches_definition(
        recovered.read("event_windows").drop("id"), "event_windows", awkward.root
    )
    assert_matches_definition(
        recovered.read("guidance_metrics"), "metric_writeback", awkward.root
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_appended_metrics_match_sql_definition(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    appended_df = queries.announcement_append(spark, source_dir)
    actual_df = appended_df.drop("event_id", "metric_id")
    expected = map(
        itemgetter(*actual_df.columns),
        run_sql_definition("appended_figures", source_dir),
    )
    assert_same_rows(actual_df.collect(), list(expected))
    id_pairs = set(values(appended_df, "message_id", "event_id"))
    assert (
        len(id_pairs)
        == len(dict(id_pairs))
        == len({event_id for _, event_id in id_pairs})
    )


def test_append_assigns_new_ids_preserves_existing_rows_and_is_idempotent(
    awkward, filled
):
    inbox_df = awkward.read("announcement_inbox")
    after = announcements.append_announcements(filled, inbox_df)
    rejected_df = after.read(announcements.REJECTED_TABLE)
    valid_rows = inbox_df.distinct().exceptAll(rejected_df.drop("rules")).collect()
    expected_counts = {
        "guidance_events": len(valid_rows),
        "guidance_metrics": sum(len(row.figures or ()) for row in valid_rows),
        "source_documents": sum(
            f is not None for row in valid_rows for f in row.filings or ()
        ),
    }
    for table, count in expected_counts.items():
        source_df = awkward.read(table)
        stored_df = after.read(table)
        new_ids = values(stored_df.exceptAll(source_df), "id")
        assert len(new_ids) == count == stored_df.count() - source_df.count()
        assert min(new_ids) > max(values(source_df, "id"))
        assert_unique_ids(stored_df)
    new_events_df = after.read("guidance_events").exceptAll(
        awkward.read("guidance_events")
    )
    assert min(values(new_events_df, "id")) > MISSING_PARENT_ID and None not in values(
        new_events_df, "created_at"
    )
    assert_unchanged(after, announcements.append_announcements(filled, inbox_df))


def test_rejected_announcement_is_accepted_once_company_exists(spark, store):
    message = {"message_id": 1, "sent_at": "2025-01-01", "ticker": "NEW"}
    inbox_df = frame(
        spark, "announcement_inbox", [{**message, "announcement_date": "2024-01-02"}]
    )
    create_tables(store)
    rejected_df = announcements.append_announcements(store, inbox_df).read(
        announcements.REJECTED_TABLE
    )
    assert values(rejected_df, "rules") == [["unknown_company"]]
    companies.upsert_companies(
        store, frame(spark, "company_inbox", [{**message, "name": "New"}])
    )
    after = announcements.append_announcements(store, inbox_df)
    assert after.read(announcements.REJECTED_TABLE).isEmpty()
    assert values(after.read("guidance_events"), "fiscal_year") == [2024]


def test_incremental_study_preserves_existing_windows_and_matches_full_run(
    awkward, filled
):
    inbox_df = awkward.read("announcement_inbox")
    before = event_study.run_event_study(filled)
    after = announcements.study_announcements(filled, inbox_df)
    assert before.read("event_windows").exceptAll(after.read("event_windows")).isEmpty()
    after_rerun = announcements.study_announcements(filled, inbox_df)
    assert_unchanged(after, after_rerun)
    assert_matches_full_run(after_rerun, awkward)


@pytest.mark.parametrize("limit", [-1, 10**7])
def test_refresh_with_late_prices_matches_full_run(spark, awkward, filled, limit):
    event_study.run_event_study(filled)
    compact_tables(filled)
    with broadcast_limit(spark, limit):
        after = prices.refresh_windows(filled, awkward.read("price_inbox"))
    change_types = set(values(after.read(prices.WINDOW_CHANGES_TABLE), "change"))
    assert change_types == {"inserted", "updated", "deleted"}
    assert_matches_full_run(after, awkward)


def test_metric_reverts_to_source_values_when_quarantined(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        companies=[{"ticker": "T1"}],
        guidance_events=[{"company_id": 1, "announcement_date": "2024-05-03"}],
        guidance_metrics=[
            {"event_id": 1, "prior_low": 1, "prior_high": 3, "new_value": 3}
        ],
        price_history=[{"company_id": 1, "trade_date": "2024-05-03", "close": 1}],
    )
    store = create_scratch_store(SourceFolder(spark, source_dir), list(SOURCE_TABLES))

    def get_metric_values(snapshot):
        return values(
            snapshot.read("guidance_metrics"), "prior_value", "new_value", "pct_change"
        )

    assert get_metric_values(event_study.run_event_study(store)) == [(2, 3, 50)]
    assert get_metric_values(
        prices.refresh_windows(store, make_price_inbox(spark, (1, 500)))
    ) == [(None, 3, None)]
    assert get_metric_values(
        prices.refresh_windows(store, make_price_inbox(spark, (2, 2)))
    ) == [(2, 3, 50)]


def test_out_of_order_price_batches_match_full_run(spark, awkward, tmp_path):
    store = create_scratch_store(awkward, feeds.WINDOWS_FEED.static)
    bars = generate_edge_case_tables()["price_history"]
    for offset in (2, 0, 1):
        append_file(tmp_path, "price_history", bars[offset::3])
    snapshot = feeds.WINDOWS_FEED.catch_up(
        SourceFolder(spark, str(tmp_path)), store, files_per_batch=1
    )
    assert_matches_full_run(snapshot, awkward)


def test_store_preserves_rules_and_ids_across_streaming_and_batch_updates(
    awkward, store
):
    adj_close_rules = StudyRules(price_column="adj_close")
    load.load_tables(awkward, store)
    initial = event_study.run_event_study(store, adj_close_rules)
    assert_unchanged(initial, feeds.WINDOWS_FEED.catch_up(awkward, store))

    updated = update_store(store, awkward)
    assert updated.version == initial.version + 2
    assert_matches_full_run(updated, awkward, adj_close_rules)
    for table in STORE_TABLES:
        assert_unique_ids(updated.read(table))
    assert_unchanged(updated, update_store(store, awkward))
    with pytest.raises(event_study.RulesMismatch, match="adj_close"):
        prices.refresh_windows(store, awkward.read("price_inbox"), StudyRules())


def test_loaded_store_enforces_constraints_on_streamed_bars(spark, store, tmp_path):
    bars = [
        {"company_id": c, "trade_date": "2024-01-02", "close": 5} for c in (1, 9, 1, 8)
    ]
    tables = {"companies": [{"ticker": "A", "name": "A"}], "price_history": bars[:2]}
    load.load_tables(
        SourceFolder(spark, write_tables(tmp_path / "source", **tables)), store
    )
    append_file(tmp_path, "price_history", bars)
    snapshot = feeds.WINDOWS_FEED.catch_up(SourceFolder(spark, str(tmp_path)), store)
    assert values(snapshot.read("price_history"), "id") == [1, 3]
    assert values(snapshot.read("rejected_price_history"), "id") == [2, 4]


def test_streaming_after_upsert_preserves_unique_ids_and_price_corrections(
    spark, store, tmp_path
):
    bars = [
        {"company_id": 1, "trade_date": f"2024-01-0{day}", "close": 5}
        for day in (2, 4, 3)
    ]
    tables = {"companies": [{"ticker": "A", "name": "A"}], "price_history": bars[:1]}
    load.load_tables(
        SourceFolder(spark, write_tables(tmp_path / "source", **tables)), store
    )
    inbox_df = spark.sql(
        "SELECT 1L AS message_id, TIMESTAMP_NTZ '2025-01-02' AS sent_at, 'prices' AS file_name,"
        " 'A,2024-01-03,,,,7,,' AS raw_line"
    )
    prices.upsert_price_lines(store, inbox_df)
    append_file(tmp_path, "price_history", bars)
    prices_df = feeds.WINDOWS_FEED.catch_up(
        SourceFolder(spark, str(tmp_path)), store
    ).read("price_history")
    assert_unique_ids(prices_df)
    assert prices_df.count() == 4 and values(
        get_latest_price_bars(prices_df), "close"
    ) == [5, 5, 7]


def test_merge_captures_logs_all_replaced_ids_and_is_idempotent(awkward, store):
    first_merge = merge_captures(awkward, store)
    merged_tables = get_merged_tables(awkward, first_merge)
    tables = ["guidance_events", "guidance_metrics", "source_documents"]
    for table in tables:
        retained_ids = values(merged_tables.read(table), "id")
        replaced_df = first_merge.read(REPLACED_IDS_TABLE).filter(
            F.col("table_name") == table
        )
        assert sorted(retained_ids + values(replaced_df, "id")) == values(
            awkward.read(table), "id"
        )
        assert set(values(replaced_df, "replaced_by")) <= set(retained_ids)
    second_merge = merge_captures(merged_tables, store)
    assert_unchanged(first_merge, second_merge, [f"merged_{table}" for table in tables])
    assert (
        not first_merge.read(REPLACED_IDS_TABLE).isEmpty()
        and second_merge.read(REPLACED_IDS_TABLE).isEmpty()
    )


def make_price_inbox(spark, *price_updates):
    rows = [
        {
            "message_id": day,
            "sent_at": f"2025-01-0{day}",
            "raw_line": f"T1,2024-05-06,,,,{close},,",
        }
        for day, close in price_updates
    ]
    return frame(spark, "price_inbox", rows)


def test_late_price_does_not_change_windows_of_other_companies(spark, filled):
    before = event_study.run_event_study(filled)
    after = prices.refresh_windows(filled, make_price_inbox(spark, (1, 44)))
    changed_windows_df = after.read("event_windows").exceptAll(
        before.read("event_windows")
    )
    affected_df = join_dataset(after).join(changed_windows_df, "metric_id", "left_semi")
    assert set(values(affected_df, "ticker")) == {"T1"}


def test_single_day_correction_reads_only_nearby_month_partitions(
    spark, awkward, store
):
    def get_partition_months(paths) -> set[int]:
        """Return the partition months of ``paths``, counted from January 2024."""
        return {
            int(re.search(r"_month=(-?\d+)", path)[1]) - 2024 * 12 + 1 for path in paths
        }

    def list_files(snapshot, table) -> set[str]:
        uris_df = snapshot.read(table).select(F.input_file_name()).distinct()
        return {unquote(urlparse(uri).path) for (uri,) in uris_df.collect()}

    load.load_tables(awkward, store)
    before = event_study.run_event_study(store)
    allowed_months = dict.fromkeys(
        ["guidance_events", "guidance_metrics", "event_windows"], {4, 5}
    )
    allowed_months["price_history"] = {4, 5, 6}
    files_before = {table: list_files(before, table) for table in allowed_months}
    pruned_paths = [
        path
        for table in allowed_months
        for path in files_before[table]
        if get_partition_months([path]) - allowed_months[table]
    ]
    original_bytes = {Path(path): Path(path).read_bytes() for path in pruned_paths}
    # Corrupt the other partitions on purpose: the Parquet footers stay valid, but row reads fail.
    for path, data in original_bytes.items():
        footer_size = int.from_bytes(data[-8:-4], "little") + 8
        path.write_bytes(
            data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    after = prices.refresh_windows(store, make_price_inbox(spark, (1, 44)))
    for table in allowed_months:
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            after.read(table).collect()
    for path, data in original_bytes.items():
        path.write_bytes(data)
    assert list_files(after, "price_history") > files_before["price_history"]
    assert (
        spark.read.parquet(
            *list_files(after, "price_history") - files_before["price_history"]
        ).count()
        == 1
    )
    assert get_partition_months(
        list_files(after, "event_windows") ^ files_before["event_windows"]
    ) == {4, 5}
    assert after.tables["guidance_events"] == before.tables["guidance_events"]
    assert_matches_full_run(after, awkward)


def test_rejected_price_line_is_accepted_once_company_exists(spark, store):
    create_tables(store)
    before = prices.upsert_price_lines(store, make_price_inbox(spark, (1, 41)))
    assert values(before.read(prices.REJECTED), "reason") == ["unknown_company"]
    record = {"message_id": 1, "sent_at": "2025-01-01", "ticker": "T1", "name": "New"}
    companies.upsert_companies(store, frame(spark, "company_inbox", [record]))
    after = prices.upsert_price_lines(store, make_price_inbox(spark, (1, 41)))
    assert after.read(prices.REJECTED).isEmpty()
    assert values(after.read("price_history"), "close") == [41]


def test_stale_price_line_does_not_overwrite_newer_price(spark, filled):
    first_upsert = prices.upsert_price_lines(filled, make_price_inbox(spark, (2, 42)))
    assert_unchanged(
        first_upsert,
        prices.upsert_price_lines(filled, make_price_inbox(spark, (1, 41), (2, 42))),
    )
    prices_df = prices.upsert_price_lines(
        filled, make_price_inbox(spark, (3, 43))
    ).read("price_history")
    corrected_df = get_latest_price_bars(prices_df).filter(
        "company_id = 1 AND trade_date = '2024-05-06'"
    )
    assert values(corrected_df, "close") == [43]
    assert_unique_ids(prices_df)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_company_upsert_matches_sql_definition(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    merged_df = queries.company_upsert(spark, source_dir)
    is_inserted = F.col("action") == "inserted"
    without_new_ids_df = merged_df.withColumn("id", F.when(~is_inserted, F.col("id")))
    assert_matches_definition(without_new_ids_df, "merged_companies", source_dir)
    assert_unique_ids(merged_df)
    ((max_existing_id,),) = (
        connect(source_dir).sql("SELECT max(id) FROM companies").fetchall()
    )
    assert min(values(merged_df.filter(is_inserted), "id")) > max_existing_id


def test_company_upsert_sets_created_at_only_on_insert_and_is_idempotent(
    awkward, filled
):
    inbox_df = awkward.read("company_inbox")
    snapshot = companies.upsert_companies(filled, inbox_df)
    stored_timestamps = dict(values(snapshot.read("companies"), "id", "created_at"))
    source_timestamps = dict(values(awkward.read("companies"), "id", "created_at"))
    assert source_timestamps.items() < stored_timestamps.items()
    assert all(
        stored_timestamps[company_id]
        for company_id in stored_timestamps.keys() - source_timestamps.keys()
    )
    assert ["ticker: length"] in values(snapshot.read(companies.REJECTED), "reasons")
    assert_unchanged(snapshot, companies.upsert_companies(filled, inbox_df))


def test_full_refresh_stops_at_failed_stage_and_can_be_restarted(
    awkward, store, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "stage_tabs", raise_connection_error)
        refresh.run_full_refresh(awkward, store)
    assert refresh.DATASET_TABLE not in store.snapshot()

    snapshot = refresh.run_full_refresh(awkward, store)
    summary_df = refresh.summarize_sector_windows(snapshot.read(refresh.DATASET_TABLE))
    assert_matches_definition(summary_df, "end_to_end_refresh", awkward.root)
    report_tables = [
        "overview_timeline",
        "revisions_points",
        "reactions_boxes",
        "sectors_grid",
    ]
    assert not any(
        snapshot.read(table).isEmpty() for table in [*report_tables, "data_details"]
    )


def test_invalid_dataset_blocks_report_publishing(spark, filled):
    with pytest.raises(InvalidDataset, match="unknown_metric_type"):
        refresh.publish_reports(
            filled, refresh.build_tab_requests(spark, ReportFilter())
        )
    assert set(filled.snapshot().tables) == set(STORE_TABLES)
