"""Streams converge to the batch result regardless of arrival order, batching and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import append_file, values
from tests.compare import assert_matches_definition
from tickwake.jobs.schema import drop_tables
from tickwake.sources.files import SourceFolder
from tickwake.sources.store import Snapshot
from tickwake.streaming import feeds, queries
from tickwake.streaming.announcements import WAITING_FILINGS_TABLE

FEED_BY_QUERY = {
    "stream_announcement_intake": feeds.INTAKE_FEED,
    "stream_announcement_bursts": feeds.BURSTS_FEED,
    "stream_event_documents": feeds.FILINGS_FEED,
    "stream_bar_upsert": feeds.BARS_FEED,
    "stream_event_windows": feeds.WINDOWS_FEED,
    "stream_index_bars": feeds.BENCHMARK_FEED,
    "stream_sector_reaction": feeds.SECTORS_FEED,
    "stream_revision_timeline": feeds.TIMELINE_FEED,
}


@pytest.fixture
def source(spark, tmp_path) -> SourceFolder:
    return SourceFolder(spark, str(tmp_path))


@pytest.mark.parametrize("name", FEED_BY_QUERY)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, source, store, tmp_path, name
):
    feed = FEED_BY_QUERY[name]
    tables = generate_edge_case_tables()
    for table in feed.static:
        append_file(tmp_path, table, tables[table])
    for table in feed.streamed:
        append_file(tmp_path, table, tables[table][20::2])
        append_file(tmp_path, table, tables[table][21::2])
    assert feed.catch_up(source, store, files_per_batch=1).batches == {feed.table: 1}

    for table in feed.streamed:
        append_file(tmp_path, table, tables[table][:20])
    result_df = getattr(queries, name)(spark, source.root, str(tmp_path / "store"))
    assert store.snapshot().batches == {feed.table: 2}
    assert_matches_definition(result_df, name, source.root)


def append_events(folder, *days):
    rows = [
        {"company_id": 1, "announcement_date": f"2024-01-{day:02d}"} for day in days
    ]
    append_file(folder, "guidance_events", rows)


def get_burst_sizes(snapshot):
    return values(snapshot.read(feeds.BURSTS_FEED.table), "events")


def test_late_announcement_merges_two_bursts(source, store, tmp_path):
    append_events(tmp_path, 1, 1, 7, 11)
    assert get_burst_sizes(feeds.BURSTS_FEED.catch_up(source, store)) == [1, 1, 2]
    append_events(tmp_path, 4)
    assert get_burst_sizes(feeds.BURSTS_FEED.catch_up(source, store)) == [1, 4]


def test_batch_is_replayed_after_failure_before_publish(source, store, tmp_path):
    def stage_and_fail(snapshot, batch):
        feeds.BURSTS_FEED.step(snapshot, batch)
        raise ConnectionError

    append_events(tmp_path, 1, 2)
    with pytest.raises(StreamingQueryException):
        replace(feeds.BURSTS_FEED, step=stage_and_fail).catch_up(source, store)
    assert not store.snapshot().tables
    assert get_burst_sizes(feeds.BURSTS_FEED.catch_up(source, store)) == [2]


def test_replay_of_published_batch_is_idempotent(source, store, tmp_path, monkeypatch):
    def publish_and_fail(snapshot, publish=Snapshot.publish):
        publish(snapshot)
        raise ConnectionError

    append_events(tmp_path, 1, 2)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Snapshot, "publish", publish_and_fail)
        feeds.BURSTS_FEED.catch_up(source, store)
    assert get_burst_sizes(store.snapshot()) == [2]
    assert get_burst_sizes(feeds.BURSTS_FEED.catch_up(source, store)) == [2]


def test_stream_respects_max_folders(source, store, tmp_path):
    tables = generate_edge_case_tables()
    for table in feeds.FILINGS_FEED.streamed:
        for part in range(4):
            append_file(tmp_path, table, tables[table][part::4])
    published = replace(feeds.FILINGS_FEED, max_folders=2).catch_up(
        source, store, files_per_batch=1
    )
    assert max(len(entry.folders) for entry in published.tables.values()) == 2
    assert_matches_definition(
        published.read(feeds.FILINGS_FEED.table), "stream_event_documents", source.root
    )


def test_unmatched_filings_are_not_rewritten(spark, source, store, tmp_path):
    noon = "2024-01-02 12:00:00"
    append_file(tmp_path, "guidance_events", [])
    filings = [{"event_id": event_id, "retrieved_at": noon} for event_id in (1, 2, 3)]
    append_file(tmp_path, "source_documents", filings)
    old_files = (
        feeds.FILINGS_FEED.catch_up(source, store)
        .read(WAITING_FILINGS_TABLE)
        .inputFiles()
    )
    append_file(tmp_path, "guidance_events", [{"company_id": 1, "created_at": noon}])
    published = feeds.FILINGS_FEED.catch_up(source, store)
    unmatched_df = published.read(WAITING_FILINGS_TABLE)
    assert values(published.read(feeds.FILINGS_FEED.table), "document_id") == [1]
    assert values(unmatched_df, "document_id") == [2, 3]
    assert values(
        spark.read.parquet(*{*unmatched_df.inputFiles()} - {*old_files}), "document_id"
    ) == [1]


def test_stream_reprocesses_source_after_tables_are_dropped(source, store, tmp_path):
    append_events(tmp_path, 1, 2)
    feeds.BURSTS_FEED.catch_up(source, store)
    drop_tables(store)
    assert get_burst_sizes(feeds.BURSTS_FEED.catch_up(source, store)) == [2]


def test_running_stream_picks_up_new_files(source, store, tmp_path):
    append_events(tmp_path, 1)
    query = feeds.BURSTS_FEED.start(source, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_events(tmp_path, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_burst_sizes(store.snapshot()) == [2]


def test_windows_exist_before_bars_arrive_and_track_quarantine_status(
    source, store, tmp_path
):
    append_events(tmp_path, 2)
    append_file(tmp_path, "guidance_metrics", [{"event_id": 1, "metric_type": "eps"}])
    append_file(tmp_path, "benchmark_history", [])
    (tmp_path / "price_history.parquet").mkdir()

    def ingest_and_get_day_one_returns(*bars):
        rows = [
            {
                "id": bar_id,
                "company_id": 1,
                "trade_date": f"2024-01-0{day}",
                "close": close,
            }
            for bar_id, day, close in bars
        ]
        if rows:
            append_file(tmp_path, "price_history", rows)
        windows_df = feeds.WINDOWS_FEED.catch_up(source, store).read("event_windows")
        return values(windows_df.filter("window_days = 1"), "stock_return")

    assert ingest_and_get_day_one_returns() == [None]
    assert ingest_and_get_day_one_returns((5, 2, "0.0001"), (6, 3, 55)) == []
    assert ingest_and_get_day_one_returns((7, 2, 50), (1, 3, 99)) == [10]
