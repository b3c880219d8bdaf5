"""Entry points that run each stream over all available data in a source folder.

Reuse the same ``store_dir`` to resume from the checkpoint and read only new files. If it is
omitted, a new store is created in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tickwake.plans.returns import RETURN_COLUMNS
from tickwake.sources.files import SourceFolder
from tickwake.sources.store import Store
from tickwake.streaming import feeds
from tickwake.workspace import new_work_folder


def _catch_up_and_read(
    feed: feeds.Feed,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    table: str | None = None,
) -> DataFrame:
    store = Store(spark, store_dir or new_work_folder(spark, feed.table))
    return feed.catch_up(SourceFolder(spark, data_dir), store).read(table or feed.table)


def stream_announcement_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and normalise announcements as they arrive."""
    return _catch_up_and_read(feeds.INTAKE_FEED, spark, data_dir, store_dir).select(
        "message_id",
        "figure_no",
        "company_id",
        "announcement_date",
        "metric_type",
        "revision_type",
        "pct_change",
        "abs_change",
        "overflow",
    )


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest bar per company and day as new versions and corrections arrive."""
    return _catch_up_and_read(feeds.BARS_FEED, spark, data_dir, store_dir).selectExpr(
        "company_id",
        "trade_date",
        "id AS bar_id",
        "close",
        "volume",
        "adj_close",
        "versions",
    )


def stream_event_windows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate and update event windows as price bars arrive."""
    windows = _catch_up_and_read(feeds.WINDOWS_FEED, spark, data_dir, store_dir)
    return windows.select("metric_id", "window_days", *RETURN_COLUMNS)


def stream_index_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate and update each event window's benchmark and abnormal returns as index bars arrive."""
    windows = _catch_up_and_read(
        feeds.BENCHMARK_FEED, spark, data_dir, store_dir, "event_windows"
    )
    return windows.select(
        "metric_id", "window_days", "benchmark_return", "abnormal_return"
    )


def stream_sector_reaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update day-1 abnormal return statistics per sector as announcements arrive."""
    sector_stats = _catch_up_and_read(feeds.SECTORS_FEED, spark, data_dir, store_dir)
    return sector_stats.select("sector", "n", "avg_abnormal", "std")


def stream_revision_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update monthly revision counts as guidance metrics arrive."""
    return _catch_up_and_read(feeds.TIMELINE_FEED, spark, data_dir, store_dir)


def stream_event_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join streaming announcements to their filings retrieved within a week."""
    return _catch_up_and_read(feeds.FILINGS_FEED, spark, data_dir, store_dir)


def stream_announcement_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionise each company's announcements as they arrive, with a maximum gap of three days."""
    return _catch_up_and_read(feeds.BURSTS_FEED, spark, data_dir, store_dir)
