"""Run each batch job once on a folder of tables, using a scratch store in the shared folder.

These queries show a job's effect on the given data without touching a live store. Results are
read back from the tables that the job publishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.jobs import (
    announcements,
    captures,
    compaction,
    companies,
    event_study,
    load,
    prices,
    refresh,
    schema,
    update,
)
from tickwake.jobs.reconcile import reconcile
from tickwake.jobs.report_changes import diff_reports
from tickwake.plans.returns import RETURN_COLUMNS
from tickwake.reports.filters import ReportFilter
from tickwake.reports.stored import build_store_overview
from tickwake.reports.views import COMPANY_HOLDINGS_SQL, run_sql
from tickwake.sources.files import SourceFolder
from tickwake.sources.store import Snapshot, Store
from tickwake.workspace import new_work_folder

_STUDY_CONTEXT = ("guidance_events", "price_history", "benchmark_history")
_STUDY_INPUTS = ("guidance_metrics", *_STUDY_CONTEXT)


def _create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_work_folder(spark, "store"))


def _run_full_study(spark: SparkSession, data_dir: str, *extra_tables: str) -> Snapshot:
    store = schema.create_scratch_store(
        SourceFolder(spark, data_dir), [*_STUDY_INPUTS, *extra_tables]
    )
    return event_study.run_event_study(store)


def _create_studied_store(spark: SparkSession, data_dir: str) -> Store:
    store = _create_empty_store(spark)
    load.load_tables(SourceFolder(spark, data_dir), store)
    return event_study.run_event_study(store).store


def _create_updated_store(spark: SparkSession, data_dir: str) -> Snapshot:
    return update.update_store(
        _create_studied_store(spark, data_dir), SourceFolder(spark, data_dir)
    )


def schema_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas, then create, drop and recreate the seven store tables.

    Returns the column metadata of the recreated tables.
    """
    SourceFolder(spark, data_dir).check_schemas()
    store = _create_empty_store(spark)
    schema.create_tables(store)
    schema.drop_tables(store)
    return schema.describe_tables(schema.create_tables(store))


def store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six source tables, enforcing schema constraints; count rows read and rejected."""
    source = SourceFolder(spark, data_dir)
    return load.summarize_load(
        source, load.load_tables(source, _create_empty_store(spark))
    )


def event_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event study and count the announcements, metrics, windows and skipped metrics."""
    return event_study.summarize_run(_run_full_study(spark, data_dir))


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event study and read each metric's stored returns for the five windows."""
    return _run_full_study(spark, data_dir).read("event_windows").drop("id")


def quarantine_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event study and return the metrics whose results did not fit the column types."""
    quarantined = _run_full_study(spark, data_dir).read(event_study.QUARANTINE_TABLE)
    return quarantined.select("metric_id", "event_id", "reason")


def metric_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event study on a stored copy of the metrics and return the updated rows."""
    store = schema.create_scratch_store(
        SourceFolder(spark, data_dir), _STUDY_CONTEXT, ["guidance_metrics"]
    )
    return event_study.run_event_study(store).read("guidance_metrics")


def event_study_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the event study halfway, restart it and rerun it; return the window totals."""
    store = schema.create_scratch_store(SourceFolder(spark, data_dir), _STUDY_INPUTS)
    return event_study.window_totals(
        event_study.simulate_restart(store).read("event_windows")
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh pipeline and summarize the published dataset."""
    published = refresh.run_full_refresh(
        SourceFolder(spark, data_dir), _create_empty_store(spark)
    )
    return refresh.summarize_sector_windows(published.read(refresh.DATASET_TABLE))


def announcement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid incoming announcements and return the rules each one violates."""
    source = SourceFolder(spark, data_dir)
    screened = announcements.screen_announcements(
        source.read("announcement_inbox"), source.read("companies")
    )
    staged = (
        _create_empty_store(spark)
        .snapshot()
        .stage(announcements.quarantine_rejects(screened))
    )
    rejected = staged.publish().read(announcements.REJECTED_TABLE)
    return rejected.select("message_id", F.explode("rules").alias("rule"))


def announcement_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming announcements to stored copies of their tables; return the new metrics."""
    source = SourceFolder(spark, data_dir)
    store = schema.create_scratch_store(
        source,
        ["companies"],
        ["guidance_events", "guidance_metrics", "source_documents"],
    )
    published = announcements.append_announcements(
        store, source.read("announcement_inbox")
    )
    events = published.read("guidance_events").withColumnRenamed("id", "event_id")
    return (
        announcements.get_ingested_metrics(published)
        .join(events, "event_id")
        .select(
            "message_id",
            "figure_no",
            "event_id",
            "metric_id",
            "company_id",
            "announcement_date",
            "fiscal_year",
            "metric_type",
            "prior_value",
            "new_value",
            "unit",
        )
    )


def new_announcement_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full run, ingest and study new announcements incrementally; return their windows."""
    store = _run_full_study(spark, data_dir, "companies").store
    inbox = SourceFolder(spark, data_dir).read("announcement_inbox")
    published = announcements.study_announcements(store, inbox)
    return (
        announcements.get_ingested_metrics(published)
        .join(published.read("event_windows"), "metric_id")
        .select(
            "message_id",
            "figure_no",
            "window_days",
            "revision_type",
            "pct_change",
            *RETURN_COLUMNS,
            "is_positive_revision",
        )
    )


def price_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid vendor price lines and return them with their rejection reasons."""
    source = SourceFolder(spark, data_dir)
    screened = prices.screen_price_lines(
        source.read("price_inbox"), source.read("companies")
    )
    staged = (
        _create_empty_store(spark)
        .snapshot()
        .stage(prices.quarantine_invalid_lines(screened))
    )
    return staged.publish().read(prices.REJECTED).drop("sent_at")


def price_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor price lines into the price history; return every bar with its merge action."""
    source = SourceFolder(spark, data_dir)
    store = schema.create_scratch_store(source, ["companies", "price_history"])
    return prices.get_bars_with_actions(
        prices.upsert_price_lines(store, source.read("price_inbox"))
    )


def late_price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full run, upsert late and corrected prices; return the windows that changed."""
    store = _run_full_study(spark, data_dir, "companies").store
    inbox = SourceFolder(spark, data_dir).read("price_inbox")
    changes = prices.refresh_windows(store, inbox).read(
        event_study.WINDOW_CHANGES_TABLE
    )
    return changes.drop("old_benchmark_return", "benchmark_return")


def company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into a stored copy of the companies table and return all rows."""
    source = SourceFolder(spark, data_dir)
    store = schema.create_scratch_store(source, copied=["companies"])
    published = companies.upsert_companies(store, source.read("company_inbox"))
    return companies.MERGE_LOG.with_action(
        published, published.read("companies").drop("created_at")
    )


def daily_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a load and a full run, ingest all three inboxes; return each metric's stored state."""
    return update.get_metric_states(_create_updated_store(spark, data_dir))


def store_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sectors, magnitudes, size tiers and filter options from an updated store."""
    return build_store_overview(_create_updated_store(spark, data_dir))


def merge_repeated_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate captures of each announcement; count the retained and dropped records."""
    published = captures.merge_captures(
        SourceFolder(spark, data_dir), _create_empty_store(spark)
    )
    return captures.summarize_merge(published)


def store_sql(
    spark: SparkSession, data_dir: str, query: str = COMPANY_HOLDINGS_SQL
) -> DataFrame:
    """Run a SQL query against an updated store; by default, summarize its data per company."""
    return run_sql(_create_updated_store(spark, data_dir), query)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and compact a store, then reconcile each month's results against a full recompute."""
    return reconcile(
        schema.compact_tables(_create_updated_store(spark, data_dir).store)
    ).balance()


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert companies and prices into a loaded store, compact it and summarize bars by month."""
    source = SourceFolder(spark, data_dir)
    store = _create_empty_store(spark)
    load.load_tables(source, store)
    companies.upsert_companies(store, source.read("company_inbox"))
    prices.upsert_price_lines(store, source.read("price_inbox"))
    return compaction.summarize_bars_by_month(compaction.compact_months(store))


def published_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, ingest the inboxes and republish; return the values before and after."""
    source = SourceFolder(spark, data_dir)
    store = _create_empty_store(spark)
    before = refresh.run_full_refresh(source, store)
    update.update_store(store, source)
    return diff_reports(before, refresh.refresh_reports(store)).drop("request_id")


def merged_capture_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports on deduplicated announcements and show the effect of duplicate captures."""
    requests = refresh.build_tab_requests(spark, ReportFilter())
    published = refresh.publish_reports(
        _create_studied_store(spark, data_dir), requests, merged=True
    )
    return refresh.compare_merged_reports(published)
