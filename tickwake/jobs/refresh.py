"""The end-to-end pipeline: create tables, load, run the event study, validate and report."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import mean
from tickwake.jobs.captures import get_merged_tables, with_merged_captures
from tickwake.jobs.event_study import run_event_study
from tickwake.jobs.lineage import is_current, record_lineage
from tickwake.jobs.load import load_tables
from tickwake.jobs.schema import create_tables
from tickwake.plans.dataset import join_dataset, join_full_dataset
from tickwake.quality.gate import require_valid
from tickwake.reports.filters import ReportFilter
from tickwake.reports.tabs import TAB_BUILDERS, stage_tabs
from tickwake.sources.files import Tables
from tickwake.sources.store import Replace, Snapshot, Store

DATASET_TABLE = "full_dataset"
REQUESTS_TABLE = "served_requests"
REPORTS_LINEAGE = "reports"
# Name prefix for all reports built from deduplicated announcements.
MERGED_PREFIX = "merged_"

_DATASET_INPUTS = ("companies", "guidance_events", "guidance_metrics", "event_windows")

log = logging.getLogger(__name__)


def run_full_refresh(
    source: Tables, store: Store, rules: StudyRules = DEFAULT_RULES
) -> Snapshot:
    """Run all pipeline stages in order.

    A failing stage raises, so later stages do not run and the previous reports stay in place.
    Every stage publishes atomically and is idempotent, so rerun the pipeline to recover.
    """
    log.info("creating the store")
    create_tables(store)
    log.info("loading the source tables")
    load_tables(source, store)
    log.info("running the event study")
    run_event_study(store, rules)
    log.info("publishing the reports")
    return publish_reports(store, build_tab_requests(store.spark, ReportFilter()))


def build_tab_requests(spark: SparkSession, choice: ReportFilter) -> DataFrame:
    """Build one report request per tab, all with the same filters."""
    requests = [
        choice.as_request(spark, tab, request_id)
        for request_id, tab in enumerate(TAB_BUILDERS, start=1)
    ]
    return reduce(DataFrame.union, requests)


def publish_reports(
    store: Store, requests: DataFrame, merged: bool = False
) -> Snapshot:
    """Validate the wide dataset and publish it atomically with the requested tabs.

    Both are built from the stored windows, and their lineage is recorded with them. With
    ``merged``, duplicate captures of an announcement count once, and the tables are published
    alongside the regular ones with the ``merged_`` prefix.
    """
    return _stage_reports(
        store.snapshot(), requests, MERGED_PREFIX if merged else ""
    ).publish()


def refresh_reports(store: Store) -> Snapshot:
    """Republish any stale reports using their original requests.

    On failure, the previous reports remain readable and are still detected as stale.
    """
    current = staged = store.snapshot()
    for prefix in ("", MERGED_PREFIX):
        if prefix + REQUESTS_TABLE in current and not is_current(
            current, prefix + REPORTS_LINEAGE
        ):
            staged = _stage_reports(
                staged, current.read(prefix + REQUESTS_TABLE), prefix
            )
    return current if staged is current else staged.publish()


def summarize_sector_windows(dataset: DataFrame) -> DataFrame:
    """Aggregate the wide dataset into counts and mean abnormal return per sector and window."""
    return (
        dataset.dropna(subset=["sector", "window_days"])
        .groupBy("sector", "window_days")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count("*").alias("metrics"),
            F.count("abnormal_return").alias("n"),
            mean("abnormal_return").alias("avg_abnormal"),
        )
    )


def compare_merged_reports(snapshot: Snapshot) -> DataFrame:
    """Compare :func:`summarize_sector_windows` for the merged reports and all ``captured`` rows."""
    join_keys = ["sector", "window_days"]
    value_columns = ["events", "metrics", "avg_abnormal"]
    captured = summarize_sector_windows(join_dataset(snapshot)).select(
        *join_keys, *(F.col(name).alias(f"captured_{name}") for name in value_columns)
    )
    return summarize_sector_windows(snapshot.read(MERGED_PREFIX + DATASET_TABLE)).join(
        captured, join_keys
    )


def _stage_reports(snapshot: Snapshot, requests: DataFrame, prefix: str) -> Snapshot:
    tables: Tables = snapshot
    if prefix == MERGED_PREFIX:
        snapshot = with_merged_captures(snapshot)
        tables = get_merged_tables(snapshot, snapshot)
    staged = snapshot.stage(
        Replace(prefix + DATASET_TABLE, join_full_dataset(tables)),
        Replace(prefix + REQUESTS_TABLE, requests),
    )
    dataset = staged.read(prefix + DATASET_TABLE)
    require_valid(dataset)
    staged = stage_tabs(
        staged, dataset, staged.read(prefix + REQUESTS_TABLE), TAB_BUILDERS, prefix
    )
    return record_lineage(prefix + REPORTS_LINEAGE, _DATASET_INPUTS, snapshot, staged)
