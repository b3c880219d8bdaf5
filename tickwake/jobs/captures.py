"""Deduplicate captures of the same announcement so that reports count it once.

Duplicate captures share a company, date and fiscal period; all comparisons are null-safe. An
announcement can have any number of captures, so they are only aggregated or joined, and never
collected.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.jobs.event_study import clear_derived_values
from tickwake.jobs.lineage import is_current, read_current, record_lineage
from tickwake.operators.joins import selective_join
from tickwake.plans.returns import COMPANY_DAY
from tickwake.sources.files import Overlay, Tables
from tickwake.sources.schemas import METRIC_FIELDS, get_field_names
from tickwake.sources.store import Replace, Snapshot, Store
from tickwake.workspace import materialize

REPLACED_IDS_TABLE = "replaced_ids"
MERGED_CAPTURES = "merged_captures"

_EVENTS_TABLE = "guidance_events"
_ANNOUNCEMENT_KEY = [*COMPANY_DAY, "fiscal_year", "fiscal_quarter"]
# The child tables of an announcement, and the columns that each is deduplicated on.
_CHILD_DEDUP_COLUMNS = {
    "guidance_metrics": get_field_names(METRIC_FIELDS),
    "source_documents": ["doc_type", "url"],
}


def merge_captures(source: Tables, store: Store) -> Snapshot:
    """Atomically publish ``replaced_ids`` and ``merged_<table>`` for events, metrics and documents.

    The capture with the lowest id is retained. It takes the first non-null source type, URL and
    filing time across all captures, and inherits their metrics and documents. Duplicate child rows
    keep the lowest id. Orphaned child rows are left unchanged. The merge is idempotent.
    """
    return _stage_merge(source, store.snapshot()).publish()


def with_merged_captures(snapshot: Snapshot) -> Snapshot:
    """Stage :func:`merge_captures` for the store's own tables, unless its output is up to date.

    Metrics are compared on their originally supplied values. Retained metrics keep their stored
    values and ids, and therefore their windows. The unmerged tables are not modified.
    """
    if is_current(snapshot, MERGED_CAPTURES):
        return snapshot
    source = Overlay(
        snapshot, {"guidance_metrics": snapshot.read("guidance_metrics", notes=True)}
    )
    staged = _stage_merge(source, snapshot)
    return record_lineage(
        MERGED_CAPTURES, [_EVENTS_TABLE, *_CHILD_DEDUP_COLUMNS], snapshot, staged
    )


def get_merged_tables(source: Tables, snapshot: Snapshot) -> Tables:
    """Overlay the three merged tables on ``source``, for use in studies and reports."""
    merged = {
        table: read_current(snapshot, f"merged_{table}")
        for table in (_EVENTS_TABLE, *_CHILD_DEDUP_COLUMNS)
    }
    return Overlay(source, merged)


def summarize_merge(snapshot: Snapshot) -> DataFrame:
    """Count the captures, and the retained and removed metrics and documents, per merged event."""
    events = snapshot.read(f"merged_{_EVENTS_TABLE}").withColumn(
        "event_id", F.col("id")
    )
    merged = {
        _EVENTS_TABLE: events,
        **{table: snapshot.read(f"merged_{table}") for table in _CHILD_DEDUP_COLUMNS},
    }
    retained_ids = [
        merged[name].selectExpr(f"'{name}' AS table_name", "id", "event_id")
        for name in merged
    ]
    duplicate_groups = snapshot.read(REPLACED_IDS_TABLE).groupBy(
        "table_name", F.col("replaced_by").alias("id")
    )
    is_event, is_metric, is_document = (
        F.col("table_name") == table for table in merged
    )

    def count_removed(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    counts = (
        reduce(DataFrame.union, retained_ids)
        .join(duplicate_groups.count(), ["table_name", "id"], "left")
        .groupBy("event_id")
        .agg(
            (count_removed(is_event) + 1).alias("captures"),
            F.count_if(is_metric).alias("metrics"),
            F.count_if(is_document).alias("documents"),
            count_removed(is_metric).alias("metrics_removed"),
            count_removed(is_document).alias("documents_removed"),
        )
    )
    event_details = events.select(
        "event_id", "source_type", "source_url", "filing_timestamp"
    )
    return event_details.join(counts, "event_id")


def _stage_merge(source: Tables, snapshot: Snapshot) -> Snapshot:
    events = source.read(_EVENTS_TABLE)
    first_non_null = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("id"))).alias(name)
        for name in ("source_type", "source_url", "filing_timestamp")
    ]
    merged_events = events.groupBy(*_ANNOUNCEMENT_KEY).agg(
        F.min("id").alias("id"),
        F.min_by("created_at", "id").alias("created_at"),
        *first_non_null,
    )
    event_id_map = _map_duplicate_ids(events, _ANNOUNCEMENT_KEY)

    def merge_child_table(table: str) -> tuple[DataFrame, DataFrame]:
        rows = source.read(table)
        remapped = selective_join(
            rows,
            event_id_map.toDF("event_id", "survivor"),
            ["event_id"],
            "left",
            spread_by="id",
        ).withColumn("event_id", F.coalesce("survivor", "event_id"))
        parents = events.selectExpr("id AS event_id")
        id_map = _map_duplicate_ids(
            clear_derived_values(remapped),
            ["event_id", *_CHILD_DEDUP_COLUMNS[table]],
            parents,
        )
        deduplicated = selective_join(
            remapped, id_map.select("id"), ["id"], "left_anti"
        )
        return deduplicated.select(rows.columns), id_map

    results = {_EVENTS_TABLE: (merged_events.select(events.columns), event_id_map)}
    results.update(
        zip(
            _CHILD_DEDUP_COLUMNS,
            run_concurrently(
                snapshot.store.spark, merge_child_table, _CHILD_DEDUP_COLUMNS
            ),
        )
    )
    changes = [Replace(f"merged_{table}", df) for table, (df, _) in results.items()]
    id_maps = [
        ids.select(F.lit(table).alias("table_name"), "*")
        for table, (_, ids) in results.items()
    ]
    return snapshot.stage(
        *changes, Replace(REPLACED_IDS_TABLE, reduce(DataFrame.union, id_maps))
    )


def _map_duplicate_ids(
    rows: DataFrame, dedup_columns: Sequence[str], parents: DataFrame | None = None
) -> DataFrame:
    """Map each duplicate's ``id`` to ``replaced_by``, the lowest id with equal ``dedup_columns``.

    If ``parents`` is given, only rows whose ``event_id`` appears in it are considered.
    """
    duplicate_groups = (
        rows.groupBy(*dedup_columns)
        .agg(F.min("id").alias("replaced_by"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    if parents is not None:
        duplicate_groups = duplicate_groups.join(parents, "event_id", "left_semi")
    joined = selective_join(
        rows, duplicate_groups, dedup_columns, spread_by="id", nulls_match=True
    )
    return materialize(joined.filter("id != replaced_by").select("id", "replaced_by"))
