"""Compact a live store by rewriting only the data touched by incremental writes.

Every incremental write adds a folder, so a month partition that keeps gaining rows fragments into
many small files. Bars from the price inbox have no month assigned yet, so every partial study has
to read them. Compaction fixes both, month by month. Unchanged historical partitions keep their
files, which makes this cheap enough to run after each daily update.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.jobs.lineage import preserve_lineage
from tickwake.jobs.schema import build_table_rewrite
from tickwake.plans.scope import read_unsuperseded_bars
from tickwake.sources.layouts import (
    MONTH_COLUMN,
    SUPERSEDED,
    UNPLACED,
    first_day_of,
    month_of,
)
from tickwake.sources.store import Replace, Snapshot, Store

_PRICES_TABLE = "price_history"
# Studies never read superseded bars, so compact them only once they span more folders than this.
_MOST_SUPERSEDED_PIECES = 8


def compact_months(store: Store) -> Snapshot:
    """Rewrite each monthly table's :func:`find_months_to_compact` and publish them atomically.

    For all other tables, the increments are merged into one. No rows change, so up-to-date reports
    stay up to date. If the store is already compacted, nothing is written or published.
    """
    current = store.snapshot()
    non_empty_tables = {
        name: entry for name, entry in current.tables.items() if entry.folders
    }
    monthly_tables = [
        name
        for name, entry in non_empty_tables.items()
        if entry.by_month and not entry.replaced_keys
    ]
    changes = run_concurrently(store.spark, partial(_renewal, current), monthly_tables)
    staged = current.stage(*filter(None, changes))
    for name, entry in non_empty_tables.items():
        if name not in monthly_tables and len(entry.folders) > 2:
            staged = staged.merge_increments(name)
    return (
        current
        if staged.tables == current.tables
        else preserve_lineage(current, staged).publish()
    )


def find_months_to_compact(snapshot: Snapshot, table: str) -> set[int]:
    """Return the month partitions that span multiple folders or that unassigned bars belong to."""
    base_folder, *increment_folders = snapshot.tables[table].folders
    folder_counts = _pieces(snapshot, table, increment_folders)
    if folder_counts:
        for month in _pieces(snapshot, table, [base_folder], folder_counts.keys()):
            folder_counts[month] += 1
    max_folders = {SUPERSEDED: _MOST_SUPERSEDED_PIECES}
    months = {
        month
        for month, count in folder_counts.items()
        if count > max_folders.get(month, 1)
    }
    if table == _PRICES_TABLE:
        unassigned_bars = snapshot.read(table, [UNPLACED]).filter(
            F.isnotnull("trade_date")
        )
        if target_months := unassigned_bars.agg(
            F.collect_set(month_of("trade_date"))
        ).first()[0]:
            months |= {UNPLACED, *target_months}
    return months


def summarize_bars_by_month(snapshot: Snapshot) -> DataFrame:
    """Summarize the bars a study reads per month partition. ``month`` is null for unassigned bars.

    Versions are not deduplicated, so only a compacted store shows one bar per company and day.
    """
    return (
        read_unsuperseded_bars(snapshot)
        .groupBy(first_day_of(MONTH_COLUMN).alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.count_distinct("company_id").alias("companies"),
            F.max("trade_date").alias("last_day"),
            F.sum("close").alias("close_sum"),
        )
    )


def _renewal(snapshot: Snapshot, table: str) -> Replace | None:
    months = find_months_to_compact(snapshot, table)
    return build_table_rewrite(snapshot, table, months) if months else None


def _pieces(
    snapshot: Snapshot,
    table: str,
    folders: Sequence[str],
    months: Collection[int] | None = None,
) -> dict[int, int]:
    """Count how many of the table's ``folders`` contain rows for each month."""

    def read_distinct_months(folder: str) -> DataFrame:
        folder_snapshot = replace(
            snapshot, tables={table: replace(snapshot.tables[table], folders=[folder])}
        )
        return (
            folder_snapshot.read(table, months, notes=True)
            .select(MONTH_COLUMN)
            .distinct()
        )

    if not folders:
        return {}
    return dict(
        reduce(DataFrame.union, map(read_distinct_months, folders))
        .groupBy(MONTH_COLUMN)
        .count()
        .collect()
    )
