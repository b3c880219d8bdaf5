"""Reconcile a live store against a recomputed event study and repair the months that differ.

Incremental runs recompute only the affected events, so incorrect results persist, for example
after a price upsert without a recompute or a manual write to a table. The stored announcements,
bars and supplied values are the source of truth, and everything derived from them is checked.
The check is read-only, so it can run concurrently with the store's writer.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.jobs.event_study import (
    RESULT_KEYS,
    build_full_study_changes,
    get_stored_rules,
)
from tickwake.sources.files import conform_to_schema
from tickwake.sources.layouts import MONTH_COLUMN, first_day_of
from tickwake.sources.store import Replace, Snapshot
from tickwake.workspace import materialize_columns

REPAIRS_TABLE = "repaired_figures"


class StoreDrift(RuntimeError):
    """The stored results differ from those of a recomputed event study."""


@dataclass(frozen=True)
class Reconciliation:
    """A ``snapshot``, its recomputed results (``fresh``) and their comparison (``compared``)."""

    snapshot: Snapshot
    fresh: Mapping[str, DataFrame]
    compared: DataFrame

    def drift(self) -> DataFrame:
        """Return metrics with ``missing``, ``stray`` or ``different`` rows, per table and month.

        A row in the wrong month partition is ``stray`` there and ``missing`` from the correct one,
        because incremental runs overlook it. ``month`` is null for rows with no month partition.
        """
        return self._dated().filter(F.isnotnull("problem"))

    def balance(self) -> DataFrame:
        """Count stored rows, recomputed rows and drifted metrics per table and month."""
        return (
            self._dated()
            .groupBy("table_name", "month")
            .agg(
                F.sum("stored_rows").alias("stored_rows"),
                F.sum("fresh_rows").alias("fresh_rows"),
                F.count("problem").alias("drifted_figures"),
            )
        )

    def repair(self) -> Snapshot:
        """Overwrite drifted months with recomputed rows and log the drift in ``repaired_figures``.

        Other partitions are untouched, and nothing is published if there is no drift. The repair
        fails if the store has changed since the check.
        """
        drift_by_table = self.compared.filter(F.isnotnull("problem")).groupBy(
            "table_name"
        )
        changes = [
            self._renewal(*row)
            for row in drift_by_table.agg(F.collect_set(MONTH_COLUMN)).collect()
        ]
        if not changes:
            return self.snapshot
        return self.snapshot.stage(
            *changes, Replace(REPAIRS_TABLE, self.drift())
        ).publish()

    def _dated(self) -> DataFrame:
        with_month_start = self.compared.withColumn(
            MONTH_COLUMN, first_day_of(MONTH_COLUMN)
        )
        return with_month_start.withColumnRenamed(MONTH_COLUMN, "month")

    def _renewal(self, table: str, months: list[int]) -> Replace:
        if not self.snapshot.tables[table].by_month:
            return Replace(table, self.fresh[table])
        return Replace(
            table, self.fresh[table].filter(F.col(MONTH_COLUMN).isin(months)), months
        )


def reconcile(snapshot: Snapshot) -> Reconciliation:
    """Recompute metrics, quarantine and windows using the stored rules and compare to the store."""
    stored = {table: snapshot.read(table, notes=True) for table in RESULT_KEYS}
    expected = {
        change.table: change.rows
        for change in build_full_study_changes(snapshot, get_stored_rules(snapshot))
    }
    comparison = reduce(
        DataFrame.union, (_compare(t, stored[t], expected[t]) for t in RESULT_KEYS)
    )
    return Reconciliation(
        snapshot, expected, materialize_columns(comparison, "reconciliation")
    )


def _compare(table: str, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare rows per metric and month, shuffling only counts and a 64-bit checksum per group."""
    _, metric_key = RESULT_KEYS[table]
    checksum = F.xxhash64(*stored.columns, *map(F.isnull, stored.columns)).alias(
        "checksum"
    )
    checksum_dfs = [
        df.select(
            F.col(metric_key).alias("metric_id"),
            MONTH_COLUMN,
            checksum,
            F.lit(is_stored).alias("held"),
        )
        for df, is_stored in (
            (stored, True),
            (conform_to_schema(expected, stored.schema), False),
        )
    ]
    return (
        reduce(DataFrame.union, checksum_dfs)
        .groupBy(F.lit(table).alias("table_name"), MONTH_COLUMN, "metric_id")
        .agg(
            F.count_if("held").alias("stored_rows"),
            F.count_if(~F.col("held")).alias("fresh_rows"),
            F.bit_xor("checksum").alias("unmatched"),
        )
        .withColumn(
            "problem",
            F.expr(
                """CASE WHEN stored_rows = 0 THEN 'missing'
                        WHEN fresh_rows = 0 THEN 'stray'
                        WHEN stored_rows != fresh_rows OR unmatched != 0 THEN 'different' END"""
            ),
        )
        .drop("unmatched")
    )
