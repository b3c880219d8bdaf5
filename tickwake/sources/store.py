"""Parquet tables with atomic multi-table commits.

Data files are immutable. Jobs write new Parquet folders and then publish a single small manifest
that lists the folders of each table. Readers use the latest manifest, so uncommitted output from
a failed or interrupted job is never visible::

    store.snapshot().stage(Replace("event_windows", windows), ...).publish()

Columns prefixed with an underscore hold row-level job metadata: any change may add them, and they
are only returned with ``notes=True``. Large tables are partitioned by one such metadata column,
the month; see :mod:`tickwake.sources.layouts`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwake.concurrency import run_concurrently
from tickwake.sources.files import conform_to_schema, no_rows
from tickwake.sources.layouts import IN_PLACE, LAYOUTS, MONTH_COLUMN, UNPLACED
from tickwake.sources.manifests import ManifestLog
from tickwake.workspace import COMPACT_CODEC

# The staging step that wrote each row. An upsert supersedes matching rows from earlier steps.
_STEP_FIELD = StructField("_step", LongType())
# A rewrite compacts a folder if its average file size is below this threshold.
_LEAST_FILE_BYTES = 1024 * 1024


class MissingTable(LookupError):
    """The requested table does not exist in the store."""


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``, or only the partitions listed in ``months``."""

    table: str
    rows: DataFrame
    months: Collection[int] | None = None
    expected_rows: int | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table. On the first write, ``expected_rows`` sizes its buckets."""

    table: str
    rows: DataFrame
    expected_rows: int | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by ``key`` without rewriting existing data (merge-on-read).

    ``covering`` lists the keys to replace when they are a superset of the keys in ``rows``:
    a listed key with no new row is deleted.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    covering: DataFrame | None = None


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    ``replaced_keys`` lists the folders that hold upserted keys. ``replaced_months`` maps each
    partitioned folder to the months overwritten by later changes. All folders have the same
    number of ``buckets``, or are unbucketed.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    replaced_keys: list[str] = field(default_factory=list)
    replaced_months: dict[str, list[int]] = field(default_factory=dict)
    buckets: int = 0

    @property
    def struct(self) -> StructType:
        """The table's Spark schema."""
        return StructType.fromJson(self.schema)

    @property
    def by_month(self) -> bool:
        """Whether every folder is partitioned by month. Linked source folders are not."""
        return self.replaced_months.keys() >= set(self.folders)


class Store:
    """A folder of tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.log = ManifestLog(spark, str(root))

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, or an empty one for a new store."""
        version = self.log.latest_version()
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self.log.read(version))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest.pop("tables").items()
        }
        return Snapshot(self, version, tables=tables, **manifest)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of the store. Changes return a new snapshot, isolated until published.

    Attributes:
        store: The store this snapshot belongs to.
        version: The manifest version it was read from.
        generation: The number of times the store has been reset.
        step: The number of change sets staged so far.
        tables: Manifest entries by table name.
        batches: The ID of the last micro-batch applied by each stream.
        settings: Settings recorded by jobs that describe how the tables were built.
    """

    store: Store
    version: int = 0
    generation: int = 0
    step: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(
        self, table: str, months: Collection[int] | None = None, notes: bool = False
    ) -> DataFrame:
        """Read ``table``, optionally only ``months``. Set ``notes`` to include metadata columns."""
        if table not in self:
            raise MissingTable(f"the store has no table {table!r}")
        entry = self.tables[table]
        df = self._scan(table, entry.folders, months)
        if entry.replaced_keys:
            keys = self._scan(table, entry.replaced_keys, months)
            key_conditions = [df[name].eqNullSafe(keys[name]) for name in entry.key]
            is_older = (
                F.coalesce(df[_STEP_FIELD.name], F.lit(0)) < keys[_STEP_FIELD.name]
            )
            df = df.join(keys, [*key_conditions, is_older], "left_anti")
        drop_columns = (
            [_STEP_FIELD.name]
            if notes
            else [name for name in df.columns if name[0] == "_"]
        )
        return df.drop(*drop_columns)

    def read_to_rewrite(
        self, table: str, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``table`` with metadata columns, flagging rows in large files as ``IN_PLACE``."""
        entry = self.tables[table]
        mean_file_bytes = self.store.log.mean_file_bytes
        compacted_folders = [
            folder
            for folder in entry.replaced_months
            if mean_file_bytes(folder) >= _LEAST_FILE_BYTES
        ]
        if entry.replaced_keys or not compacted_folders:
            return self.read(table, months, notes=True)
        other_folders = [
            folder for folder in entry.folders if folder not in compacted_folders
        ]
        compacted_df = self._scan(table, compacted_folders, months).withColumn(
            IN_PLACE, F.col(MONTH_COLUMN) != UNPLACED
        )
        uncompacted_df = self._scan(table, other_folders, months).withColumn(
            IN_PLACE, F.lit(False)
        )
        return compacted_df.union(uncompacted_df).drop(_STEP_FIELD.name)

    def highest_id(self, table: str, at_least: int = 0) -> int:
        """Return the maximum ID, floored at ``at_least``. The bound lets Spark skip row groups."""
        filtered_df = self.read(table).filter(F.col("id") > at_least)
        return filtered_df.agg(F.coalesce(F.max("id"), F.lit(at_least))).first()[0]

    def with_setting(self, name: str, value: str) -> Snapshot:
        """Record a setting, to be published with the tables."""
        return replace(self, settings={**self.settings, name: value})

    def create(
        self, table: str, schema: StructType, source_path: str | None = None
    ) -> Snapshot:
        """Create ``table`` if it does not exist, either empty or linked to existing Parquet data."""
        if table in self:
            return self
        folders = [self.store.log.qualified(source_path)] if source_path else []
        return self._with_table(table, StoredTable(schema.jsonValue(), folders))

    def emptied(self) -> Snapshot:
        """Drop all tables and stream progress, keeping files for readers of earlier snapshots."""
        return replace(
            self, generation=self.generation + 1, tables={}, batches={}, settings={}
        )

    def stage(self, *changes: Change) -> Snapshot:
        """Write the changes concurrently and return a snapshot that includes them."""
        table_names = [change.table for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(
                f"a step can change each table only once, got {table_names}"
            )
        staged = replace(self, step=self.step + 1)
        entries = run_concurrently(self.store.spark, staged._write, changes)
        return replace(
            staged, tables={**self.tables, **dict(zip(table_names, entries))}
        )

    def merge_increments(self, table: str) -> Snapshot:
        """Compact appends and upserts into one staged change, keeping the large base folder."""
        entry = self.tables[table]
        base_folder, *delta_folders = entry.folders
        df = self._with_table(table, replace(entry, folders=delta_folders)).read(
            table, notes=True
        )
        replaced_months = (
            {base_folder: entry.replaced_months[base_folder]}
            if base_folder in entry.replaced_months
            else {}
        )
        base_entry = replace(
            entry,
            folders=[base_folder],
            replaced_keys=[],
            replaced_months=replaced_months,
        )
        base_snapshot = self._with_table(table, base_entry)
        if not entry.replaced_keys:
            return base_snapshot.stage(Append(table, df))
        keys = self._scan(table, entry.replaced_keys).select(entry.key).distinct()
        return base_snapshot.stage(Upsert(table, df, entry.key, covering=keys))

    def after_batch(self, stream: str, batch_id: int) -> Snapshot:
        """Record that a stream's micro-batch has been applied to this snapshot."""
        return replace(self, batches={**self.batches, stream: batch_id})

    def publish(self) -> Snapshot:
        """Commit this snapshot as the latest version, unless a concurrent job committed first."""
        manifest = {
            "generation": self.generation,
            "step": self.step,
            "batches": self.batches,
            "settings": self.settings,
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
        }
        self.store.log.add(self.version + 1, json.dumps(manifest))
        return replace(self, version=self.version + 1)

    def _with_table(self, table: str, entry: StoredTable) -> Snapshot:
        return replace(self, tables={**self.tables, table: entry})

    def _scan(
        self, table: str, folders: Sequence[str], months: Collection[int] | None = None
    ) -> DataFrame:
        entry = self.tables[table]
        layout = LAYOUTS.get(table)
        spark = self.store.spark
        resolve_path = self.store.log.resolve
        schema = StructType(
            [*(f for f in entry.struct if f.name != MONTH_COLUMN), _STEP_FIELD]
        )
        unpartitioned_paths = [
            resolve_path(folder)
            for folder in folders
            if folder not in entry.replaced_months
        ]
        df = (
            spark.read.schema(schema).parquet(*unpartitioned_paths)
            if unpartitioned_paths
            else no_rows(spark, schema)
        )
        if layout is None:
            return df
        dfs = [df.withColumn(MONTH_COLUMN, layout.month())]
        schema = schema.add(MONTH_COLUMN, "integer")
        for folder in filter(entry.replaced_months.__contains__, folders):
            df = layout.read(
                spark, resolve_path(folder), schema.toNullable(), entry.buckets
            )
            if entry.buckets:
                # Spark 4.1 treats a union of unfiltered scans as bucketed but does not align the
                # buckets, causing incorrect grouping. Any filter, even an always-true one, avoids it.
                df = df.filter(F.isnotnull(_STEP_FIELD.name))
            dfs.append(
                df.filter(~F.col(MONTH_COLUMN).isin(entry.replaced_months[folder]))
            )
        df = reduce(DataFrame.union, dfs)
        return df if months is None else df.filter(F.col(MONTH_COLUMN).isin(*months))

    def _without_months(self, table: str, months: Collection[int]) -> StoredTable:
        """Return the table's entry with ``months`` marked as replaced and empty folders removed."""
        entry = self.tables[table]
        if not entry.by_month:
            raise ValueError(f"{table} is not partitioned by month")
        replaced_months = {
            folder: sorted({*existing, *months})
            for folder, existing in entry.replaced_months.items()
        }
        staged = self._with_table(
            table, replace(entry, replaced_months=replaced_months)
        )
        non_empty_folders = [
            folder
            for folder in replaced_months
            if not staged._scan(table, [folder]).isEmpty()
        ]
        return replace(
            entry,
            folders=[folder for folder in entry.folders if folder in non_empty_folders],
            replaced_keys=[
                folder for folder in entry.replaced_keys if folder in non_empty_folders
            ],
            replaced_months={
                folder: replaced_months[folder] for folder in non_empty_folders
            },
        )

    def _write(self, change: Change) -> StoredTable:
        table, df, layout = change.table, change.rows, LAYOUTS.get(change.table)
        if layout and MONTH_COLUMN not in df.columns:
            df = df.withColumn(MONTH_COLUMN, layout.month())
        in_place_fields = [f for f in df.schema if f.name == IN_PLACE]
        entry, schema = self.tables.get(table), df.drop(IN_PLACE).schema
        existing_buckets = entry.buckets if entry else 0
        if entry:
            new_metadata_fields = [
                f
                for f in schema
                if f.name[0] == "_" and f.name not in entry.struct.names
            ]
            schema = StructType([*entry.struct, *new_metadata_fields])
            df = conform_to_schema(df, StructType([*schema, *in_place_fields]))
        if isinstance(change, Replace) and entry:
            entry = (
                None
                if change.months is None
                else self._without_months(table, change.months)
            )
        base_entry = replace(entry or StoredTable({}), schema=schema.jsonValue())
        if layout and not base_entry.folders:
            expected_rows = None if isinstance(change, Upsert) else change.expected_rows
            base_entry = replace(
                base_entry, buckets=layout.buckets(self.store.spark, expected_rows)
            )
        if base_entry.buckets != existing_buckets:
            df = df.drop(IN_PLACE)
        folder, entry = self._write_folder(table, df, base_entry)
        entry = replace(entry, folders=[*entry.folders, folder])
        if isinstance(change, Replace) or not base_entry.folders:
            return entry
        new_folders = [folder]
        if isinstance(change, Upsert):
            key = list(change.key)
            if entry.key not in ([], key):
                raise ValueError(f"{table} is upserted by {entry.key}, not by {key}")
            if change.covering is not None:
                folder, entry = self._write_folder(
                    table, change.covering.select(key), entry
                )
                new_folders.append(folder)
            entry = replace(
                entry, key=key, replaced_keys=[*entry.replaced_keys, folder]
            )
        # An empty increment leaves the entry unchanged, so derived data is not invalidated.
        is_empty = self._with_table(table, entry)._scan(table, new_folders).isEmpty()
        return self.tables[table] if is_empty else entry

    def _write_folder(
        self, table: str, df: DataFrame, entry: StoredTable
    ) -> tuple[str, StoredTable]:
        """Write a new folder. Return its name and ``entry``, updated if the folder is partitioned."""
        folder = f"{table}/{self.step:08d}-{uuid.uuid4().hex}"
        path = self.store.log.resolve(folder)
        output_df = df.withColumn(_STEP_FIELD.name, F.lit(self.step).cast("bigint"))
        if table not in LAYOUTS or MONTH_COLUMN not in df.columns:
            output_df.write.parquet(path, compression=COMPACT_CODEC)
            return folder, entry
        LAYOUTS[table].write(output_df, path, entry.buckets)
        return folder, replace(
            entry, replaced_months={**entry.replaced_months, folder: []}
        )
