"""Create, describe, compact and drop the store's tables."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.jobs.lineage import preserve_lineage
from tickwake.jobs.prices import assign_bar_partitions
from tickwake.sources.files import SourceFolder
from tickwake.sources.layouts import LAYOUTS, MONTH_COLUMN, SUPERSEDED
from tickwake.sources.schemas import STORE_TABLES, get_table_schema
from tickwake.sources.store import Replace, Snapshot, Store
from tickwake.workspace import new_work_folder

_PRICES_TABLE = "price_history"
_REBUCKET_FACTOR = 4
_DESCRIPTION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "position": pa.int32(),
        "data_type": pa.string(),
    }
)


def with_store_tables(snapshot: Snapshot) -> Snapshot:
    """Return ``snapshot`` with an empty table added for each missing store table."""
    for table in STORE_TABLES:
        snapshot = snapshot.create(table, get_table_schema(table))
    return snapshot


def with_linked_tables(
    snapshot: Snapshot, source: SourceFolder, tables: Sequence[str]
) -> Snapshot:
    """Return ``snapshot`` with any missing ``tables`` linked to ``source`` and read in place."""
    for table in tables:
        snapshot = snapshot.create(table, get_table_schema(table), source.path(table))
    return snapshot


def rebucket_if_needed(snapshot: Snapshot, bar_count: int) -> Snapshot:
    """Rebucket the price table if ``bar_count`` requires at least four times its current buckets.

    Rewrites become less frequent as the store grows, and no bucket gets too large for one task.
    """
    current_buckets = snapshot.tables[_PRICES_TABLE].buckets
    target_buckets = LAYOUTS[_PRICES_TABLE].buckets(snapshot.store.spark, bar_count)
    needs_rebucket = 0 < _REBUCKET_FACTOR * current_buckets <= target_buckets
    return (
        snapshot.stage(build_table_rewrite(snapshot, _PRICES_TABLE))
        if needs_rebucket
        else snapshot
    )


def create_tables(store: Store) -> Snapshot:
    """Create any of the seven store tables that are missing, leaving existing ones unchanged."""
    current = store.snapshot()
    staged = with_store_tables(current)
    return current if staged == current else staged.publish()


def drop_tables(store: Store) -> Snapshot:
    """Drop the seven store tables along with their associated logs and reports."""
    return store.snapshot().emptied().publish()


def compact_tables(store: Store) -> Snapshot:
    """Compact tables fragmented by appends or upserts to make reads cheaper.

    Row contents are unchanged. Superseded bars move to a separate partition, and bucket counts are
    recomputed.
    """
    current = store.snapshot()
    fragmented_tables = [
        name for name, metadata in current.tables.items() if len(metadata.folders) > 1
    ]
    staged = current.stage(
        *(build_table_rewrite(current, name) for name in fragmented_tables)
    )
    return preserve_lineage(current, staged).publish()


def build_table_rewrite(
    snapshot: Snapshot, table: str, months: Collection[int] | None = None
) -> Replace:
    """Build a change that rewrites a whole table or only the given ``months``.

    Price bars are assigned to their month partition or to the superseded partition.
    """
    rows = snapshot.read_to_rewrite(table, months)
    if table != _PRICES_TABLE:
        return Replace(table, rows, months)
    is_superseded = F.col(MONTH_COLUMN) == SUPERSEDED
    partitioned = assign_bar_partitions(rows.filter(~is_superseded)).unionByName(
        rows.filter(is_superseded)
    )
    return Replace(table, partitioned, months, expected_rows=rows.count())


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table and column, with its position and data type in the read schema."""
    columns = [
        dict(
            zip(
                _DESCRIPTION_SCHEMA.names,
                (table, field.name, position, field.dataType.simpleString()),
            )
        )
        for table in snapshot.tables
        for position, field in enumerate(snapshot.read(table).schema, start=1)
    ]
    return snapshot.store.spark.createDataFrame(
        pa.Table.from_pylist(columns, _DESCRIPTION_SCHEMA)
    )


def create_scratch_store(
    source: SourceFolder, linked: Sequence[str] = (), copied: Sequence[str] = ()
) -> Store:
    """Create a store in the shared folder from source tables, without validating them.

    ``copied`` tables are written into the store, while ``linked`` tables are read in place.
    Jobs can modify either kind without affecting the source.
    """
    store = Store(source.spark, new_work_folder(source.spark, "store"))
    snapshot = with_store_tables(with_linked_tables(store.snapshot(), source, linked))
    snapshot.stage(*(Replace(table, source.read(table)) for table in copied)).publish()
    return store
