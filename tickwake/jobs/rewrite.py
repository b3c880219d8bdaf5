"""Update month-partitioned tables using copy-on-write to avoid merge-on-read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.operators.joins import split_by_keys
from tickwake.sources.layouts import IN_PLACE, MONTH_COLUMN
from tickwake.sources.store import Append, Change, Replace, Snapshot
from tickwake.workspace import COMPACT_CODEC, materialize_columns


@dataclass(frozen=True)
class Rewrite:
    """The rows to delete (``outdated``) and insert (``fresh``), and the write to stage, if any."""

    outdated: DataFrame
    fresh: DataFrame
    change: Change | None


def plan_rewrite(
    snapshot: Snapshot, table: str, key: str, old_rows: DataFrame, new_rows: DataFrame
) -> Rewrite:
    """Plan the minimal write that replaces the stored ``old_rows`` with ``new_rows``.

    Both inputs must include their metadata columns, and ``key`` must uniquely identify a row.
    Unchanged rows are left in place. Only month partitions with deletes are rewritten; inserts
    into other partitions are appended.
    """
    signed_rows = old_rows.withColumn("surplus", F.lit(-1)).unionByName(
        new_rows.withColumn("surplus", F.lit(1)), allowMissingColumns=True
    )
    columns = signed_rows.drop("surplus").columns
    net_counts = signed_rows.groupBy(*columns).agg(F.sum("surplus").alias("surplus"))
    diff = materialize_columns(
        net_counts.filter("surplus != 0"), "rewrite", COMPACT_CODEC
    )
    is_delete = F.col("surplus") < 0
    deletes, inserts = (
        diff.filter(condition).select(columns) for condition in (is_delete, ~is_delete)
    )

    months, diff_count = diff.agg(
        F.collect_set(F.when(is_delete, F.col(MONTH_COLUMN))), F.count("*")
    ).first()
    if not months:
        return Rewrite(deletes, inserts, Append(table, inserts) if diff_count else None)
    # A table linked to its source has no month partitions, so it is copied into the store in full.
    months = months if snapshot.tables[table].by_month else None
    candidates, unaffected = split_by_keys(
        snapshot.read_to_rewrite(table, months), deletes.select(key)
    )
    retained = candidates.drop(IN_PLACE).join(deletes.select(key), key, "left_anti")
    retained = retained.unionByName(unaffected, allowMissingColumns=True)
    rows = retained.unionByName(inserts, allowMissingColumns=True)
    return Rewrite(deletes, inserts, Replace(table, rows, months))
