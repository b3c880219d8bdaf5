"""Native Spark partitioning and bucketing for the store's large tables.

Tables are partitioned by the ``_month`` metadata column, so incremental runs read and overwrite
only the affected months. Price bars are partitioned by trade month and announcements by
announcement month. The event study assigns metrics and their results to their announcement's month.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwake.functions.dates import month_number
from tickwake.operators.joins import estimated_bytes
from tickwake.workspace import COMPACT_CODEC

MONTH_COLUMN = "_month"
# Sentinel partition values. UNPLACED is for rows with no month yet, such as metrics before the
# study or price lines before compaction. SUPERSEDED is for bar versions outdated at write time.
UNPLACED, SUPERSEDED = -1, -2
# Flags rows in a change set that are already clustered in large runs by month and bucket. The task
# that reads them writes them without a shuffle. The flag column is not persisted.
IN_PLACE = "_in_place"
BUCKETS_SETTING = "spark.tickwake.store.buckets"

# Each bucket means one task and one file per month partition. The minimum avoids small files.
_LEAST_BUCKET_ROWS = 1 << 18
_MOST_BUCKET_ROWS = 1 << 25
# Spark's default limit on the bucket count.
_MAX_BUCKETS = 100_000
# Each write task sorts its output, which takes roughly 10x the size of its input files.
_SORTED_BYTES, _MOST_SLICES = 16 * 1024 * 1024, 12


def month_of(date_col: Column | str) -> Column:
    """Return the month partition value for a date, or ``UNPLACED`` if the date is null."""
    return F.coalesce(month_number(date_col), F.lit(UNPLACED))


def first_day_of(month: str) -> Column:
    """Return the first day of a month partition, or null for sentinel partitions."""
    return F.expr(
        f"IF({month} >= 0, make_date({month} DIV 12, {month} % 12 + 1, 1), NULL)"
    )


def split_scan_by_month(df: DataFrame) -> list[DataFrame]:
    """Split a stored table into scans of disjoint months, each parallelized across all cores."""
    bytes_per_scan = _SORTED_BYTES * df.sparkSession.sparkContext.defaultParallelism
    num_scans = min(estimated_bytes(df) // bytes_per_scan + 1, _MOST_SLICES)
    return [
        df.filter(F.pmod(MONTH_COLUMN, F.lit(num_scans)) == i) for i in range(num_scans)
    ]


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: sort order within files, partition date column and bucket column.

    Price bars are bucketed by company, so the study reads each company's series in one task without
    a shuffle. Old versions that would cause skew are in ``SUPERSEDED``, which the study skips.
    ``dictionaries`` controls Parquet dictionary encoding; high-cardinality price and return tables
    are smaller without it.
    """

    sorted_by: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: str | None = None
    dictionaries: bool = True

    def month(self) -> Column:
        """Return the default month partition value for rows that lack one."""
        return month_of(self.dated_by) if self.dated_by else F.lit(UNPLACED)

    def buckets(self, spark: SparkSession, row_count: int | None = None) -> int:
        """Return the bucket count for a full table write: the configured value, or one per core.

        If ``row_count`` is given, the default scales down for small tables and up for large ones.
        """
        if not self.bucketed_by:
            return 0
        configured_buckets = spark.conf.get(BUCKETS_SETTING, None)
        cores = spark.sparkContext.defaultParallelism
        if configured_buckets or row_count is None:
            return int(configured_buckets or cores)
        min_buckets = math.ceil(row_count / _MOST_BUCKET_ROWS)
        max_buckets = row_count // _LEAST_BUCKET_ROWS
        return min(max(min_buckets, min(cores, max_buckets), 2), _MAX_BUCKETS)

    def write(self, df: DataFrame, path: str, num_buckets: int) -> None:
        """Write to a new directory, rebalancing to size files well and split skewed partitions."""
        in_place_scans = []
        if IN_PLACE in df.columns:
            is_in_place = F.coalesce(IN_PLACE, F.lit(False))
            in_place_scans = split_scan_by_month(df.filter(is_in_place).drop(IN_PLACE))
            df = df.filter(~is_in_place).drop(IN_PLACE)
        bucket = (
            F.pmod(F.hash(self.bucketed_by), F.lit(num_buckets))
            if num_buckets
            else F.lit(0)
        )
        output_df = df.withColumn("_bucket", bucket).hint(
            "rebalance", MONTH_COLUMN, "_bucket"
        )
        output_df = reduce(DataFrame.union, in_place_scans, output_df.drop("_bucket"))
        options = {
            "compression": COMPACT_CODEC,
            "parquet.enable.dictionary": self.dictionaries,
        }
        if not num_buckets:
            sorted_df = output_df.sortWithinPartitions(MONTH_COLUMN, *self.sorted_by)
            sorted_df.write.options(**options).partitionBy(MONTH_COLUMN).parquet(path)
            return
        writer = output_df.write.bucketBy(num_buckets, self.bucketed_by).sortBy(
            *self.sorted_by
        )
        with _temporary_catalog_table(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", partitionBy=MONTH_COLUMN, path=path, **options
            )

    def read(
        self, spark: SparkSession, path: str, schema: StructType, num_buckets: int
    ) -> DataFrame:
        """Read a directory created by :meth:`write`."""
        if not num_buckets:
            return spark.read.schema(schema).parquet(path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as name:
            _partition_discovery_session(spark).sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({MONTH_COLUMN})"
                f" CLUSTERED BY ({self.bucketed_by}) SORTED BY ({', '.join(self.sorted_by)})"
                f" INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)


LAYOUTS = {
    "price_history": Layout(
        ("company_id", "trade_date"),
        "trade_date",
        bucketed_by="company_id",
        dictionaries=False,
    ),
    "current_bars": Layout(
        ("company_id", "trade_date"), "trade_date", dictionaries=False
    ),
    "guidance_events": Layout(("id",), "announcement_date"),
    "guidance_metrics": Layout(("id",)),
    "event_windows": Layout(("id",), dictionaries=False),
    "quarantined_metrics": Layout(("metric_id",)),
}


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its files.

    Spark only supports bucketing for catalog tables.
    """
    name = f"spark_catalog.default.tickwake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@lru_cache(maxsize=1)
def _partition_discovery_session(spark: SparkSession) -> SparkSession:
    """Return a session that discovers partitions by file listing, so plans survive a table drop."""
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", False)
    return session
