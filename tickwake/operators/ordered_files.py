"""Preserve a global sort order across files and recover row positions on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwake.operators.joins import materialize_lookup

# Spark pads part file numbers to five digits; beyond that, name order differs from partition order.
_MAX_FILES = 100_000


def sort_for_files(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` in parallel so its output files are globally sorted when read in name order."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= _MAX_FILES:
        return df.orderBy(*order_by)
    return df.repartitionByRange(_MAX_FILES, *order_by).sortWithinPartitions(*order_by)


def read_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory and add a one-based row ``position``, ordering files by name.

    Only the per-file row counts go through a single task; the rows are not sorted or shuffled.
    """
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    file_offsets = (
        df.groupBy("file_name").count().select("file_name", offset.alias("earlier"))
    )
    position = F.col("earlier") + F.col("row_index") + 1
    return df.join(materialize_lookup(file_offsets), "file_name").select(
        position.alias("position"), *schema.names
    )
