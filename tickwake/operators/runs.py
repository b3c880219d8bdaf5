"""Run-length encoding (gaps and islands) for ordered series that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.operators.joins import join_groups, materialize_lookup
from tickwake.workspace import materialize


def find_runs(
    df: DataFrame, series_cols: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal, non-null ``value_col`` values in each series.

    ``order_by`` must have no ties. The result contains ``series_cols``, a one-based ``run_no``,
    ``value_col``, ``length``, and the run's ``first`` and ``last`` value of ``order_by[0]``.

    Rows are range-partitioned into evenly sized blocks, so a long series can span partitions.
    Runs are detected within each block and then merged across block boundaries.
    """
    # Range boundaries are sampled, so materialise to keep block assignments stable downstream.
    partitioned_df = materialize(
        df.select(*series_cols, *order_by, value_col)
        .repartitionByRange(*series_cols, *order_by)
        .withColumn("block", F.spark_partition_id())
    )
    block_window = Window.partitionBy(*series_cols, "block").orderBy(*order_by)
    starts_run = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    local_runs = materialize(
        partitioned_df.withColumn("starts_run", starts_run)
        .withColumn("piece_no", F.count_if("starts_run").over(block_window))
        .groupBy(*series_cols, "block", "piece_no", value_col)
        .agg(
            F.count("*").alias("length"),
            F.min(order_by[0]).alias("first"),
            F.max(order_by[0]).alias("last"),
        )
    )
    offsets = materialize_lookup(_block_offsets(local_runs, series_cols, value_col))
    run_no = F.col("piece_no") + F.coalesce("offset", F.lit(0))
    return (
        join_groups(local_runs, offsets, [*series_cols, "block"], "left")
        .groupBy(*series_cols, run_no.alias("run_no"), value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _block_offsets(
    local_runs: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the offsets that convert block-local run numbers to series-wide run numbers.

    Zero offsets are omitted, so only series that span multiple blocks appear in the result.
    """
    block_stats = local_runs.groupBy(*series_cols, "block").agg(
        F.max("piece_no").alias("pieces"),
        F.min_by(value_col, "piece_no").alias("opens_with"),
        F.max_by(value_col, "piece_no").alias("closes_with"),
    )
    series_window = Window.partitionBy(*series_cols).orderBy("block")
    continues_run = F.col("opens_with").eqNullSafe(
        F.lag("closes_with").over(series_window)
    )
    return (
        block_stats.withColumn("new_runs", F.col("pieces") - continues_run.cast("int"))
        .withColumn("offset", F.sum("new_runs").over(series_window) - F.col("pieces"))
        .filter(F.col("offset") > 0)
        .select(*series_cols, "block", "offset")
    )
