"""Exact ranks and quantiles for groups that are too large for one task.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This module
buckets the range of the decimal type instead: precision 10 gives at most 200,000 buckets of at
most 100,000 distinct values. The windows for cumulative counts, over a group's buckets and over a
bucket's values, are then bounded by the data type regardless of the row count.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.operators.joins import join_groups, materialize_lookup


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute rank statistics for each distinct non-null value of ``value_col`` per group.

    ``copies`` counts the rows with that value, ``below`` those with a smaller value and ``total``
    all non-null values in the group. ``extra_aggs`` are evaluated over the rows sharing a value.
    ``df`` is read twice, so it should be stored or materialised.
    """
    bucketed_df = _assign_buckets(df, value_col)
    return _rank_within_buckets(
        bucketed_df, _bucket_stats(bucketed_df, keys), keys, value_col, extra_aggs
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute a decimal column per named quantile for each group that has non-null values.

    Quantile ``p`` is interpolated linearly at the zero-based sorted position ``p * (n - 1)``.
    ``weight_col`` is an optional frequency weight: the number of observations a row represents.
    ``df`` is read twice, so it should be stored or materialised. Only bucket counts and the
    values of the few buckets that contain a quantile are shuffled.
    """
    positions = {
        name: F.lit(Decimal(str(p))) * (F.col("total") - 1)
        for name, p in probabilities.items()
    }
    bucket_start = F.col("offset")
    bucket_end = F.col("offset") + F.col("size") - 1
    contains_quantile = reduce(
        or_,
        [
            (bucket_start <= F.ceil(pos)) & (F.floor(pos) <= bucket_end)
            for pos in positions.values()
        ],
    )
    bucketed_df = _assign_buckets(df, value_col, weight_col)
    ranks = _rank_within_buckets(
        bucketed_df,
        _bucket_stats(bucketed_df, keys).filter(contains_quantile),
        keys,
        value_col,
        (),
    )

    def interpolate(pos: Column) -> Column:
        lower = F.max(F.when(F.col("below") <= F.floor(pos), F.col(value_col)))
        upper = F.max(F.when(F.col("below") <= F.ceil(pos), F.col(value_col)))
        return lower + (pos % 1) * (upper - lower)

    quantiles = [interpolate(pos).alias(name) for name, pos in positions.items()]
    return ranks.groupBy(*keys, "total").agg(*quantiles).drop("total")


def _assign_buckets(
    df: DataFrame, value_col: str, weight_col: str | None = None
) -> DataFrame:
    decimal_type = df.schema[value_col].dataType
    width = 10.0 ** (decimal_type.precision // 2 - decimal_type.scale)
    bucket = F.floor(F.col(value_col).cast("double") / width)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return df.filter(F.col(value_col).isNotNull()).withColumns(
        {"bucket": bucket, "weight": weight}
    )


def _bucket_stats(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's ``size``, preceding row count (``offset``) and group ``total``."""
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sizes = bucketed_df.groupBy(*keys, "bucket").agg(
        F.sum("weight").alias("size")
    )
    return bucket_sizes.withColumns(
        {
            "offset": F.sum("size").over(running_window) - F.col("size"),
            "total": F.sum("size").over(full_window),
        }
    )


def _rank_within_buckets(
    bucketed_df: DataFrame,
    bucket_stats: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_counts = (
        join_groups(bucketed_df, materialize_lookup(bucket_stats), [*keys, "bucket"])
        .groupBy(*keys, "bucket", "offset", "total", value_col)
        .agg(F.sum("weight").alias("copies"), *extra_aggs)
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    count_below = F.col("offset") + running_count - F.col("copies")
    return value_counts.withColumn("below", count_below).drop("bucket", "offset")
