"""Sigma clipping: group means after iterative outlier removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.functions.arithmetic import (
    mean_from_moments,
    merge_moments,
    moment_sums,
    stddev_from_moments,
)
from tickwake.operators.joins import join_groups, materialize_and_check_broadcast
from tickwake.workspace import materialize

# Number of passes chained into one Spark query between convergence checks.
_PASSES_PER_CHECK = 4
# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_CLIP_TOLERANCE_FACTOR = 1 + 1e-14


def compute_sigma_clipped_means(
    df: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Drop values more than ``sigmas`` standard deviations from their group mean until convergence.

    ``value_col`` must be a decimal with scale 6, and neither it nor ``group_col`` may be null.
    Returns each group's ``kept`` and ``removed`` counts, the number of ``passes`` that removed
    values, and the ``mean`` and sample ``std`` of the remaining values.

    A group's remaining values always form an interval, so the values are materialized only once.
    Each pass filters them using one summary row per unconverged group and shuffles only sums.
    """
    if sigmas < 1:
        raise ValueError(f"fewer than 1 sigma could remove every value, got {sigmas}")
    moments_df = materialize(
        df.groupBy(group_col, F.col(value_col).cast("double").alias("value")).agg(
            *moment_sums(F.col(value_col))
        )
    )
    initial_df = moments_df.withColumns(
        {"passes": F.lit(0), "supplied": F.lit(None).cast("bigint")}
    )
    stats_df, can_broadcast = materialize_and_check_broadcast(
        _summarize(initial_df, group_col, sigmas)
    )
    while not (active_df := stats_df.filter("unfinished")).isEmpty():
        for _ in range(_PASSES_PER_CHECK):
            active_df = _summarize(
                _clip(moments_df, active_df, group_col, can_broadcast),
                group_col,
                sigmas,
            )
        stats_df = materialize(stats_df.filter("NOT unfinished").unionByName(active_df))
    removed_count = F.col("supplied") - F.col("kept")
    return stats_df.select(
        group_col, "kept", removed_count.alias("removed"), "passes", "mean", "std"
    )


def _summarize(moments_df: DataFrame, group_col: str, sigmas: float) -> DataFrame:
    sums_df = moments_df.groupBy(group_col, "passes", "supplied").agg(
        *merge_moments(),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    max_deviation = F.greatest(
        F.col("highest") - F.col("mean"), F.col("mean") - F.col("lowest")
    )
    return (
        sums_df.select(
            group_col,
            "passes",
            F.coalesce("supplied", "n").alias("supplied"),
            F.col("n").alias("kept"),
            "lowest",
            "highest",
            mean_from_moments().alias("mean"),
            stddev_from_moments().alias("std"),
        )
        .withColumn(
            "reach", F.coalesce("std", F.lit(0.0)) * (sigmas * _CLIP_TOLERANCE_FACTOR)
        )
        .withColumn("unfinished", max_deviation > F.col("reach"))
    )


def _clip(
    moments_df: DataFrame, stats_df: DataFrame, group_col: str, can_broadcast: bool
) -> DataFrame:
    return (
        join_groups(
            moments_df,
            F.broadcast(stats_df) if can_broadcast else stats_df,
            [group_col],
        )
        .filter("value BETWEEN lowest AND highest AND abs(value - mean) <= reach")
        .withColumn("passes", F.col("passes") + F.col("unfinished").cast("int"))
    )
