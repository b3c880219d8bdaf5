"""Poisson bootstrap standard errors and confidence intervals for group means.

Sampling ``n`` of ``n`` rows with replacement selects each row approximately Poisson(1) times. Each
row therefore derives its weight for each resample from a hash of its id, and only sums per group
and resample are shuffled (Chamandy et al., "Estimating uncertainty for massive data streams",
2012). Groups are never collected, and weights are deterministic across reruns and task retries. An
empty resample falls back to the row with the highest hash, so every group gets all its resamples.
"""

import math
from decimal import Decimal
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL_SCALE_FACTOR = 1_000_000


def bootstrap_means(
    df: DataFrame,
    group_col: str,
    id_col: str,
    value_col: str,
    num_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n``, ``mean`` and its bootstrap ``std_error``, ``ci_low`` and ``ci_high`` per group.

    The ``resamples`` column is the number of resampled means used for these estimates.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Scale to integers so that floating-point sums do not depend on summation order.
    scaled_value = F.rint(F.col(value_col).cast("double") * _DECIMAL_SCALE_FACTOR)
    # Repartition: the input is small but expensive per row, so Spark would use too few tasks.
    hashed_df = df.select(
        group_col,
        scaled_value.alias("units"),
        F.xxhash64(id_col, F.lit(seed)).alias("ticket"),
    ).repartition(num_partitions, "ticket")

    # Resample 0 is the original sample.
    is_original = F.col("resample") == 0
    sums_df = (
        hashed_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("draw", F.xxhash64("ticket", "resample"))
        .withColumn(
            "picks", F.when(is_original, 1).otherwise(_to_poisson_count(F.col("draw")))
        )
        .groupBy(group_col, "resample")
        .agg(
            F.sum("picks").alias("n"),
            F.sum(F.col("picks") * F.col("units")).alias("total"),
            F.max_by("units", "draw").alias("first_pick"),
        )
    )
    mean = F.coalesce(F.try_divide("total", "n"), "first_pick") / _DECIMAL_SCALE_FACTOR
    resampled_mean = F.when(~is_original, mean)
    tail_probability = (1 - confidence) / 2
    return sums_df.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("n"))).alias("n"),
        F.max(F.when(is_original, mean)).alias("mean"),
        F.round(F.stddev_samp(resampled_mean), 9).alias("std_error"),
        F.percentile(resampled_mean, tail_probability).alias("ci_low"),
        F.percentile(resampled_mean, 1 - tail_probability).alias("ci_high"),
        F.count(resampled_mean).alias("resamples"),
    )


def _to_poisson_count(hash_value: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(Decimal(-1).exp() / math.factorial(k) for k in count())
    scaled_cdf = (math.floor(probability * 2**64) - 2**63 for probability in cdf)
    thresholds = list(takewhile(lambda threshold: threshold < 2**63 - 1, scaled_cdf))
    poisson_count = F.when(hash_value < thresholds[0], 0)
    for k, threshold in enumerate(thresholds[1:], start=1):
        poisson_count = poisson_count.when(hash_value < threshold, k)
    return poisson_count.otherwise(len(thresholds))
