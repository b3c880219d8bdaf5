"""Abnormal returns by sector, market cap and revision magnitude.

These functions take rows of the wide dataset, so metrics are weighted equally: an announcement
with three metrics counts three times. ``by`` lists additional grouping columns. The window or
metric type can be passed as a column when it varies between those groups.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import CAP_TIERS, DEFAULT_METRIC, DEFAULT_WINDOW, REVISION_TYPES
from tickwake.functions.arithmetic import exact_mean, mean, mean_from_sums, mean_sums
from tickwake.functions.labels import cap_tier, category_order, percent_label
from tickwake.operators.buckets import equal_width_buckets
from tickwake.operators.joins import join_groups, materialize_lookup
from tickwake.operators.quantiles import exact_quantiles
from tickwake.operators.ranking import top_rows, with_position
from tickwake.plans.dataset import at_window, event_returns
from tickwake.workspace import materialize

POINT_COLUMNS = (
    "metric_id",
    "ticker",
    "revision_type",
    "pct_change",
    "abnormal_return",
)

# Box-plot whiskers extend at most this many interquartile ranges beyond Q1 and Q3.
_WHISKER_IQR_MULTIPLIER = Decimal("1.5")


def compute_sector_statistics(
    dataset: DataFrame, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute mean, exact median, sample stddev and count of sector returns, highest mean first."""
    returns = at_window(dataset, window_days, "sector").select(
        "sector", "abnormal_return"
    )
    returns = materialize(returns)
    medians = exact_quantiles(returns, ["sector"], "abnormal_return", {"median": 0.5})
    statistics = returns.groupBy("sector").agg(
        mean("abnormal_return").alias("avg_abnormal"),
        F.stddev_samp("abnormal_return").alias("std"),
        F.count("abnormal_return").alias("n"),
    )
    sector_stats = statistics.join(medians, "sector", "left").select(
        "sector", "avg_abnormal", F.col("median").cast("double"), "std", "n"
    )
    return with_position(sector_stats, [], [F.desc("avg_abnormal"), "sector"])


def sum_returns(dataset: DataFrame) -> DataFrame:
    """Sum returns by sector, revision type and window.

    The result can replace the dataset in :func:`rank_sectors` and :func:`pivot_sector_returns`.
    """
    grouped = dataset.groupBy("sector", "revision_type", "window_days")
    return grouped.agg(*mean_sums("abnormal_return"))


def rank_sectors(
    dataset: DataFrame,
    window_days: Column | int = DEFAULT_WINDOW,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank sectors by mean return, adding a label and a flag for the bar colour."""
    means = (
        at_window(dataset, window_days, "sector")
        .groupBy(*by, "sector")
        .agg(_exact_mean(dataset).alias("mean"))
    )
    return with_position(means, by, [F.desc("mean"), "sector"]).select(
        *by,
        "sector",
        F.col("mean").cast("double").alias("avg_abnormal"),
        F.coalesce(F.col("mean") >= 0, F.lit(False)).alias("non_negative"),
        "position",
        percent_label(F.col("mean"), 2).alias("label"),
    )


def pivot_sector_returns(
    dataset: DataFrame,
    window_days: Column | int = DEFAULT_WINDOW,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot mean returns, with sectors as rows and revision types as columns.

    A cell is 0 if it has no metrics, and null if none of its metrics has a return.
    """

    def get_pivot_value(revision_type: str) -> Column:
        matches_type = F.col("revision_type") == revision_type
        return F.when(
            F.bool_or(matches_type), F.max(F.when(matches_type, F.col("mean")))
        ).otherwise(0.0)

    return (
        at_window(dataset, window_days, "sector", "revision_type")
        .groupBy(*by, "sector", "revision_type")
        .agg(_exact_mean(dataset).cast("double").alias("mean"))
        .groupBy(*by, "sector")
        .agg(*(get_pivot_value(name).alias(name) for name in REVISION_TYPES))
    )


def compute_size_tier_returns(
    dataset: DataFrame, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the mean return by market cap tier; ``tier_order`` runs from smallest to largest."""
    return (
        at_window(dataset, window_days)
        .groupBy(cap_tier(F.col("market_cap_usd")).alias("cap_tier"))
        .agg(*_mean_and_count())
        .withColumn("tier_order", category_order(F.col("cap_tier"), CAP_TIERS))
        .select("cap_tier", "tier_order", "avg_abnormal", "n")
    )


def bucket_revisions(
    dataset: DataFrame,
    metric_type: str = DEFAULT_METRIC,
    window_days: int = DEFAULT_WINDOW,
    bins: int = 5,
) -> DataFrame:
    """Assign one metric type's revisions to ``bins`` equal-width buckets of percent change."""
    filtered = at_window(dataset, window_days).filter(
        F.col("metric_type") == metric_type
    )
    revisions = filtered.select("metric_id", "pct_change", "abnormal_return")
    return equal_width_buckets(revisions, "pct_change", bins)


def compute_bucket_returns(
    dataset: DataFrame,
    metric_type: str = DEFAULT_METRIC,
    window_days: int = DEFAULT_WINDOW,
    bins: int = 5,
) -> DataFrame:
    """Compute the mean return for each non-empty bucket from :func:`bucket_revisions`."""
    return (
        bucket_revisions(dataset, metric_type, window_days, bins)
        .groupBy("bucket", "bucket_low", "bucket_high")
        .agg(*_mean_and_count())
    )


def get_scatter_points(
    dataset: DataFrame,
    metric_type: Column | str = DEFAULT_METRIC,
    window_days: Column | int = DEFAULT_WINDOW,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select percent change and abnormal return for each ``metric_type`` metric that has both."""
    return (
        at_window(dataset, window_days, "pct_change", "abnormal_return")
        .filter(F.col("metric_type") == metric_type)
        .select(*by, *POINT_COLUMNS)
    )


def sample_points(
    points: DataFrame, max_per_type: int = 500, seed: int = 0
) -> DataFrame:
    """Sample :func:`get_scatter_points` rows uniformly within each revision type for plotting.

    The points with the lowest ID hashes are selected, so the sample is deterministic.
    """
    points = materialize(points)
    stratum_sizes = points.groupBy("revision_type").agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = [F.xxhash64("metric_id", F.lit(seed)), "metric_id"]
    sampled = top_rows(points, ["revision_type"], hash_order, max_per_type).drop(
        "position"
    )
    return join_groups(sampled, stratum_sizes, ["revision_type"])


def compute_return_frequencies(dataset: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per distinct window and return as ``copies``, and materialise the result."""
    grouped = dataset.groupBy(*by, "window_days", "abnormal_return")
    return materialize(grouped.agg(F.count("*").alias("copies")))


def compute_box_statistics(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact box-plot statistics per window from :func:`compute_return_frequencies`."""
    keys = [*by, "window_days"]
    value = F.col("abnormal_return")
    returns = frequencies.filter(value.isNotNull()).select(*keys, value, "copies")
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = materialize_lookup(
        exact_quantiles(returns, keys, "abnormal_return", probabilities, "copies")
    )
    max_whisker_length = (F.col("q3") - F.col("q1")) * F.lit(_WHISKER_IQR_MULTIPLIER)
    is_inlier = value.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    aggregations = {
        "minimum": F.min(value),
        **{name: F.max(name) for name in probabilities},
        "maximum": F.max(value),
        "whisker_low": F.min(F.when(F.col("inside"), value)),
        "whisker_high": F.max(F.when(F.col("inside"), value)),
    }
    return (
        join_groups(returns, quartiles, keys)
        .withColumn("inside", is_inlier)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("n"),
            *(expr.cast("double").alias(name) for name, expr in aggregations.items()),
            F.sum(F.when(F.col("inside"), 0).otherwise(F.col("copies"))).alias(
                "outliers"
            ),
        )
    )


def find_sector_extremes(
    dataset: DataFrame, top_n: int = 10, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Find each sector's ``top_n`` highest and lowest returns, counting each announcement once."""
    detail_columns = ["ticker", "announcement_date"]
    candidates = event_returns(
        dataset, window_days, "sector", *detail_columns
    ).withColumn("side", F.explode(F.lit(["best", "worst"])))
    value = F.col("abnormal_return")
    sort_key = F.when(F.col("side") == "best", -value).otherwise(value)
    return top_rows(
        candidates, ["sector", "side"], [sort_key, "event_id"], top_n
    ).select("sector", "side", "position", "event_id", *detail_columns, value)


def _exact_mean(df: DataFrame) -> Column:
    return (
        exact_mean("abnormal_return")
        if "abnormal_return" in df.columns
        else mean_from_sums()
    )


def _mean_and_count() -> list[Column]:
    return [
        mean("abnormal_return").alias("avg_abnormal"),
        F.count("abnormal_return").alias("n"),
    ]
