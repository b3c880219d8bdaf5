"""Cube of abnormal returns over the report's dimensions, with all subtotals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES
from tickwake.functions.labels import cap_tier
from tickwake.plans.study import abnormal_return_at

_COMPANY_DIMENSIONS = ["sector", "cap_tier"]
_METRIC_DIMENSIONS = ["metric_type", "revision_type"]


def compute_subtotals(
    metrics: DataFrame, windows: Sequence[int] = DEFAULT_RULES.windows
) -> DataFrame:
    """Compute metric count, event count and mean return per window and grouping set.

    ``metrics`` holds its windows in an array. ``rolled_up`` is a bitmask of the rolled-up
    dimensions: 8 for ``sector``, 4 for ``cap_tier``, 2 for ``metric_type``, 1 for ``revision_type``.

    A plain cube with a distinct count would shuffle 80 rows per metric. Since an event has one
    sector, one tier and one return per window, only the two metric dimensions need to be cubed
    per event. The company dimensions are then summed from the small pre-aggregated result.
    """
    return_columns = [str(window) for window in windows]
    metric_returns = metrics.filter(F.isnotnull("windows")).select(
        "event_id",
        "sector",
        cap_tier(F.col("market_cap_usd")).alias("cap_tier"),
        *_METRIC_DIMENSIONS,
        *(abnormal_return_at(window).alias(str(window)) for window in windows),
    )
    by_event = _cube(
        metric_returns, ["event_id", *_COMPANY_DIMENSIONS], _METRIC_DIMENSIONS
    ).agg(
        F.grouping_id().alias("figure_bits"),
        F.count("*").alias("metrics"),
        *(F.max(name).alias(name) for name in return_columns),
    )

    group_keys = [*_COMPANY_DIMENSIONS, *_METRIC_DIMENSIONS, "figure_bits"]
    weight = F.col("metrics")
    value = F.col("abnormal_return")
    partial_sums = (
        by_event.unpivot(
            [*group_keys, "metrics"], return_columns, "window", "abnormal_return"
        )
        .groupBy(*group_keys, "window")
        .agg(
            F.sum(weight).alias("metrics"),
            F.count("*").alias("events"),
            F.sum(F.when(value.isNotNull(), weight).otherwise(0)).alias("n"),
            F.sum(value.cast("double") * weight).alias("total"),
        )
    )

    fixed_keys = ["window", "figure_bits", *_METRIC_DIMENSIONS]
    totals = _cube(partial_sums, fixed_keys, _COMPANY_DIMENSIONS).agg(
        F.grouping_id().alias("company_bits"),
        *(F.sum(name).alias(name) for name in ("metrics", "events", "n", "total")),
    )
    return totals.select(
        F.col("window").cast("int").alias("window_days"),
        (F.col("company_bits") * 4 + F.col("figure_bits"))
        .cast("int")
        .alias("rolled_up"),
        *_COMPANY_DIMENSIONS,
        *_METRIC_DIMENSIONS,
        "metrics",
        "events",
        "n",
        F.try_divide("total", "n").alias("avg_abnormal"),
    )


def _cube(df: DataFrame, fixed_keys: list[str], dimensions: list[str]) -> GroupedData:
    """Group by ``fixed_keys`` combined with each subset of the two ``dimensions``."""
    subsets = [dimensions, dimensions[:1], dimensions[1:], []]
    return df.groupingSets(
        [fixed_keys + subset for subset in subsets], *fixed_keys, *dimensions
    )
