"""Regression of abnormal return on percent revision, with company and month fixed effects.

The model is solved directly rather than iteratively (Frisch-Waugh-Lovell). The high-cardinality
company effects are absorbed by demeaning within each company. That leaves one equation per calendar
month, with coefficients summed over companies, and a single task solves that small system.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW
from tickwake.functions.dates import month_number
from tickwake.plans.dataset import at_window
from tickwake.workspace import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this mean squared residual, the revisions are treated as collinear with the fixed effects.
_MIN_VARIATION = 1e-8


def fit_fixed_effects_slopes(
    dataset: DataFrame, window_days: int = DEFAULT_WINDOW, limit_percent: float = 50.0
) -> DataFrame:
    """Regress return on revision per metric type, giving ``n``, ``companies``, ``months``, ``slope``.

    Revisions are clipped to plus or minus ``limit_percent``. The slope is null when the revisions
    have no residual variation after removing the fixed effects.
    """
    y = F.col("abnormal_return").cast("double")
    x = F.least(
        F.greatest(F.col("pct_change"), F.lit(-limit_percent)), F.lit(limit_percent)
    )
    panel_df = (
        at_window(dataset, window_days, "pct_change", "abnormal_return")
        .groupBy(
            "metric_type",
            "ticker",
            month_number(F.col("announcement_date")).alias("month"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.regr_sxx(y, x).alias("xx"),
            F.regr_sxy(y, x).alias("xy"),
        )
    )
    company_window = Window.partitionBy("metric_type", "ticker")
    n = F.col("n")
    demeaned = {
        name: F.col(name)
        - F.sum(n * F.col(name)).over(company_window) / F.sum(n).over(company_window)
        for name in ("x", "y")
    }
    is_first_month = F.col("month") == F.min("month").over(company_window)
    panel_df = materialize(
        panel_df.withColumns({**demeaned, "first_month": is_first_month})
    )

    monthly_sums_df = panel_df.groupBy("metric_type", "month").agg(
        F.sum(n).alias("n"),
        F.count_if("first_month").alias("companies"),
        F.expr("sum(n * x) AS x"),
        F.expr("sum(n * y) AS y"),
        F.expr("sum(xx + n * x * x) AS xx"),
        F.expr("sum(xy + n * x * y) AS xy"),
    )
    overlaps_df = (
        panel_df.groupBy("metric_type", "ticker")
        .agg(F.collect_list(F.struct("month", "n")).alias("cells"))
        .select("metric_type", "cells.month", "cells.n")
        .mapInPandas(
            _compute_month_gram_matrix,
            "metric_type string, month int, other int, weight double",
        )
        .groupBy("metric_type", "month", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        monthly_sums_df.groupBy("metric_type")
        .cogroup(overlaps_df.groupBy("metric_type"))
        .applyInPandas(
            _solve_slope,
            "metric_type string, n bigint, companies bigint, months bigint, slope double",
        )
    )


def _compute_month_gram_matrix(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield month-pair weights from the Gram matrix of each batch's company-by-month counts."""
    for batch in batches:
        for metric_type, companies in batch.groupby("metric_type"):
            observed_months = np.concatenate(companies["month"].to_list())
            months, col_indices = np.unique(observed_months, return_inverse=True)
            row_indices = np.repeat(
                np.arange(len(companies)), companies["month"].map(len)
            )
            counts = np.zeros((len(companies), len(months)))
            counts[row_indices, col_indices] = np.concatenate(companies["n"].to_list())
            gram = counts.T @ (counts / counts.sum(axis=1, keepdims=True))
            i, j = np.nonzero(np.triu(gram, 1))
            yield pd.DataFrame(
                {
                    "metric_type": metric_type,
                    "month": months[i],
                    "other": months[j],
                    "weight": gram[i, j],
                }
            )


def _solve_slope(
    key: tuple, months: pd.DataFrame, overlaps: pd.DataFrame
) -> pd.DataFrame:
    """Partial out the month fixed effects from one metric type's sums and compute the slope."""
    get_month_indices = pd.Index(months["month"]).get_indexer
    weights = np.zeros((len(months), len(months)))
    weights[
        get_month_indices(overlaps["month"]), get_month_indices(overlaps["other"])
    ] = overlaps["weight"]
    weights += weights.T
    # The equations form a graph Laplacian. Normalizing it to a unit diagonal keeps its null space
    # numerically well separated, even when row counts are skewed across months.
    degree = weights.sum(axis=1)
    scale = np.divide(1, np.sqrt(degree), out=np.zeros_like(degree), where=degree > 0)
    laplacian = (np.diag(degree) - weights) * np.outer(scale, scale)
    x = months["x"].to_numpy() * scale
    y = months["y"].to_numpy() * scale
    month_effects = np.linalg.pinv(laplacian, rcond=1e-12, hermitian=True) @ x

    n = months["n"].sum()
    residual_sxx = months["xx"].sum() - month_effects @ x
    residual_sxy = months["xy"].sum() - month_effects @ y
    slope = residual_sxy / residual_sxx if residual_sxx >= _MIN_VARIATION * n else None
    return pd.DataFrame([(*key, n, months["companies"].sum(), len(months), slope)])
