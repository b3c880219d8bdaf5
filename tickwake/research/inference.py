"""Statistical inference on abnormal returns: t-tests, standard errors, regressions and quantiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW
from tickwake.functions.arithmetic import mean
from tickwake.plans.dataset import at_window

_QUANTILE_LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def run_t_tests(dataset: DataFrame) -> DataFrame:
    """Test each mean return after day 0 against zero, by metric type and revision type."""
    value = F.col("abnormal_return")
    n, std = F.count("*"), F.stddev_samp(value)
    return (
        dataset.filter("window_days > 0")
        .dropna(subset=["revision_type", "abnormal_return"])
        .groupBy("metric_type", "revision_type", "window_days")
        .agg(
            n.alias("n"),
            mean(value).alias("avg_abnormal"),
            std.alias("std"),
            F.when(
                _has_variation(value), F.try_divide(mean(value) * F.sqrt(n), std)
            ).alias("t_stat"),
            (F.count_if(value > 0) / n).alias("share_positive"),
        )
    )


def compute_clustered_standard_errors(dataset: DataFrame) -> DataFrame:
    """Compute the means from :func:`run_t_tests` with standard errors clustered by company.

    Follows Liang and Zeger (1986). Duplicate records and overlapping windows make a company's
    returns correlated, so the ordinary t-test overstates significance. ``std_error`` is null for
    groups with a single company.
    """
    keys = ["metric_type", "revision_type", "window_days"]
    value = F.col("abnormal_return")
    company_totals_df = (
        dataset.filter("window_days > 0")
        .dropna(subset=["revision_type", "abnormal_return"])
        .groupBy(*keys, "ticker")
        .agg(F.count("*").alias("size"), F.sum(value).cast("double").alias("total"))
    )
    stats_df = company_totals_df.groupBy(*keys).agg(
        F.sum("size").alias("n"),
        F.count("*").alias("companies"),
        (F.sum("total") / F.sum("size")).alias("avg_abnormal"),
        F.var_samp("total").alias("totals"),
        F.var_samp("size").alias("sizes"),
        F.covar_samp("total", "size").alias("both"),
    )
    # Variance of the per-company residuals (total - size * mean), expanded to compute in one pass.
    residual_variance = F.expr(
        "totals - 2 * avg_abnormal * both + avg_abnormal * avg_abnormal * sizes"
    )
    std_error = F.sqrt(F.col("companies") * F.abs(residual_variance)) / F.col("n")
    return stats_df.select(
        *keys, "n", "companies", "avg_abnormal", std_error.alias("std_error")
    )


def fit_regression_lines(
    dataset: DataFrame, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Fit an OLS regression of return on percent change for each sector and metric type."""
    y = F.col("abnormal_return")
    x = F.col("pct_change")
    correlation = F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x))
    return (
        at_window(dataset, window_days, "sector", "pct_change", "abnormal_return")
        .groupBy("sector", "metric_type")
        .agg(
            F.count("*").alias("n"),
            F.when(_has_variation(x), F.regr_slope(y, x)).alias("slope"),
            F.when(_has_variation(x), F.regr_intercept(y, x)).alias("intercept"),
            F.when(_has_variation(x) & _has_variation(y), correlation).alias(
                "correlation"
            ),
        )
    )


def compute_approx_quantiles(
    dataset: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate return quantiles per sector and window in a single pass using mergeable sketches."""
    estimates = F.percentile_approx(
        F.col("abnormal_return").cast("double"),
        list(_QUANTILE_LEVELS.values()),
        round(1 / rank_error),
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(_QUANTILE_LEVELS)
    ]
    return (
        dataset.dropna(subset=["sector", "abnormal_return"])
        .groupBy("sector", "window_days")
        .agg(F.count("*").alias("n"), *quantile_columns)
    )


def _has_variation(value: Column) -> Column:
    """Return an aggregate expression that is true if a group's values are not all equal.

    Compares min and max because floating-point variance can be slightly positive for equal values.
    """
    return F.min(value) < F.max(value)
