"""Find rows that satisfy all constraints but can still distort the study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.market.moves import compute_stock_returns
from tickwake.operators.versions import latest_versions
from tickwake.plans.normalize import with_derived_values
from tickwake.plans.returns import COMPANY_DAY, join_to_events, get_window_prices
from tickwake.sources.files import Tables

# Revision types that only the issuer can report; they cannot be derived from prior and new values.
_NON_DERIVABLE_REVISION_TYPES = ("initiated", "withdrawn")


def find_inconsistent_metrics(metrics: DataFrame) -> DataFrame:
    """Find metrics whose supplied direction or change differs from the derived value."""
    columns_by_suffix = {
        "type": "revision_type",
        "pct": "pct_change",
        "abs": "abs_change",
    }
    mismatches = {
        name: F.col(name) != F.col(f"derived_{name}")
        for name in columns_by_suffix.values()
    }
    mismatches["revision_type"] &= ~F.col("revision_type").isin(
        *_NON_DERIVABLE_REVISION_TYPES
    )
    columns = [F.col("id").alias("metric_id")]
    for suffix, name in columns_by_suffix.items():
        columns.append(F.col(name).alias(f"supplied_{suffix}"))
        columns.append(F.col(f"derived_{name}").alias(f"derived_{suffix}"))
    return (
        with_derived_values(metrics)
        .filter(F.greatest(*mismatches.values()))
        .select(columns)
    )


def find_suspect_bars(prices: DataFrame) -> DataFrame:
    """Find bars whose close differs across versions, is non-positive, or is outside the day's range."""
    bars = latest_versions(
        prices,
        ["company_id", "trade_date"],
        ["close", "high", "low"],
        F.count("*").alias("versions"),
        (F.min("close") < F.max("close")).alias("conflicting"),
    )
    close = F.col("close")
    is_out_of_range = F.greatest(
        close > F.col("high"), close < F.col("low"), F.lit(False)
    )
    return (
        bars.withColumns({"bad_close": close <= 0, "out_of_range": is_out_of_range})
        .filter("conflicting OR bad_close OR out_of_range")
        .drop("high", "low")
    )


def find_windows_without_returns(
    tables: Tables, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Find event windows with no abnormal return and report the reason for each price series.

    ``stock_gap`` and ``benchmark_gap`` are ``no_first_bar``, ``no_last_bar`` (for the stock, none
    within the buffer period), ``zero_close``, or null if that series has a return.
    """

    def get_gap_reason(prefix: str) -> Column:
        return (
            F.when(F.isnull(f"{prefix}_start"), "no_first_bar")
            .when(F.isnull(f"{prefix}_end"), "no_last_bar")
            .when(F.col(f"{prefix}_start") == 0, "zero_close")
        )

    gaps = get_window_prices(tables, rules).select(
        *COMPANY_DAY,
        "window_days",
        get_gap_reason("stock").alias("stock_gap"),
        get_gap_reason("index").alias("benchmark_gap"),
    )
    incomplete_windows = gaps.filter(
        "stock_gap IS NOT NULL OR benchmark_gap IS NOT NULL"
    )
    return join_to_events(tables.read("guidance_events"), incomplete_windows)


def find_windows_across_splits(
    events: DataFrame, prices: DataFrame, tolerance_percent: float = 5.0
) -> DataFrame:
    """Find windows whose raw and adjusted returns differ by more than ``tolerance_percent`` points.

    The study uses unadjusted closes, so a split or large dividend within a window looks like a
    market reaction.
    """
    # Round so that floating-point error cannot push a difference equal to the tolerance over it.
    distortion = F.round(F.col("stock_return") - F.col("adjusted_return"), 9)
    returns = compute_stock_returns(events, prices).withColumn("distortion", distortion)
    return returns.filter(F.abs("distortion") > tolerance_percent)
