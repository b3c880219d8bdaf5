"""Daily price series.

Versions are always deduplicated to one bar per day before partitioning by series, so the size of
a window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES
from tickwake.functions.dates import days_between, is_weekday
from tickwake.operators.ranking import top_rows
from tickwake.operators.versions import latest_versions
from tickwake.plans.dataset import company_profiles
from tickwake.plans.returns import index_bars, get_latest_price_bars
from tickwake.sources.schemas import BAR_FIELDS, get_field_names


def company_slice(
    prices: DataFrame, company_id: int, start_date: date, end_date: date
) -> DataFrame:
    """Return one company's bars in an inclusive date range. Both filters are pushed down."""
    predicate = (F.col("company_id") == company_id) & F.col("trade_date").between(
        start_date, end_date
    )
    return get_latest_price_bars(prices.filter(predicate))


def index_slice(
    benchmarks: DataFrame, index_name: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one index's bars in an inclusive date range. Both filters are pushed down."""
    predicate = (F.col("index_name") == index_name) & F.col("trade_date").between(
        start_date, end_date
    )
    return index_bars(benchmarks.filter(predicate))


def earliest_bars(prices: DataFrame, start_date: date, num_bars: int) -> DataFrame:
    """Return each company's first ``num_bars`` bars from ``start_date``, with ``position``."""
    bars = get_latest_price_bars(prices.filter(F.col("trade_date") >= start_date))
    return top_rows(bars, ["company_id"], ["trade_date"], num_bars).select(
        "company_id", "position", "trade_date", "close"
    )


def with_lead_closes(prices: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Add a ``close_<n>`` lead column for each offset and ``date_<n>`` for the largest offset."""
    company_window = Window.partitionBy("company_id").orderBy("trade_date")
    lead_cols = {f"close_{n}": F.lead("close", n).over(company_window) for n in offsets}
    lead_cols[f"date_{max(offsets)}"] = F.lead("trade_date", max(offsets)).over(
        company_window
    )
    return get_latest_price_bars(prices).withColumns(lead_cols)


def compound_levels(benchmarks: DataFrame, base: float = 450.0) -> DataFrame:
    """Compound daily returns from ``base`` into each index's ``level``, treating null as 0."""
    index_window = Window.partitionBy("index_name").orderBy("trade_date")
    growth = (1 + F.coalesce("daily_return", F.lit(0))).cast("double")
    # The level stays at zero after a total loss, even if the product already overflowed to infinity.
    has_total_loss = F.bool_or(growth == 0).over(index_window)
    level = F.when(has_total_loss, 0.0).otherwise(
        base * F.product(growth).over(index_window)
    )
    # Remove floating-point error first so a level exactly halfway between two ticks rounds up.
    rounded_level = F.round(F.round(level, 9), 4).alias("level")
    return index_bars(benchmarks, ["daily_return"]).select(
        "index_name", "trade_date", rounded_level
    )


def weekday_gaps(
    prices: DataFrame, benchmarks: DataFrame, index_name: str = DEFAULT_RULES.index_name
) -> DataFrame:
    """Find weekdays with no bar within each company's price history.

    ``market_open`` flags whether the index traded that day, which distinguishes holidays from
    trading halts and missing data. Dates are generated only for gaps, not for the full calendar.
    """
    company_window = Window.partitionBy("company_id").orderBy("previous_date")
    gaps = (
        prices.select("company_id", F.col("trade_date").alias("previous_date"))
        .distinct()
        .withColumn("next_date", F.lead("previous_date").over(company_window))
        .withColumn(
            "missing_date",
            F.explode(days_between(F.col("previous_date"), F.col("next_date"))),
        )
        .filter(is_weekday(F.col("missing_date")))
    )
    trading_days = (
        benchmarks.filter(F.col("index_name") == index_name)
        .select(F.col("trade_date").alias("missing_date"), F.lit(True).alias("traded"))
        .distinct()
    )
    # Safe to broadcast: at most one row per calendar day.
    return gaps.join(F.broadcast(trading_days), "missing_date", "left").select(
        "company_id",
        "missing_date",
        "previous_date",
        "next_date",
        F.isnotnull("traded").alias("market_open"),
    )


def company_bars(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join companies to their latest bar versions; a company with none gets one null bar."""
    tickers = company_profiles(companies).select("company_id", "ticker")
    return tickers.join(
        get_latest_price_bars(prices, get_field_names(BAR_FIELDS)), "company_id", "left"
    )


def price_coverage(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarise price history coverage per company; companies with no prices get counts of 0."""
    bars = latest_versions(
        prices, ["company_id", "trade_date"], ["close"], F.count("*").alias("versions")
    )
    coverage = bars.groupBy("company_id").agg(
        F.sum("versions").alias("stored_rows"),
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )
    return (
        company_profiles(companies)
        .select("company_id", "ticker")
        .join(coverage, "company_id", "left")
        .fillna(0, ["stored_rows", "bar_count"])
    )
