"""Categories and display labels for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwake.domain import CAP_LIMITS, CAP_TIERS


def cap_tier(market_cap: Column) -> Column:
    """Return the market cap tier. Both mid-cap bounds are inclusive; null maps to small-cap."""
    small, mid, large, mega = CAP_TIERS
    mid_threshold, large_threshold, mega_threshold = CAP_LIMITS
    return (
        F.when(market_cap > mega_threshold, mega)
        .when(market_cap > large_threshold, large)
        .when(market_cap >= mid_threshold, mid)
        .otherwise(small)
    )


def category_order(value: Column, categories: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``categories``, or null if it is not found."""
    return F.nullif(F.array_position(F.lit(list(categories)), value), F.lit(0)).cast(
        "int"
    )


def title_label(name: Column) -> Column:
    """Format a snake_case name in title case, e.g. ``operating_margin`` as ``Operating Margin``."""
    return F.initcap(F.translate(name, "_", " "))


def window_label(window_days: Column) -> Column:
    """Format an event window length, e.g. ``5`` as ``Day 5``."""
    return F.concat(F.lit("Day "), window_days.cast("string"))


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12345`` as ``12,345``."""
    return F.format_number(count, 0)


def percent_label(percent: Column, scale: int) -> Column:
    """Format a percentage to ``scale`` decimal places, e.g. ``-0.125`` as ``-0.12%``.

    Rounds half to even. Negative values always keep their sign, and null becomes ``N/A``.
    """
    digits = F.bround(F.abs(percent), scale).cast(f"decimal(30,{scale})").cast("string")
    sign = F.when(percent < 0, "-").otherwise("")
    return F.coalesce(F.concat(sign, digits, F.lit("%")), F.lit("N/A"))
