"""As-of join between dates and daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surrounding_bars(
    lookup_dates: DataFrame,
    bars: DataFrame,
    series_col: str,
    *,
    ahead: int,
    behind: int = 0,
    day: str = "announcement_date",
) -> DataFrame:
    """Find the nearest bars on either side of each date, with no limit on distance.

    Args:
        lookup_dates: The ``series_col`` and ``day`` pairs to look up; duplicates are ignored.
        bars: At most one row per ``series_col`` and ``trade_date``, with any value columns.
        series_col: The column that identifies the price series in both inputs.
        ahead: Number of bars to fetch on or after the date.
        behind: Number of bars to fetch before the date.
        day: The date column of ``lookup_dates``.

    Returns:
        One row per distinct ``series_col`` and ``day``, with ``ahead`` and ``behind`` arrays of
        bars in date order. The arrays are shorter, or empty, if the series has too few bars.

    The inputs are combined in a single shuffle, without a per-series cross join. Each series has
    at most one bar and one lookup date per calendar day, so its size is bounded regardless of the
    number of announcements or price versions.
    """
    value_cols = [
        name for name in bars.columns if name not in (series_col, "trade_date")
    ]
    bar_structs = bars.select(
        series_col, F.struct("trade_date", *value_cols).alias("bar")
    )
    return (
        bar_structs.unionByName(
            lookup_dates.selectExpr(series_col, day), allowMissingColumns=True
        )
        .groupBy(series_col)
        .agg(
            F.expr("sort_array(collect_list(bar)) AS bars"),
            F.expr(f"sort_array(collect_set({day})) AS days"),
        )
        .selectExpr("*", "sort_array(concat(days, bars.trade_date)) AS calendar")
        .selectExpr("*", f"posexplode(days) AS (earlier_days, {day})")
        # A date's position in the merged calendar, minus earlier lookup dates, is its bar index.
        .selectExpr(
            "*", f"int(array_position(calendar, {day})) - earlier_days AS anchor"
        )
        .selectExpr(
            series_col,
            day,
            f"slice(bars, anchor, {ahead}) AS ahead",
            f"slice(bars, greatest(anchor - {behind}, 1), least(anchor - 1, {behind})) AS behind",
        )
    )
