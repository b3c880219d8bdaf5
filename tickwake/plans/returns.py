"""Compute stock, benchmark and abnormal returns after announcements.

A return depends only on the company and the date, so it is computed once per distinct pair,
regardless of how many events and metrics share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import rounded_ratio
from tickwake.operators.asof import surrounding_bars
from tickwake.operators.joins import prefilter_by_keys
from tickwake.operators.versions import latest_versions
from tickwake.sources.files import Overlay, Tables
from tickwake.sources.schemas import RETURN

COMPANY_DAY = ["company_id", "announcement_date"]
RETURN_COLUMNS = ("stock_return", "benchmark_return", "abnormal_return")

# The smallest absolute return, in percent, that overflows the storage type.
RETURN_LIMIT = 10 ** (RETURN.precision - RETURN.scale)
# No return can reach that limit unless the stock or index price grows by more than this factor.
_SAFE_PRICE_RATIO = RETURN_LIMIT // 250


def get_latest_price_bars(
    prices: DataFrame, columns: Sequence[str] = ("close",)
) -> DataFrame:
    """Return the latest bar version (highest id) for each company and trade date."""
    return latest_versions(prices, ["company_id", "trade_date"], columns)


def index_bars(benchmarks: DataFrame, columns: Sequence[str] = ("close",)) -> DataFrame:
    """Return the latest bar version (highest id) for each index and trade date."""
    return latest_versions(benchmarks, ["index_name", "trade_date"], columns)


def get_surrounding_index_bars(
    events: DataFrame,
    benchmarks: DataFrame,
    index_name: str,
    *,
    ahead: int,
    behind: int = 0,
) -> DataFrame:
    """Return one index's bars around each distinct announcement date; see ``surrounding_bars``.

    The result has at most one row per calendar day, so DataFrames derived from it can be broadcast.
    """
    event_dates = events.select(
        F.lit(index_name).alias("index_name"), "announcement_date"
    )
    bars = index_bars(benchmarks.filter(F.col("index_name") == index_name))
    return surrounding_bars(
        event_dates, bars, "index_name", ahead=ahead, behind=behind
    ).drop("index_name")


def get_window_end_bar(buffer_days: int | None = None) -> Column:
    """Return a window's last bar, at offset ``window_days`` in the ``ahead`` array.

    If ``buffer_days`` is set, a bar more than that many days past the window length yields null.
    """
    end_bar = "get(ahead, window_days)"
    if buffer_days is None:
        return F.expr(end_bar)
    within_buffer = f"datediff({end_bar}.trade_date, announcement_date) <= window_days + {buffer_days:d}"
    return F.expr(f"CASE WHEN {within_buffer} THEN {end_bar} END")


def get_window_boundary_bars(
    asof_bars: DataFrame, windows: Sequence[int], buffer_days: int | None = None
) -> DataFrame:
    """Extract each window's ``first_bar`` and ``last_bar`` from the ``ahead`` array of each date."""
    return (
        asof_bars.withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumns(
            {
                "first_bar": F.expr("get(ahead, 0)"),
                "last_bar": get_window_end_bar(buffer_days),
            }
        )
        .drop("ahead", "behind")
    )


def get_stock_boundary_bars(
    events: DataFrame, bars: DataFrame, rules: StudyRules
) -> DataFrame:
    """Apply :func:`get_window_boundary_bars` to each distinct company and announcement date."""
    asof_bars = surrounding_bars(
        events, bars, "company_id", ahead=max(rules.windows) + 1
    )
    return get_window_boundary_bars(asof_bars, rules.windows, rules.buffer_days)


def get_window_prices(
    tables: Tables, rules: StudyRules = DEFAULT_RULES, bars: DataFrame | None = None
) -> DataFrame:
    """Return the start and end prices for each company, announcement date and window.

    The columns are ``stock_start``, ``stock_end``, ``index_start`` and ``index_end``. The index
    starts on its own first trading day and has no calendar limit. Pass ``bars`` to reuse the
    result of :func:`get_latest_price_bars` for these tables.
    """
    events, prices, benchmarks = map(
        tables.read, ("guidance_events", "price_history", "benchmark_history")
    )
    if bars is None:
        bars = get_latest_price_bars(prices, [rules.price_column])
    stock_prices = get_stock_boundary_bars(events, bars, rules).selectExpr(
        *COMPANY_DAY,
        "window_days",
        f"first_bar.{rules.price_column} AS stock_start",
        f"last_bar.{rules.price_column} AS stock_end",
    )
    asof_bars = get_surrounding_index_bars(
        events, benchmarks, rules.index_name, ahead=max(rules.windows) + 1
    )
    index_prices = get_window_boundary_bars(asof_bars, rules.windows).selectExpr(
        "announcement_date",
        "window_days",
        "first_bar.close AS index_start",
        "last_bar.close AS index_end",
    )
    # Safe to broadcast: one row per calendar day and window, regardless of company and event counts.
    return stock_prices.join(
        F.broadcast(index_prices), ["announcement_date", "window_days"], "left"
    )


def reactions(
    window_prices: DataFrame, selected_windows: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate the output of :func:`get_window_prices` by company and announcement date.

    ``windows`` holds one struct per window, limited to ``selected_windows`` if given, with
    ``window_days`` and the three returns, computed exactly and then rounded. ``return_overflow``
    flags a return that overflows the storage type in any window, selected or not.
    """
    is_selected = F.lit(True)
    if selected_windows is not None:
        is_selected = F.col("window_days").isin(*selected_windows)
        window_prices = window_prices.filter(
            is_selected | _may_overflow("stock") | _may_overflow("index")
        )
    cast_returns = [
        F.col(name).try_cast(RETURN.simpleString()).alias(name)
        for name in RETURN_COLUMNS
    ]
    window_struct = F.when(is_selected, F.struct("window_days", *cast_returns))
    max_abs_return = F.greatest(*map(F.abs, RETURN_COLUMNS), F.lit(0))
    return (
        window_prices.withColumns(_rounded_returns())
        .groupBy(*COMPANY_DAY)
        .agg(
            F.sort_array(F.collect_list(window_struct)).alias("windows"),
            F.bool_or(max_abs_return >= RETURN_LIMIT).alias("return_overflow"),
        )
    )


def has_return_overflow() -> Column:
    """Check whether a :func:`get_window_prices` row has a return that overflows the storage type."""
    max_abs_return = F.greatest(*map(F.abs, _rounded_returns().values()), F.lit(0))
    overflow_possible = _may_overflow("stock") | _may_overflow("index")
    return F.when(overflow_possible, max_abs_return >= RETURN_LIMIT).otherwise(False)


def find_overflow_dates(tables: Tables, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Find the companies and announcement dates with a return that overflows the storage type.

    A series with a small max-to-min close ratio cannot cause an overflow. One aggregated row per
    company rules out most of them, so only the remaining prices are shuffled and evaluated.
    """

    def exceeds_safe_ratio(column: str) -> Column:
        abs_price = f"abs(double({column}))"
        return F.expr(
            f"max({abs_price}) > min(nullif({abs_price}, 0)) * {_SAFE_PRICE_RATIO}"
        ).alias("swings")

    index_prices = tables.read("benchmark_history").filter(
        F.col("index_name") == rules.index_name
    )
    prices = tables.read("price_history")
    company_flags = prices.groupBy("company_id").agg(
        exceeds_safe_ratio(rules.price_column)
    )
    candidates = company_flags.filter(
        F.col("swings") | index_prices.agg(exceeds_safe_ratio("close")).scalar()
    )
    filtered_tables = Overlay(
        tables,
        {"price_history": prefilter_by_keys(prices, candidates.select("company_id"))},
    )
    return (
        get_window_prices(filtered_tables, rules)
        .filter(has_return_overflow())
        .select(COMPANY_DAY)
        .distinct()
    )


def join_to_events(events: DataFrame, company_day_results: DataFrame) -> DataFrame:
    """Join results to events on company and date, returning ``event_id`` and the result columns."""
    event_keys = events.select(F.col("id").alias("event_id"), *COMPANY_DAY)
    return event_keys.join(company_day_results, COMPANY_DAY).drop(*COMPANY_DAY)


def _rounded_returns() -> dict[str, Column]:
    p0, p1, b0, b1 = map(
        F.col, ("stock_start", "stock_end", "index_start", "index_end")
    )
    return {
        "stock_return": rounded_ratio((p1 - p0) * 100, p0),
        "benchmark_return": rounded_ratio((b1 - b0) * 100, b0),
        "abnormal_return": rounded_ratio((p1 * b0 - b1 * p0) * 100, p0 * b0),
    }


def _may_overflow(prefix: str) -> Column:
    return F.expr(
        f"abs(double({prefix}_end)) > abs(double({prefix}_start)) * {_SAFE_PRICE_RATIO}"
    )
