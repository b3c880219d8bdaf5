"""Unrounded price moves at announcements, one result per announcement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import price_return
from tickwake.operators.asof import surrounding_bars
from tickwake.plans.returns import (
    COMPANY_DAY,
    index_bars,
    get_surrounding_index_bars,
    join_to_events,
    get_latest_price_bars,
    get_stock_boundary_bars,
    get_window_boundary_bars,
)


def leg_return(column: str) -> Column:
    """Compute the return on a price ``column`` from a window's ``first_bar`` to ``last_bar``."""
    return price_return(F.col(f"first_bar.{column}"), F.col(f"last_bar.{column}"))


def compute_stock_returns(
    events: DataFrame, prices: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each announcement's stock return per window, on unadjusted and adjusted closes."""
    boundary_bars = get_stock_boundary_bars(
        events, get_latest_price_bars(prices, ["close", "adj_close"]), rules
    )
    returns = boundary_bars.select(
        *COMPANY_DAY,
        "window_days",
        leg_return("close").alias("stock_return"),
        leg_return("adj_close").alias("adjusted_return"),
    )
    return join_to_events(events, returns)


def compute_index_returns(
    events: DataFrame, benchmarks: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each index's return per window for every distinct announcement date."""
    # The collected set stays small: at most one entry per calendar day.
    dates = events.agg(F.collect_set("announcement_date")).scalar()
    index_dates = (
        benchmarks.select("index_name")
        .distinct()
        .withColumn("dates", dates)
        .withColumn("announcement_date", F.explode("dates"))
    )
    event_index_bars = surrounding_bars(
        index_dates, index_bars(benchmarks), "index_name", ahead=max(rules.windows) + 1
    )
    return get_window_boundary_bars(event_index_bars, rules.windows).select(
        "index_name",
        "announcement_date",
        "window_days",
        leg_return("close").alias("benchmark_return"),
    )


def first_trading_days(
    events: DataFrame,
    prices: DataFrame,
    benchmarks: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first stock and index bars on or after each announcement, with no lag limit."""

    def get_anchor_columns(prefix: str) -> list[Column]:
        bar = F.get("ahead", 0)
        return [
            bar["trade_date"].alias(f"{prefix}_date"),
            bar["close"].alias(f"{prefix}_close"),
        ]

    stock = surrounding_bars(
        events, get_latest_price_bars(prices), "company_id", ahead=1
    )
    index = get_surrounding_index_bars(events, benchmarks, rules.index_name, ahead=1)
    anchors = _join_index(
        stock, get_anchor_columns("stock"), index, get_anchor_columns("benchmark")
    ).withColumns(
        {
            "lag_days": F.datediff("stock_date", "announcement_date"),
            "same_day": F.col("stock_date") == F.col("benchmark_date"),
        }
    )
    return join_to_events(events, anchors)


def announcement_moves(
    events: DataFrame,
    prices: DataFrame,
    benchmarks: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the return from the last close before each announcement to the first on or after it.

    Event windows start at that second close, so they exclude this return. It is null if either
    close is more than ``rules.buffer_days`` from the announcement date.
    """
    prev_bar = F.get("behind", 0)
    anchor = F.get("ahead", 0)
    max_gap_days = F.greatest(
        F.datediff("announcement_date", prev_bar["trade_date"]),
        F.datediff(anchor["trade_date"], "announcement_date"),
    )
    move = F.when(
        max_gap_days <= rules.buffer_days,
        price_return(prev_bar["close"], anchor["close"]),
    )
    stock = surrounding_bars(
        events, get_latest_price_bars(prices), "company_id", ahead=1, behind=1
    )
    index = get_surrounding_index_bars(
        events, benchmarks, rules.index_name, ahead=1, behind=1
    )
    moves = _join_index(
        stock, [move.alias("stock_move")], index, [move.alias("benchmark_move")]
    )
    abnormal_move = F.col("stock_move") - F.col("benchmark_move")
    return join_to_events(events, moves.withColumn("abnormal_move", abnormal_move))


def bars_after(
    events: DataFrame, prices: DataFrame, days: int = DEFAULT_RULES.reach_days
) -> DataFrame:
    """Range join each announcement to its company's bars for that day and the next ``days``.

    Bars are collected into one array per company and date and exploded only after the join,
    so the large result is never shuffled.
    """
    bars = get_latest_price_bars(prices, ["close", "volume"])
    bars_in_range = F.filter(
        "ahead", lambda bar: F.datediff(bar["trade_date"], "announcement_date") <= days
    )
    event_bars = surrounding_bars(events, bars, "company_id", ahead=days + 1)
    return (
        join_to_events(
            events, event_bars.select(*COMPANY_DAY, bars_in_range.alias("bars"))
        )
        .select("event_id", F.posexplode("bars").alias("bar_offset", "bar"))
        .select("event_id", "bar.trade_date", "bar_offset", "bar.close", "bar.volume")
    )


def _join_index(
    stock: DataFrame,
    stock_columns: list[Column],
    index: DataFrame,
    index_columns: list[Column],
) -> DataFrame:
    # Safe to broadcast: at most one row per calendar day.
    index_by_date = F.broadcast(index.select("announcement_date", *index_columns))
    return stock.select(*COMPANY_DAY, *stock_columns).join(
        index_by_date, "announcement_date", "left"
    )
