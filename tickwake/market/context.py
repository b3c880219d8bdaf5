"""Compare announcement reactions with the stock's history, its sector peers and the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW, DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import percent_change, price_return, to_ticks
from tickwake.market.moves import leg_return
from tickwake.operators.asof import surrounding_bars
from tickwake.operators.joins import join_groups
from tickwake.plans.dataset import company_profiles
from tickwake.plans.returns import (
    COMPANY_DAY,
    RETURN_LIMIT,
    index_bars,
    get_surrounding_index_bars,
    join_to_events,
    get_latest_price_bars,
    get_window_end_bar,
    get_window_boundary_bars,
)
from tickwake.workspace import materialize

# Vendors fill unknown closes with 0 or 0.0001, which is one tick.
PLACEHOLDER_TICKS = 1


def trading_activity(events: DataFrame, prices: DataFrame, days: int = 28) -> DataFrame:
    """Compute volatility and mean volume over the ``days`` before and after each announcement.

    The "after" period starts on the announcement date. Volatility is the sample standard
    deviation of daily percent returns, not annualised.
    """
    bars = get_latest_price_bars(prices, ["close", "volume"]).withColumn(
        "close", to_ticks(F.col("close"))
    )
    event_bars = surrounding_bars(
        events, bars, "company_id", ahead=days, behind=days + 1
    )
    bar_pairs = _explode_bar_pairs(
        event_bars.select(*COMPANY_DAY, F.concat("behind", "ahead").alias("bars"))
    )
    day_offset = F.datediff("bar.trade_date", "announcement_date")
    periods = {
        "before": day_offset.between(-days, -1),
        "after": day_offset.between(0, days - 1),
    }
    volatility_aggs = [
        F.stddev_samp(F.when(in_period, _bar_return("close"))).alias(
            f"volatility_{period}"
        )
        for period, in_period in periods.items()
    ]
    volume_aggs = [
        F.avg(F.when(in_period, F.col("bar.volume"))).alias(f"volume_{period}")
        for period, in_period in periods.items()
    ]
    activity = bar_pairs.groupBy(*COMPANY_DAY).agg(*volatility_aggs, *volume_aggs)
    return join_to_events(events, activity)


def market_model(
    events: DataFrame,
    prices: DataFrame,
    benchmarks: DataFrame,
    estimation_days: int = 180,
    min_observations: int = 30,
    window_days: int = DEFAULT_WINDOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit ``stock = alpha + beta * index`` before each announcement and compute abnormal returns.

    An observation is a pair of consecutive stock bars with index bars on the same dates and no
    placeholder among the four closes. ``model_abnormal`` is the event window's stock return
    minus the return predicted by the model.
    """
    index = index_bars(benchmarks.filter(F.col("index_name") == rules.index_name))
    # Both tables are safe to broadcast: they have at most one row per calendar day.
    index_closes = F.broadcast(
        index.select("trade_date", to_ticks(F.col("close")).alias("index"))
    )
    event_index_bars = get_surrounding_index_bars(
        events, benchmarks, rules.index_name, ahead=window_days + 1
    )
    index_returns = F.broadcast(
        get_window_boundary_bars(event_index_bars, [window_days]).select(
            "announcement_date", leg_return("close").alias("index_return")
        )
    )

    bars = get_latest_price_bars(prices).withColumn("close", to_ticks(F.col("close")))
    event_bars = surrounding_bars(
        events,
        bars.join(index_closes, "trade_date", "left"),
        "company_id",
        ahead=window_days + 1,
        behind=estimation_days + 1,
    ).withColumn("window_days", F.lit(window_days))
    end_bar = get_window_end_bar(rules.buffer_days)
    stock_return = percent_change(F.get("ahead", 0)["close"], end_bar["close"]).alias(
        "stock_return"
    )
    bar_pairs = _explode_bar_pairs(
        event_bars.select(*COMPANY_DAY, stock_return, F.col("behind").alias("bars"))
    )

    is_valid = F.datediff("announcement_date", "bar.trade_date") <= estimation_days
    for close_col in ("previous.close", "bar.close", "previous.index", "bar.index"):
        is_valid &= F.col(close_col) > PLACEHOLDER_TICKS
    observations = bar_pairs.withColumns(
        {
            "y": F.when(is_valid, _bar_return("close")),
            "x": F.when(is_valid, _bar_return("index")),
        }
    )
    can_fit = (F.count("x") >= min_observations) & (F.min("x") < F.max("x"))
    fits = observations.groupBy(*COMPANY_DAY).agg(
        F.count("x").cast("int").alias("n"),
        F.when(can_fit, F.regr_intercept("y", "x")).alias("alpha"),
        F.when(can_fit, F.regr_slope("y", "x")).alias("beta"),
        F.max("stock_return").alias("stock_return"),
    )
    abnormal_return = (
        F.col("stock_return") - F.col("alpha") - F.col("beta") * F.col("index_return")
    )
    results = fits.join(index_returns, "announcement_date", "left").select(
        *COMPANY_DAY, "n", "alpha", "beta", abnormal_return.alias("model_abnormal")
    )
    return join_to_events(events, results)


def peer_comparison(
    companies: DataFrame,
    events: DataFrame,
    prices: DataFrame,
    buffer_days: int = DEFAULT_RULES.buffer_days,
) -> DataFrame:
    """Compare each announcing company's next-day return with its sector peers' mean that day.

    To avoid a pairwise join with peers, returns are aggregated once per sector and day, and the
    company's own return is then subtracted. Both come from a single pass over the bars.
    """

    def compute_forward_return(bar: Column, next_bar: Column) -> Column:
        bar_return = price_return(bar["close"], next_bar["close"])
        within_buffer = (
            F.datediff(next_bar["trade_date"], bar["trade_date"]) <= buffer_days
        )
        return F.when(within_buffer & (F.abs(bar_return) < RETURN_LIMIT), bar_return)

    sectors = company_profiles(companies).select("company_id", "sector").dropna()
    event_days = events.select(
        *COMPANY_DAY, F.col("announcement_date").alias("trade_date")
    ).distinct()
    is_bar = F.isnull("announcement_date")
    bar = F.struct("trade_date", "close")
    # In descending date order, the preceding bar is a bar's successor or an announcement's anchor.
    descending_window = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("trade_date"), "announcement_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_next_bar_value(value: Column) -> Column:
        return F.last(F.when(is_bar, value), ignorenulls=True).over(descending_window)

    dated_return = F.struct("trade_date", "forward")
    # Rows with a null company_id are sector-day totals; the rest are per announcing company.
    summary = materialize(
        get_latest_price_bars(prices)
        .unionByName(event_days, allowMissingColumns=True)
        .withColumn("following", get_next_bar_value(bar))
        .withColumn("forward", compute_forward_return(bar, F.col("following")))
        .withColumn(
            "anchor",
            F.when(is_bar, dated_return).otherwise(get_next_bar_value(dated_return)),
        )
        .join(sectors, "company_id")
        .withColumn("company_id", F.when(~is_bar, F.col("company_id")))
        .groupBy(
            "sector", F.col("anchor.trade_date").alias("anchor_date"), *COMPANY_DAY
        )
        .agg(
            F.count("anchor.forward").alias("movers"),
            F.sum("anchor.forward").alias("total"),
        )
    )
    sector_totals = summary.filter(is_bar).drop(*COMPANY_DAY)
    has_valid_anchor = F.datediff("anchor_date", "announcement_date") <= buffer_days
    company_returns = summary.filter(has_valid_anchor).select(
        *COMPANY_DAY, "sector", "anchor_date", F.col("total").alias("own_return")
    )
    peer_count = F.col("movers") - F.isnotnull("own_return").cast("int")
    peer_total = F.col("total") - F.coalesce("own_return", F.lit(0.0))
    comparison = join_groups(
        company_returns, sector_totals, ["sector", "anchor_date"]
    ).select(
        *COMPANY_DAY,
        "sector",
        "anchor_date",
        "own_return",
        peer_count.alias("peers"),
        F.try_divide(peer_total, peer_count).alias("peer_return"),
    )
    return join_to_events(events, comparison)


def _explode_bar_pairs(df: DataFrame) -> DataFrame:
    """Explode the ``bars`` array into consecutive (``previous``, ``bar``) pairs.

    Either can be null at the array's ends, so every input row produces at least one output row.
    """
    shifted = F.array_insert("bars", 1, F.lit(None))
    pairs = F.arrays_zip(shifted.alias("previous"), F.col("bars").alias("bar"))
    return df.select("*", F.inline(pairs)).drop("bars")


def _bar_return(column: str) -> Column:
    return percent_change(F.col(f"previous.{column}"), F.col(f"bar.{column}"))
