"""Calendar-time portfolios of companies that recently raised or lowered their guidance.

An event study double-counts overlapping windows. A portfolio holds each stock once, regardless of
how many announcements signal it, so it measures the return from trading on the revisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import percent_change, to_ticks
from tickwake.market.context import PLACEHOLDER_TICKS
from tickwake.operators.asof import surrounding_bars
from tickwake.plans.returns import COMPANY_DAY, index_bars, get_latest_price_bars
from tickwake.workspace import materialize

_SIDES = ("raised", "lowered")
_START_LEVEL = 100


def backtest_revisions(
    figures: DataFrame,
    prices: DataFrame,
    benchmarks: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the holding count, mean return, index return and cumulative level per side and day.

    Each raised or lowered revision in the normalised ``figures`` adds the stock to that side's
    portfolio for the study's longest window. A daily return requires two consecutive closes that
    are not placeholders.
    """
    signals = materialize(
        figures.filter(F.col("revision_type").isin(*_SIDES))
        .groupBy(*COMPANY_DAY)
        .agg(F.collect_set("revision_type").alias("sides"))
    )
    bars = get_latest_price_bars(prices).withColumn("close", to_ticks(F.col("close")))
    holdings = (
        surrounding_bars(signals, bars, "company_id", ahead=max(rules.windows) + 1)
        .join(signals, COMPANY_DAY)
        .select("*", F.posexplode("ahead").alias("place", "bar"))
        .filter(F.datediff("bar.trade_date", "announcement_date") <= rules.reach_days)
        .withColumn(
            "move",
            _daily_return(
                F.get("ahead", F.col("place") - 1)["close"], F.col("bar.close")
            ),
        )
        .filter(F.isnotnull("move"))
        .select(
            "company_id", "bar.trade_date", "move", F.explode("sides").alias("side")
        )
        .distinct()
    )
    close = to_ticks(F.col("close"))
    index_window = Window.partitionBy("index_name").orderBy("trade_date")
    index_returns = index_bars(
        benchmarks.filter(F.col("index_name") == rules.index_name)
    ).select(
        "trade_date",
        _daily_return(F.lag(close).over(index_window), close).alias("benchmark_return"),
    )
    # The broadcast table and each window partition stay small: at most one row per calendar day.
    cumulative_window = Window.partitionBy("side").orderBy("trade_date")
    level = _START_LEVEL * F.product(1 + F.col("portfolio_return") / 100).over(
        cumulative_window
    )
    daily_returns = holdings.groupBy("side", "trade_date").agg(
        F.count("*").alias("companies"), F.avg("move").alias("portfolio_return")
    )
    return daily_returns.join(F.broadcast(index_returns), "trade_date", "left").select(
        *daily_returns.columns, "benchmark_return", level.alias("level")
    )


def _daily_return(prev_close: Column, close: Column) -> Column:
    is_valid = (prev_close > PLACEHOLDER_TICKS) & (close > PLACEHOLDER_TICKS)
    return F.when(is_valid, percent_change(prev_close, close))
