"""Market queries over a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES
from tickwake.market import context, moves, portfolios, series
from tickwake.plans.normalize import announced_figures
from tickwake.sources.files import read_tables

_EVENTS_AND_PRICES = ("guidance_events", "price_history")
_EVENTS_AND_MARKET = (*_EVENTS_AND_PRICES, "benchmark_history")


def stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each announcement's stock return over 0, 1, 3, 5 and 20 trading days."""
    return moves.compute_stock_returns(
        *read_tables(spark, data_dir, *_EVENTS_AND_PRICES)
    )


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every index's return over the five event windows for each announcement date."""
    tables = read_tables(spark, data_dir, "guidance_events", "benchmark_history")
    return moves.compute_index_returns(*tables)


def event_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next stock and benchmark trading days for each announcement."""
    return moves.first_trading_days(*read_tables(spark, data_dir, *_EVENTS_AND_MARKET))


def announcement_day_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the announcement-day price move, which the day-0 window reports as zero."""
    return moves.announcement_moves(*read_tables(spark, data_dir, *_EVENTS_AND_MARKET))


def price_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each announcement to the price bars within range of its longest event window."""
    return moves.bars_after(*read_tables(spark, data_dir, *_EVENTS_AND_PRICES))


def event_volatility_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and volume for the four weeks before and after each announcement."""
    return context.trading_activity(*read_tables(spark, data_dir, *_EVENTS_AND_PRICES))


def market_model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each announcement's day-1 return with its stock's trailing 180-day market model."""
    return context.market_model(*read_tables(spark, data_dir, *_EVENTS_AND_MARKET))


def sector_peer_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each announcing company's day-1 return with that of its sector peers."""
    return context.peer_comparison(
        *read_tables(spark, data_dir, "companies", *_EVENTS_AND_PRICES)
    )


def revision_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio returns and levels for stocks with recent guidance raises or cuts."""
    events, metrics, *market_tables = read_tables(
        spark,
        data_dir,
        "guidance_events",
        "guidance_metrics",
        "price_history",
        "benchmark_history",
    )
    return portfolios.backtest_revisions(
        announced_figures(events, metrics), *market_tables
    )


def trading_day_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with the closing prices 1, 3, 5 and 20 trading days ahead."""
    offsets = [window for window in DEFAULT_RULES.windows if window > 0]
    return series.with_lead_closes(
        *read_tables(spark, data_dir, "price_history"), offsets
    )


def series_slice(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    index_name: str = DEFAULT_RULES.index_name,
    start_date: date = date(2024, 1, 2),
    end_date: date = date(2024, 6, 28),
) -> DataFrame:
    """Return closes in a date range for one company (the largest by default) and one index."""
    companies, prices, benchmarks = read_tables(
        spark, data_dir, "companies", "price_history", "benchmark_history"
    )

    def label_series(bars: DataFrame, kind: str, name: str) -> DataFrame:
        return bars.select(
            F.lit(kind).alias("kind"),
            "trade_date",
            F.lit(name).alias("series"),
            "close",
        )

    index_df = label_series(
        series.index_slice(benchmarks, index_name, start_date, end_date),
        "index",
        index_name,
    )
    if ticker is not None:
        companies = companies.filter(F.col("ticker") == ticker)
    # Resolve the company first so its id filter can be pushed down to the price scan.
    company = (
        companies.orderBy(F.desc("market_cap_usd"), "id").select("id", "ticker").first()
    )
    if company is None:
        return index_df
    bars = series.company_slice(prices, company.id, start_date, end_date)
    return label_series(bars, "company", company.ticker).unionByName(index_df)


def first_n_bars(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 7, 1),
    num_bars: int = 25,
) -> DataFrame:
    """Return each company's first ``num_bars`` bars on or after ``start_date``."""
    return series.earliest_bars(
        *read_tables(spark, data_dir, "price_history"), start_date, num_bars
    )


def compound_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild index levels by compounding daily returns."""
    return series.compound_levels(*read_tables(spark, data_dir, "benchmark_history"))


def missing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekdays with no bar in each price series. These gaps lengthen event windows."""
    return series.weekday_gaps(
        *read_tables(spark, data_dir, "price_history", "benchmark_history")
    )


def join_company_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company's ticker to its daily bars, keeping companies with no bars."""
    return series.company_bars(
        *read_tables(spark, data_dir, "companies", "price_history")
    )


def company_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price history coverage per company, including companies with no prices."""
    return series.price_coverage(
        *read_tables(spark, data_dir, "companies", "price_history")
    )
