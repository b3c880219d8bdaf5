"""Query tests on small market datasets with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from tests.builders import write_tables
from tests.compare import assert_same_rows
from tickwake.catalog import get_all_queries

QUERIES = get_all_queries()


def day(offset: int) -> date:
    return date(2024, 3, 1) + timedelta(offset)


def bars(company_id: int, closes: list, first: int = 0, **series: list) -> list[dict]:
    """Build one bar per calendar day, starting at day offset ``first``."""
    columns = {"close": closes, **series}
    return [
        {
            "company_id": company_id,
            "trade_date": day(offset),
            **dict(zip(columns, row_values)),
        }
        for offset, row_values in enumerate(zip(*columns.values()), start=first)
    ]


def index(closes: list, first: int = 0, **series: list) -> list[dict]:
    return [{**bar, "index_name": "SPY"} for bar in bars(0, closes, first, **series)]


def events(*company_ids: int, on: int = 0) -> list[dict]:
    return [
        {"company_id": company_id, "announcement_date": day(on)}
        for company_id in company_ids
    ]


def companies(*sectors: str | None) -> list[dict]:
    return [
        {"ticker": f"T{n}", "name": "", "sector": sector}
        for n, sector in enumerate(sectors)
    ]


def figure(event_id: int, new_value: int, prior: int = 100, kind: str = "eps") -> dict:
    return {
        "event_id": event_id,
        "metric_type": kind,
        "prior_value": prior,
        "new_value": new_value,
    }


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def test_market_model_recovers_exact_linear_fit(answer):
    # The index alternates +25% and -20%, and the stock +100% and -50%: y = 50/3 + 10/3 x.
    result_df = answer(
        "market_model_returns",
        guidance_events=events(1) + events(1, on=-4),
        price_history=bars(1, [10, 20] * 16 + [10, 10, 16], first=-33),
        benchmark_history=index([80, 100] * 16 + [80, 100, 110], first=-33),
    )
    abnormal_return = 60 - 50 / 3 - 10 / 3 * 10
    expected = [(1, 32, 50 / 3, 10 / 3, abnormal_return), (2, 28, None, None, None)]
    assert_same_rows(result_df.collect(), expected)


def test_peers_are_other_companies_in_sector_on_anchor_day(answer):
    closes = {
        1: [100, 110],
        2: [50, 51],
        3: [50, 47],
        4: [0, 9],
        5: [10, 20],
        6: [10, 30],
    }
    result_df = answer(
        "sector_peer_reaction",
        companies=companies(*["Steel"] * 4, "Oil", None),
        guidance_events=events(1, 4, 5, 6, on=-2) + events(1, on=-15),
        price_history=[
            bar for company in closes for bar in bars(company, closes[company])
        ],
    )
    expected = [
        (1, "Steel", day(0), 10.0, 2, -2.0),
        (2, "Steel", day(0), None, 3, 2.0),
        (3, "Oil", day(0), 100.0, 0, None),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_volatility_and_volume_before_and_after_event(answer):
    # Returns are +10% and -10% before, and 0%, +100% and -50% from the announcement on.
    in_range = bars(1, [110, 99, 99, 198, 99], first=-2, volume=[10, None, 0, 30, 60])
    out_of_range = bars(1, [100], first=-29, volume=[999]) + bars(
        1, [1], first=28, volume=[999]
    )
    result_df = answer(
        "event_volatility_volume",
        guidance_events=events(1, 2),
        price_history=in_range + out_of_range,
    )
    volatility_after = sqrt((100**2 + 50**2 - 50**2 / 3) / 2)
    assert_same_rows(
        result_df.collect(),
        [(1, sqrt(200), volatility_after, 10.0, 30.0), (2, *[None] * 4)],
    )


def test_index_levels_compound_latest_returns(answer):
    history = index([1] * 5, daily_return=["0.5", None, "-0.2", "-1", "3"])
    history += index([1], daily_return=["0.1"])
    levels_df = answer("compound_index", benchmark_history=history).orderBy(
        "trade_date"
    )
    assert [row.level for row in levels_df.collect()] == [495, 495, 396, 0, 0]


def test_guidance_is_valid_until_next_revision(answer):
    history_df = answer(
        "guidance_in_force",
        guidance_events=events(1) + events(1, on=10) + events(1, on=30),
        guidance_metrics=[
            figure(1, 9),
            figure(1, 5),
            figure(2, 6, prior=5),
            figure(3, 8, prior=7),
        ],
    )
    assert_same_rows(
        history_df[
            "metric_id", "valid_from", "valid_to", "guided_value", "prior_mismatch"
        ].collect(),
        [
            (2, day(0), day(10), 5, None),
            (3, day(10), day(30), 6, False),
            (4, day(30), None, 8, True),
        ],
    )


def test_cube_distinguishes_subtotals_from_null_groups(answer):
    cube_df = answer(
        "reaction_cube",
        companies=companies("Steel", None),
        guidance_events=events(1, 2),
        guidance_metrics=[
            figure(1, 120),
            figure(1, 80, kind="revenue"),
            figure(2, 120),
        ],
        price_history=bars(1, [100, 105]) + bars(2, [100, 99]),
        benchmark_history=index([100, 101]),
    )
    totals_df = cube_df.filter("window_days = 1 AND rolled_up IN (7, 14, 15)")
    columns = (
        "rolled_up",
        "sector",
        "revision_type",
        "metrics",
        "events",
        "avg_abnormal",
    )
    assert_same_rows(
        totals_df[columns].collect(),
        [
            (15, None, None, 3, 2, 2.0),
            (7, "Steel", None, 2, 1, 4.0),
            (7, None, None, 1, 1, -2.0),
            (14, None, "raised", 2, 2, 1.0),
            (14, None, "lowered", 1, 1, 4.0),
        ],
    )


def test_equal_changes_share_a_decile(answer):
    deciles_df = answer(
        "drift_by_decile",
        companies=companies("Steel", "Steel"),
        guidance_events=events(1, 2),
        guidance_metrics=[
            figure(2, 90),
            figure(1, 105),
            figure(2, 105),
            figure(1, 130),
        ],
        price_history=bars(1, [100] + [102] * 19 + [110])
        + bars(2, [100] + [99] * 19 + [95]),
        benchmark_history=index([100] * 21),
    )
    expected = [
        (1, 1, -10, -10, -1.0, -4.0),
        (3, 2, 5, 5, 0.5, 2.0),
        (8, 1, 30, 30, 2.0, 8.0),
    ]
    assert_same_rows(deciles_df.drop("metric_type").collect(), expected)


def test_standard_errors_are_clustered_by_company(answer):
    # Returns 4, 4 and 1 have mean 3, so the two companies' residuals sum to 2 and -2.
    result_df = answer(
        "clustered_standard_errors",
        companies=companies("Steel", "Steel"),
        guidance_events=events(1, 2),
        guidance_metrics=[
            figure(1, 120),
            figure(1, 120),
            figure(2, 120),
            figure(2, 50),
        ],
        price_history=bars(1, [100, 104]) + bars(2, [100, 101]),
        benchmark_history=index([100, 100]),
    )
    std_error = sqrt(2 / (2 - 1) * (2**2 + 2**2)) / 3
    expected = [
        ("eps", "raised", 1, 3, 2, 3.0, std_error),
        ("eps", "lowered", 1, 1, 1, 1.0, None),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_missing_return_reasons_are_reported_for_stock_and_benchmark(answer):
    reasons_df = answer(
        "missing_return_reasons",
        guidance_events=events(1, 2, 3),
        price_history=bars(1, [10, 11, 12, 13]) + bars(2, [0, 5]),
        benchmark_history=index([100, 100]),
    )
    short_windows_df = reasons_df.filter("window_days IN (1, 3)")
    assert_same_rows(
        short_windows_df[
            "event_id", "window_days", "stock_gap", "benchmark_gap"
        ].collect(),
        [
            (1, 3, None, "no_last_bar"),
            (2, 1, "zero_close", None),
            (2, 3, "no_last_bar", "no_last_bar"),
            (3, 1, "no_first_bar", None),
            (3, 3, "no_first_bar", "no_last_bar"),
        ],
    )


def test_stock_split_distorts_windows_that_span_it(answer):
    split_bars = bars(1, [100, 102, 51, 55], adj_close=[50, 51, 51, 55])
    dividend_bars = bars(2, [100, 95], adj_close=[95, 95])
    result_df = answer(
        "split_distorted_windows",
        guidance_events=events(1, 2),
        price_history=split_bars + dividend_bars,
    )
    columns = (
        "event_id",
        "window_days",
        "stock_return",
        "adjusted_return",
        "distortion",
    )
    assert_same_rows(result_df[columns].collect(), [(1, 3, -45.0, 10.0, -55.0)])


def test_portfolio_deduplicates_holdings(answer):
    portfolios_df = answer(
        "revision_portfolios",
        guidance_events=events(1, 1, 2),
        guidance_metrics=[
            figure(1, 120),
            figure(2, 120),
            figure(3, 120),
            figure(3, 80),
        ],
        price_history=bars(1, [100, 110, 121]) + bars(2, [50, 65, Decimal("0.0001")]),
        benchmark_history=index([100, 101]),
    )
    expected = [
        ("raised", day(1), 2, 20.0, 1.0, 120.0),
        ("raised", day(2), 1, 10.0, None, 132.0),
        ("lowered", day(1), 1, 30.0, 1.0, 130.0),
    ]
    assert_same_rows(portfolios_df.collect(), expected)
