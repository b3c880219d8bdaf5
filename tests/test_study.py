"""Tests for the event study rules, using one announcement at a time."""

from decimal import Decimal

import pytest

from tests.builders import frame, values
from tests.compare import assert_matches_definition
from tickwake.domain import StudyRules
from tickwake.plans.dataset import compute_dataset, distinct_figures
from tickwake.sources.files import Overlay, SourceFolder


@pytest.fixture
def study(spark, empty_dir):
    """Return a function that runs the event study for a single upward guidance revision.

    Closing prices are keyed by day of January 2023; the result is keyed by window length.
    """

    def run(
        day,
        stock_closes,
        index_closes=(),
        rules=StudyRules(),
        windows=None,
        extra_bars=(),
    ):
        def build_bars(closes, **series_key):
            return [
                {**series_key, "trade_date": f"2023-01-{day:02d}", "close": close}
                for day, close in dict(closes).items()
            ]

        rows_by_table = {
            "companies": [{"ticker": "A"}],
            "guidance_events": [
                {"company_id": 1, "announcement_date": f"2023-01-{day:02d}"}
            ],
            "guidance_metrics": [{"event_id": 1, "prior_value": 1, "new_value": 2}],
            "price_history": [*build_bars(stock_closes, company_id=1), *extra_bars],
            "benchmark_history": build_bars(index_closes, index_name="SPY"),
        }
        tables = {
            table: frame(spark, table, rows) for table, rows in rows_by_table.items()
        }
        dataset = compute_dataset(
            Overlay(SourceFolder(spark, empty_dir), tables), windows, rules
        )
        return {row.window_days: row for row in dataset.collect()}

    return run


def test_weekend_announcement_anchors_on_next_trading_day(study):
    windows = study(7, {6: 70, 9: 80, 10: 84})
    assert [windows[w].stock_return for w in (0, 1, 3)] == [0, 5, None]


def test_metric_without_prices_still_has_five_windows(study):
    windows = study(20, {9: 80, 10: 84})
    assert sorted(windows) == [0, 1, 3, 5, 20]
    assert {(w.stock_return, w.is_positive_revision) for w in windows.values()} == {
        (None, True)
    }


@pytest.mark.parametrize("end_day, stock_return", [(17, 5), (18, None)])
def test_calendar_buffer_applies_only_to_stock_return(study, end_day, stock_return):
    closes = {2: 80, end_day: 84}
    day_one = study(2, closes, closes)[1]
    assert (day_one.stock_return, day_one.benchmark_return) == (stock_return, 5)


def test_zero_close_yields_null_return_without_quarantine(study):
    day_one = study(2, {2: 0, 3: 7}, {2: 50, 3: 51})[1]
    assert (day_one.stock_return, day_one.benchmark_return) == (None, 2)
    assert day_one.abnormal_return is None


def test_abnormal_return_is_rounded_after_subtraction(study):
    day_one = study(2, {2: 300, 3: 301}, {2: 300, 3: 302})[1]
    returns = (day_one.stock_return, day_one.benchmark_return, day_one.abnormal_return)
    assert returns == tuple(map(Decimal, ("0.333333", "0.666667", "-0.333333")))


def test_exact_halves_round_away_from_zero(study):
    day_one = study(2, {2: "51.2", 3: "51.3"}, {2: "51.2", 3: "51.1"})[1]
    assert day_one.stock_return == -day_one.benchmark_return == Decimal("0.195313")


def test_bar_deduplication_keeps_highest_id(study):
    correction = {"company_id": 1, "trade_date": "2023-01-03", "close": 88}
    assert study(2, {2: 80, 3: 84}, extra_bars=[correction])[1].stock_return == 10


def test_overflow_in_unrequested_window_quarantines_metric(study):
    windows = study(2, {2: 1, 3: 1, 4: 1, 5: 101}, windows=[1])
    assert list(windows) == [None]
    assert (windows[None].revision_type, windows[None].pct_change) == (None, None)


def test_abnormal_return_overflow_alone_quarantines_metric(study):
    assert list(study(2, {2: 1, 3: "100.9"}, {2: 10, 3: 5}, windows=[0])) == [None]


def test_rules_configure_windows_price_column_and_index(study):
    bars = [
        {
            "company_id": 1,
            "trade_date": f"2023-01-0{day}",
            "close": close,
            "adj_close": adj_close,
        }
        for day, close, adj_close in [(2, 100, 50), (3, 51, 51), (4, 52, 52)]
    ]
    rules = StudyRules(windows=(2,), price_column="adj_close", index_name="spy")
    windows = study(2, {}, {2: 1, 3: 1, 4: 1}, rules, extra_bars=bars)
    assert {
        w: (row.stock_return, row.benchmark_return) for w, row in windows.items()
    } == {2: (4, None)}


@pytest.mark.parametrize("windows", [(), (-1,), (1, 1)])
def test_rejects_invalid_windows(windows):
    with pytest.raises(ValueError):
        StudyRules(windows=windows)


def test_rejects_window_not_in_rules(awkward):
    with pytest.raises(ValueError, match="some of"):
        compute_dataset(awkward, [2])


def test_distinct_figures_returns_one_row_per_metric(awkward):
    assert_matches_definition(
        distinct_figures(compute_dataset(awkward)), "distinct_metrics", awkward.root
    )


def test_edge_case_tables_contain_valid_and_quarantined_metrics(awkward):
    rows_per_metric = compute_dataset(awkward).groupBy("metric_id").count()
    assert set(values(rows_per_metric, "count")) == {1, 5}
