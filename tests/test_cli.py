"""Test the CLI in-process against a small market dataset."""

import json

import pytest

from tests.builders import values, write_tables
from tickwake.catalog import get_all_queries
from tickwake.cli import main

MESSAGE_METADATA = {"message_id": 1, "sent_at": "2025-01-01"}
SAMPLE_METRIC = {"metric_type": "revenue", "prior_value": 4, "new_value": 3}


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "source",
        companies=[{"ticker": "A", "name": "A", "sector": "Steel"}],
        guidance_events=[{"company_id": 1, "announcement_date": "2024-01-02"}] * 2,
        guidance_metrics=[
            {
                "event_id": 1,
                "metric_type": "eps",
                "prior_value": 1,
                "new_value": new_value,
            }
            for new_value in (2, 10**6)
        ],
        price_history=[{"company_id": 1, "trade_date": "2024-01-02", "close": 50}],
        price_inbox=[{**MESSAGE_METADATA, "raw_line": "A,2024-01-03,,,,55,,"}],
        company_inbox=[{**MESSAGE_METADATA, "ticker": "B", "name": "B"}],
        announcement_inbox=[
            {
                **MESSAGE_METADATA,
                "ticker": "B",
                "announcement_date": "2024-01-05",
                "figures": [SAMPLE_METRIC],
            }
        ],
    )


@pytest.fixture
def run(capsys, tmp_path):
    """Provide a helper that runs a CLI command on the test store and returns its stdout lines."""

    def run_command(*args: str) -> list[str]:
        assert main([*args, "--store", str(tmp_path / "store")]) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def test_store_lifecycle_from_create_to_drop(run, source, store):
    assert len(json.loads(*run("create"))["tables"]) == 7
    assert (
        sum(json.loads(line)["rows_loaded"] for line in run("load", "--source", source))
        == 6
    )
    assert json.loads(*run("study")) == {
        "events": 2,
        "metrics": 1,
        "windows": 5,
        "skipped": 1,
    }

    for inbox in ("company_inbox", "announcement_inbox", "price_inbox"):
        run("ingest", inbox, "--source", source)
    run("compact")
    run("compact", "--whole")
    assert store.snapshot().read("guidance_events").count() == 3
    assert values(store.snapshot().read("event_windows"), "stock_return")[-1] == 10

    run("report", "--sector", "Steel", "--revision", "raised")
    assert values(store.snapshot().read("overview_headlines"), "pct_raised") == [100]
    assert any("Steel" in line for line in run("show", "sectors_ranking"))
    run("stream", "announcement_bursts", "--source", source)
    assert "announcement_bursts" in run("show")
    run("drop")
    assert not store.snapshot().tables


def test_store_queries_reflect_ingested_data(spark, run, source, tmp_path, capsys):
    run("load", "--source", source)
    run("study", "--price", "adj_close")
    assert json.loads(*run("update", "--source", source))["metrics"] == 2

    run(
        "query",
        "kpi_cards",
        "--revision",
        "lowered",
        "--output",
        str(tmp_path / "cards"),
    )
    assert values(spark.read.parquet(str(tmp_path / "cards")), "value") == [
        "0.0%",
        "1",
        "1",
        "N/A",
    ]
    page = run(
        "browse", "--where", "window_days = 5", "--sort", "pct_change", "--page", "1"
    )
    assert [line.split("|")[4].strip() for line in page if "2024" in line] == ["B", "A"]

    conflicting_args = ["ingest", "price_inbox", "--source", source, "--price", "close"]
    assert main([*conflicting_args, "--store", str(tmp_path / "store")]) == 1
    assert "adj_close" in capsys.readouterr().err


def test_late_data_is_visible_to_sql_and_marks_reports_stale(
    run, source, tmp_path, capsys
):
    def get_stale_outputs() -> list[str]:
        return [
            status["name"]
            for status in map(json.loads, run("status"))
            if status["stale"]
        ]

    run("refresh", "--source", source)
    run("merge-captures")
    assert get_stale_outputs() == []
    assert any(
        "Steel" in line for line in run("query", "sector_mean_return", "--merged")
    )

    bars = [
        {"index_name": "SPY", "trade_date": f"2024-01-0{n}", "close": n} for n in (2, 3)
    ]
    late_source = write_tables(tmp_path / "late", benchmark_history=bars)
    run("ingest", "benchmark_history", "--source", late_source)
    assert "50.000000" in "".join(
        run("sql", "SELECT max(benchmark_return) FROM event_windows;")
    )
    assert get_stale_outputs() == ["reports"]
    assert main(["show", "sectors_ranking", "--store", str(tmp_path / "store")]) == 1
    assert "event_windows changed since" in capsys.readouterr().err
    assert run("show", "sectors_ranking", "--stale")
    run("republish")
    assert get_stale_outputs() == [] and run("show", "sectors_ranking")


def test_query_writes_result_to_new_directory(spark, source, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "normalize_metrics", "--source", source, "--output", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "overflow") == [False, True]


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_uninitialized_store_reports_missing_table(spark, tmp_path, capsys):
    assert main(["study", "--store", str(tmp_path)]) == 1
    assert "no table" in capsys.readouterr().err
