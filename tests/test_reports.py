"""Test report labels, auxiliary datasets, pagination, sampling and exports."""

import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import broadcast_limit, frame, get_physical_plan, settings, values
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tickwake.domain import REVISION_TYPES
from tickwake.functions.labels import count_label, percent_label
from tickwake.plans.dataset import DATASET_COLUMNS, compute_dataset, distinct_figures
from tickwake.reports import detail, overview, queries, reactions
from tickwake.reports.filters import ReportFilter, RequestMatcher
from tickwake.reports.tabs import ANSWERS_TABLE, TAB_BUILDERS, stage_tabs
from tickwake.sources.store import Store
from tickwake.workspace import materialize


@pytest.fixture(scope="module")
def dataset(awkward):
    return materialize(compute_dataset(awkward))


@pytest.fixture(scope="module")
def tabs(spark, awkward, dataset, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("reports")))
    return stage_tabs(store.snapshot(), dataset, awkward.read("report_requests"))


@pytest.fixture(scope="module")
def requested_rows(awkward_dir):
    return run_sql_definition("requested_rows", awkward_dir)


def test_labels_round_half_to_even_and_preserve_sign(spark):
    labels = {
        "0.125": "0.12%",
        "0.135": "0.14%",
        "-0.001": "-0.00%",
        "1234.5": "1234.50%",
    }
    df = frame(spark, "id int, x decimal(10,6)", [{"x": x} for x in [*labels, None]])
    labels_df = df.orderBy("id").select(
        percent_label(F.col("x"), 2), count_label(F.lit(1234567))
    )
    assert labels_df.collect() == [
        (label, "1,234,567") for label in [*labels.values(), "N/A"]
    ]


def test_equal_means_tie_and_sectors_without_returns_rank_last(spark):
    returns = [
        ("b", "0.1"),
        *[("a", x) for x in ("0.3", "0", "0")],
        ("A", None),
        (None, "5"),
    ]
    rows = [{"sector": s, "window_days": 1, "abnormal_return": x} for s, x in returns]
    schema = "sector string, window_days int, abnormal_return decimal(10,6)"
    ranked_df = reactions.compute_sector_statistics(frame(spark, schema, rows))
    assert values(ranked_df, "position", "sector", "n", "median") == [
        (1, "a", 3, 0.0),
        (2, "b", 1, 0.1),
        (3, "A", 0, None),
    ]


def test_dataset_coverage_matches_sql_definition(awkward, dataset):
    coverage_df = overview.summarize_dataset_coverage(distinct_figures(dataset))
    assert_matches_definition(coverage_df, "revision_summary", awkward.root)


@pytest.mark.parametrize(
    "choice",
    [
        ReportFilter([], "", None, "all"),
        ReportFilter(["Steel", "Steel", ""]),
        ReportFilter(["steel"], revision_type="lowered"),
    ],
)
@pytest.mark.parametrize("limit", [-1, 10**7])
def test_filter_and_equivalent_request_return_same_rows(spark, dataset, choice, limit):
    expected = choice.apply(dataset).collect()
    assert expected
    with broadcast_limit(spark, limit):
        matched_df = RequestMatcher(choice.as_request(spark, "data")).match(dataset)
        assert_same_rows(matched_df.select(dataset.columns).collect(), expected)


def test_requests_are_matched_without_a_shuffle(spark, awkward, dataset):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = RequestMatcher(awkward.read("report_requests")).match(dataset)
        assert not re.search(
            "hashpartitioning.*any_sector", get_physical_plan(matched_df)
        )


def test_zero_window_days_is_a_valid_filter(dataset):
    assert set(values(ReportFilter(window_days=0).apply(dataset), "window_days")) == {0}


def test_overview_tab_builds_revision_mix_and_timeline(tabs, requested_rows):
    metrics = {
        (
            r["request_id"],
            f"{r['announcement_date']:%Y-%m}",
            r["revision_type"],
            r["metric_id"],
        )
        for r in requested_rows
        if r["tab"] == "overview" and r["revision_type"] is not None
    }
    timeline = tabs.read("overview_timeline").collect()
    assert {row[:3]: row.metric_count for row in timeline} == Counter(
        m[:3] for m in metrics
    )
    mix = tabs.read("overview_revision_mix").collect()
    assert {row[:2]: row.metric_count for row in mix} == Counter(
        m[0:3:2] for m in metrics
    )


def test_overview_and_sector_tabs_aggregate_before_fan_out(
    awkward, dataset, store, monkeypatch
):
    input_counts = []

    def match_and_count(matcher, df, tab=None, original_match=RequestMatcher.match):
        input_counts.append(df.count())
        return original_match(matcher, df, tab)

    monkeypatch.setattr(RequestMatcher, "match", match_and_count)
    unique_ids = {
        name: F.col(name) * 10 + F.col("twin") for name in ("event_id", "metric_id")
    }
    scaled_df = dataset.withColumn("twin", F.explode(F.lit([*range(10)]))).withColumns(
        {**unique_ids, "ticker": F.concat_ws("-", "ticker", "twin")}
    )
    stage_args = awkward.read("report_requests"), ["overview", "sectors"]
    baseline, scaled = (
        stage_tabs(store.snapshot(), df, *stage_args)
        .read("overview_headlines")
        .collect()
        for df in (dataset, scaled_df)
    )
    assert sorted(input_counts[:3]) == sorted(input_counts[3:])
    assert_same_rows(
        scaled, [(n, 10 * a, 10 * b, *ratios) for n, a, b, *ratios in baseline]
    )


def test_revisions_tab_builds_box_plots_for_all_metrics_and_windows(tabs, awkward_dir):
    expected = [
        row
        for row in run_sql_definition("request_boxes", awkward_dir)
        if row.pop("tab") == "revisions"
    ]
    assert_same_rows(
        tabs.read("revisions_boxes").collect(), [row.values() for row in expected]
    )


def test_sectors_tab_pivots_mean_returns_by_revision_type(tabs, requested_rows):
    grid = defaultdict(lambda: defaultdict(list))
    for r in requested_rows:
        is_selected = r["tab"] == "sectors" and r["window_days"] == r["chosen_window"]
        if is_selected and None not in (r["sector"], r["revision_type"]):
            grid[r["request_id"], r["sector"]][r["revision_type"]].append(
                r["abnormal_return"]
            )

    def compute_mean(returns):
        non_null = [value for value in returns if value is not None]
        return fmean(non_null) if non_null else None if returns else 0.0

    expected = [
        (*key, *(compute_mean(row[t]) for t in REVISION_TYPES))
        for key, row in grid.items()
    ]
    assert_same_rows(tabs.read("sectors_grid").collect(), expected)


@pytest.mark.parametrize("tab", TAB_BUILDERS)
def test_requests_without_data_are_reported(tabs, awkward, tab):
    all_ids = set(
        values(
            awkward.read("report_requests").filter(F.col("tab") == tab), "request_id"
        )
    )
    matched_ids = {
        row["request_id"]
        for row in run_sql_definition(f"report_{tab}_tab", awkward.root)
    }
    assert matched_ids and all_ids - matched_ids
    unmatched_df = tabs.read(ANSWERS_TABLE).filter(
        f"tab = '{tab}' AND status IN ('no_rows', 'empty_chart')"
    )
    assert set(values(unmatched_df, "request_id")) == all_ids - matched_ids


def test_only_ok_and_empty_chart_requests_have_box_plots(tabs):
    status_df = tabs.read(ANSWERS_TABLE).join(
        tabs.read("revisions_boxes"), "request_id", "left_semi"
    )
    assert set(values(status_df, "status")) == {"ok", "empty_chart"}


def test_restaging_one_tab_preserves_answers_for_other_tabs(awkward, dataset, tabs):
    restaged = stage_tabs(tabs, dataset, awkward.read("report_requests"), ["data"])
    assert_matches_definition(
        restaged.read(ANSWERS_TABLE).drop("tab"), "report_request_answers", awkward.root
    )


def test_single_page_for_multiple_requests_avoids_full_sort(
    awkward, dataset, monkeypatch
):
    args = (
        dataset,
        awkward.read("report_requests").filter("tab = 'data'"),
        [],
        "sector",
        True,
    )
    expected = detail.browse_details(*args).filter("page = 12").collect()
    assert len({row.request_id for row in expected}) > 1
    monkeypatch.setattr("tickwake.operators.selection._SAMPLE_ROWS", 256)
    monkeypatch.delattr(detail, "sort_for_files")
    assert_same_rows(detail.browse_details(*args, page=12).collect(), expected)


def test_single_page_matches_same_page_of_full_result(spark, dataset):
    request_df = ReportFilter(["Steel"]).as_request(spark, "data")
    args = (dataset, request_df, ["window_days = 1"], "ticker")
    second_page = detail.browse_details(*args, size=7).filter("page = 2").collect()
    assert sorted(row.position for row in second_page) == list(range(8, 15))
    assert_same_rows(
        detail.browse_details(*args, page=2, size=7).collect(), second_page
    )


def test_shallow_and_deep_pagination_returns_each_row_once(spark):
    df = spark.range(14_000).selectExpr(
        "nullif(id % 7, 3) AS rough", "id % 5000 AS fine"
    )
    pages = [
        detail.paginate_details(df, "rough", True, page, 6_000) for page in (1, 2, 3, 4)
    ]
    actual = [
        row for page in pages for row in values(page, "position", "rough", "fine")
    ]
    expected = sorted(
        df.collect(), key=lambda r: (r.rough is None, -(r.rough or 0), r.fine)
    )
    assert actual == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]
    with pytest.raises(ValueError, match="cannot sort by"):
        detail.paginate_details(df, "colour")


def test_export_is_globally_sorted_in_filename_order(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "export"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = queries.sorted_dataset_export(spark, awkward_dir, str(output_dir))
    assert_matches_definition(df, "sorted_dataset_export", awkward_dir)
    files = [pq.read_table(file) for file in sorted(output_dir.glob("*.parquet"))]
    assert len(files) > 1 and {tuple(file.column_names) for file in files} == {
        DATASET_COLUMNS
    }
    written = [
        (row["metric_id"], row["window_days"])
        for file in files
        for row in file.to_pylist()
    ]
    assert written == [
        row[1:] for row in values(df, "position", "metric_id", "window_days")
    ]


def test_scatter_sample_is_stratified_representative_and_deterministic(
    spark, sample_dir
):
    sample = queries.scatter_sample(spark, sample_dir).collect()
    points = run_sql_definition("magnitude_points", sample_dir)
    assert {row[:-1] for row in sample} < {tuple(point.values()) for point in points}
    for revision_type, size in Counter(
        point["revision_type"] for point in points
    ).items():
        stratum = [row for row in sample if row.revision_type == revision_type]
        assert len(set(stratum)) == len(stratum) == min(size, 500)
        assert {row.stratum_size for row in stratum} == {size}
        for column in ("metric_id", "pct_change", "abnormal_return"):
            population = sorted(
                p[column] for p in points if p["revision_type"] == revision_type
            )
            for threshold in population[::10]:
                ecdf = fmean(row[column] <= threshold for row in stratum)
                assert ecdf == pytest.approx(
                    fmean(x <= threshold for x in population), abs=0.06
                )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert set(queries.scatter_sample(spark, sample_dir).collect()) == set(sample)
