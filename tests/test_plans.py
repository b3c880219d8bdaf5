"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import get_physical_plan, settings
from tickwake.catalog import get_all_queries
from tickwake.guidance.announcements import with_documents
from tickwake.plans.dataset import compute_dataset, event_returns
from tickwake.quality.constraints import audit_bars
from tickwake.sources.files import Overlay, SourceFolder

QUERIES = get_all_queries()

# Simulate large tables: disable auto-broadcast and lower the skew threshold so hot keys exceed it.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def find_table_scans(plan: str, table: str) -> list[str]:
    return [block for block in plan.split("\n\n") if f"/{table}.parquet" in block]


@pytest.mark.parametrize(
    "name",
    [
        "full_dataset",
        "reaction_cube",
        "benchmark_returns",
        "price_range_join",
        "market_model_returns",
        "sector_peer_reaction",
        "overlapping_events",
        "constraint_violations",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_event_study_uses_one_pruned_price_scan_and_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["market_cap_reaction"](spark, sample_dir))
    (price_scan,) = find_table_scans(plan, "price_history")
    assert (
        "struct<id:bigint,company_id:bigint,trade_date:date,close:decimal(12,4)>"
        in price_scan
    )
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "EqualTo(index_name,SPY)" in find_table_scans(plan, "benchmark_history")[0]


@pytest.mark.parametrize(
    "name, scans", [("constraint_violations", 3), ("event_time_curve", 1)]
)
def test_plan_has_no_redundant_price_scans(spark, sample_dir, name, scans):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            len(
                find_table_scans(
                    get_physical_plan(QUERIES[name](spark, sample_dir)), "price_history"
                )
            )
            == scans
        )


def test_series_slice_pushes_down_company_and_date_filters(spark, sample_dir):
    (price_scan,) = find_table_scans(
        get_physical_plan(QUERIES["series_slice"](spark, sample_dir)), "price_history"
    )
    assert (
        "EqualTo(company_id," in price_scan
        and "GreaterThanOrEqual(trade_date," in price_scan
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_movers"](spark, sample_dir)
    )


@pytest.fixture
def with_hot_key(spark, sample_dir):
    """Yield a factory that skews a sample table by adding 100,000 copies of one row."""
    source = SourceFolder(spark, sample_dir)

    def add_hot_key(table: str) -> Overlay:
        df = source.read(table)
        template = df.filter("id = 1000").first().asDict()
        duplicates_df = spark.range(
            10**6, 10**6 + 100_000, numPartitions=8
        ).withColumns(
            {
                name: F.lit(template[name]).cast(dtype)
                for name, dtype in df.drop("id").dtypes
            }
        )
        return Overlay(source, {table: df.unionByName(duplicates_df)})

    with settings(spark, LARGE_TABLE_CONF):
        yield add_hot_key


def assert_uses_skew_join(df):
    digest_df = df.agg(F.max(F.xxhash64(*df.columns)))
    digest_df.collect()
    assert "skew=true" in get_physical_plan(digest_df)


@pytest.mark.parametrize("table", ["guidance_events", "guidance_metrics"])
def test_event_study_uses_skew_join_even_when_aggregating_on_hot_key(
    with_hot_key, table
):
    assert_uses_skew_join(event_returns(compute_dataset(with_hot_key(table), [1]), 1))


def test_announcement_with_many_filings_triggers_skew_join(with_hot_key):
    source = with_hot_key("source_documents")
    joined_df = with_documents(
        source.read("guidance_events"), source.read("source_documents")
    )
    assert_uses_skew_join(joined_df)


def test_bar_with_many_versions_triggers_skew_join(with_hot_key):
    assert_uses_skew_join(audit_bars(with_hot_key("price_history"), "price_history"))
