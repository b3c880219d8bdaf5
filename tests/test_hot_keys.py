"""Test that joins stay balanced without AQE or broadcasts when a hot key holds half the rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import broadcast_limit, get_physical_plan, settings
from tests.compare import assert_matches_definition, assert_same_rows
from tickwake.catalog import get_all_queries
from tickwake.guidance.announcements import group_events_by_filing
from tickwake.jobs.announcements import screen_announcements
from tickwake.jobs.prices import screen_price_lines
from tickwake.operators import joins
from tickwake.operators.components import connected_components
from tickwake.plans.dataset import join_dataset
from tickwake.plans.study import build_study_metrics
from tickwake.quality.constraints import audit_bars, broken_constraints
from tickwake.quality.suspects import score_metric_outliers
from tickwake.sources.files import Overlay, conform_to_schema
from tickwake.sources.schemas import get_table_schema
from tickwake.streaming.announcements import (
    TIMELY_FILINGS_TABLE,
    events_and_filings,
    match_filings,
)

DATE_LITERAL = "DATE '2024-01-02'"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which every other row has ``key`` 0."""
    return spark.range(20_000).withColumn("key", F.expr("IF(id % 2 = 0, 0, id % 3000)"))


@pytest.fixture
def all_large(spark):
    """Treat every table as too large to broadcast or process in a single task."""
    with broadcast_limit(spark, -1), patch.object(joins, "ONE_TASK_BYTES", -1):
        yield


@pytest.fixture
def unevenness(spark, all_large):
    """Record the skew ratio (max / mean rows per partition) for each join key, with AQE disabled."""
    skew_by_key = {}

    def join_and_measure_skew(left, right, keys, how, nulls_match, join=joins._join):
        counts_df = (
            join(left, right, keys, "left", nulls_match)
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        skew_by_key[keys[0]] = max(partition_sizes) * 8 / sum(partition_sizes)
        return join(left, right, keys, how, nulls_match)

    spark_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 8,
    }
    with settings(spark, spark_conf), patch.object(
        joins, "_join", join_and_measure_skew
    ):
        yield skew_by_key


def make_table(df, table, *column_exprs):
    return conform_to_schema(
        df.selectExpr("id", *column_exprs), get_table_schema(table)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    left = spark.range(1500).selectExpr(
        "nullif(IF(id < 1200, id % 3, id), 1) AS key", "id"
    )
    right = spark.range(8).selectExpr(
        "array(0, NULL, 1300, 7)[id % 4] AS key", "id AS value"
    )
    join = joins.join_groups if nulls_match else type(left).join
    unsalted_df = join(left, right, ["key"], how)
    salted_df = joins.salted_join(
        left, right, ["key"], how, spread_by="id", nulls_match=nulls_match
    )
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


def test_event_grouping_handles_url_skew(rows, unevenness):
    documents_df = rows.selectExpr("id", "id AS event_id", "string(key) AS url")
    assert (
        group_events_by_filing(rows, documents_df).filter("group_id = 0").count()
        == 10_000
    )
    assert unevenness["url"] < 2 and unevenness["leader"] < 2


@pytest.mark.parametrize("inbox", ["price_inbox", "announcement_inbox"])
def test_inbox_validation_handles_ticker_skew(rows, unevenness, inbox):
    messages_df = rows.selectExpr(
        "id AS message_id", "key AS ticker", "key || ',,,,,,,' AS raw_line"
    )
    validate = screen_price_lines if inbox == "price_inbox" else screen_announcements
    validate(
        conform_to_schema(messages_df, get_table_schema(inbox)),
        rows.selectExpr("id", "string(id) AS ticker"),
    )
    assert unevenness["ticker"] < 2


def test_foreign_key_check_handles_company_skew(rows, unevenness):
    prices_df = conform_to_schema(
        rows.selectExpr("id", "key AS company_id"), get_table_schema("price_history")
    )
    tables = Overlay(
        None, {"price_history": prices_df, "companies": rows.filter("id > 0")}
    )
    violations_df = broken_constraints(tables, "price_history")
    assert violations_df.filter("rule = 'foreign_key'").count() == 10_000
    assert unevenness["company_id"] < 2


def test_outlier_scoring_handles_score_sector_and_company_skew(rows, unevenness):
    metrics_df = rows.selectExpr(
        "id AS metric_id",
        "key AS company_id",
        "string(key) AS ticker",
        "string(nullif(key % 50, 0)) AS sector",
        "'eps' AS metric_type",
        "1 AS fiscal_quarter",
        "DATE '2024-01-02' AS announcement_date",
        "decimal(NULL) AS prior_value",
        "decimal(sign(key) * id) AS new_value",
    )
    assert score_metric_outliers(metrics_df).filter("score = 0").count() >= 10_000
    assert max(unevenness[key] for key in ("score", "sector", "company_id")) < 2


@pytest.mark.parametrize(
    "many_rows, many_keys, salted",
    [(False, True, False), (True, False, False), (True, True, True)],
)
def test_join_is_salted_only_if_both_sides_are_large(
    spark, many_rows, many_keys, salted
):
    left = spark.range(4_000_000 if many_rows else 100).selectExpr(
        "id", "id % 2 AS key"
    )
    right = spark.range(4_000_000 if many_keys else 100).selectExpr("id AS key")
    assert (
        "_salt"
        in get_physical_plan(
            joins.join_large_lookup(left, right, ["key"], spread_by="id")
        )
    ) == salted


def test_study_metrics_handle_company_date_and_event_skew(rows, unevenness):
    date_expr = f"{DATE_LITERAL} AS announcement_date"
    events_df = make_table(rows, "guidance_events", "key AS company_id", date_expr)
    metrics_df = make_table(rows, "guidance_metrics", "key AS event_id")
    market_df = rows.selectExpr(
        "id AS company_id", date_expr, "false AS return_overflow", "id AS windows"
    )
    assert build_study_metrics(metrics_df, events_df, market_df).count() == 20_000
    assert unevenness["company_id"] < 2 and unevenness["event_id"] < 2


def test_dataset_join_handles_company_and_event_skew(rows, unevenness):
    tables = {
        "companies": make_table(rows, "companies"),
        "guidance_events": make_table(rows, "guidance_events", "key AS company_id"),
        "guidance_metrics": make_table(rows, "guidance_metrics", "key AS event_id"),
        "event_windows": make_table(rows, "event_windows", "id AS metric_id"),
    }
    assert join_dataset(Overlay(None, tables)).count() == 20_000
    assert unevenness["company_id"] < 2 and unevenness["event_id"] < 2


def test_bar_audit_handles_skew_from_duplicate_bars(rows, unevenness):
    bars_df = make_table(
        rows, "benchmark_history", "key AS index_name", f"{DATE_LITERAL} AS trade_date"
    )
    violations_df = audit_bars(
        Overlay(None, {"benchmark_history": bars_df}), "benchmark_history"
    )
    assert violations_df.filter("rule = 'repeated_bar'").count() == 20_000 - 1_501
    assert unevenness["index_name"] < 2


def test_streaming_filing_match_handles_event_skew(rows, unevenness, store):
    events_df = make_table(
        rows, "guidance_events", "id AS company_id", f"{DATE_LITERAL} AS created_at"
    )
    documents_df = make_table(
        rows, "source_documents", "key AS event_id", f"{DATE_LITERAL} AS retrieved_at"
    )
    snapshot = match_filings(
        store.snapshot(), events_and_filings(events_df, documents_df)
    )
    assert snapshot.read(TIMELY_FILINGS_TABLE).count() == 20_000
    assert unevenness["event_id"] < 2


def test_connected_components_handles_skew_from_giant_component(rows, unevenness):
    labels_df = connected_components(rows.selectExpr("0L", "id"), links_per_task=10_000)
    assert [size for _, size in labels_df.groupBy("leader").count().collect()] == [
        20_000
    ]
    assert unevenness["leader"] < 2


@pytest.mark.parametrize(
    "name",
    ["full_dataset", "revision_timeline", "metric_writeback", "stream_event_documents"],
)
def test_salting_preserves_query_results(spark, awkward_dir, all_large, name):
    assert_matches_definition(
        get_all_queries()[name](spark, awkward_dir), name, awkward_dir
    )
