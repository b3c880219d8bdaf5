"""Large-table code paths shuffle only the necessary rows and match the small-table results."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import broadcast_limit, frame, settings, values
from tests.compare import assert_same_rows
from tickwake.domain import DEFAULT_RULES
from tickwake.jobs import event_study, load, prices
from tickwake.jobs.captures import merge_captures
from tickwake.jobs.compaction import compact_months
from tickwake.jobs.rewrite import plan_rewrite
from tickwake.jobs.schema import compact_tables, with_store_tables
from tickwake.operators import joins
from tickwake.operators.repeats import split_possible_duplicates
from tickwake.quality.constraints import audit_bars
from tickwake.reports.detail import (
    DETAIL_COLUMNS,
    get_detail_rows,
    get_all_window_details,
)
from tickwake.sources.files import Overlay, SourceFolder, conform_to_schema
from tickwake.sources.ids import split_by_block_checksum, find_unstored_ids
from tickwake.sources.layouts import (
    BUCKETS_SETTING,
    MONTH_COLUMN,
    SUPERSEDED,
    UNPLACED,
    split_scan_by_month,
)
from tickwake.sources.schemas import get_table_schema
from tickwake.sources.store import Append, Snapshot
from tickwake.streaming.prices import upsert_bars

PRICES_TABLE = "price_history"
BARS, CORRECTED = 10_000, 100


@pytest.fixture(autouse=True)
def all_large(spark):
    """Treat every table as large by disabling the broadcast and single-task thresholds."""
    with broadcast_limit(spark, -1), patch.object(joins, "ONE_TASK_BYTES", -1):
        yield


@pytest.fixture
def bars(spark):
    """Return 50 days of bars for 200 companies, plus higher-id corrections of the first bars."""
    df = spark.range(BARS + CORRECTED, numPartitions=2).selectExpr(
        "id",
        f"id % {BARS} DIV 50 AS company_id",
        "DATE '2024-01-01' + int(id % 50) AS trade_date",
        "id + 1 AS close",
    )
    return conform_to_schema(df, get_table_schema(PRICES_TABLE))


def count_shuffled_rows(df) -> int:
    """Return the number of rows shuffled to compute all columns of ``df``."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        digest_df = df.agg(F.max(F.xxhash64(*df.columns)), F.count("*"))
        digest_df.collect()
    return sum_shuffle_records(digest_df._jdf.queryExecution().executedPlan())


def test_duplicate_keys_are_never_classified_as_unique(spark):
    counts = {
        None: 2,
        -(2**63): 2,
        -1: 4,
        1: 1,
        63: 2,
        64: 3,
        65: 1,
        200: 1,
        2**63 - 1: 5,
    }
    keys = [
        (name, n)
        for name in ("a", None)
        for n, count in counts.items()
        for _ in range(count)
    ]
    df = frame(
        spark, "name string, n bigint", [{"name": name, "n": n} for name, n in keys]
    )
    candidates, unique = (
        part.collect() for part in split_possible_duplicates(df, ["name", "n"])
    )
    assert_same_rows(candidates + unique, df.collect())
    assert {counts[n] for _, n in unique} == {1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by, nulls_match", [("id", False), (None, True)])
def test_selective_join_matches_regular_join(spark, how, spread_by, nulls_match):
    left = spark.range(1500).selectExpr(
        "nullif(IF(id < 600, id % 3, id), 1) AS key", "id"
    )
    right = spark.range(8).selectExpr(
        "array(0, NULL, 1300, 7)[id % 4] AS key", "id AS value"
    )
    expected_df = (joins.join_groups if nulls_match else type(left).join)(
        left, right, ["key"], how
    )
    actual_df = joins.selective_join(
        left, right, ["key"], how, spread_by=spread_by, nulls_match=nulls_match
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_superseded_bars_are_found_without_full_shuffle(bars):
    partitioned_df = prices.assign_bar_partitions(bars)
    assert values(
        partitioned_df.filter(F.col(MONTH_COLUMN) == SUPERSEDED), "id"
    ) == list(range(CORRECTED))
    assert partitioned_df.count() == BARS + CORRECTED
    assert count_shuffled_rows(partitioned_df) < BARS / 10


def test_block_checksums_limit_comparison_to_changed_blocks(bars):
    changed_df = bars.withColumn("volume", F.expr("IF(id = 70, 1, volume)"))
    stored_df = changed_df.filter("id < 8010 AND id != 500")
    candidates_df, stored_subset_df, new_df = split_by_block_checksum(
        PRICES_TABLE, bars, stored_df, bars.filter("id = 9000")
    )
    unstored = dict(
        find_unstored_ids(PRICES_TABLE, candidates_df, stored_subset_df).collect()
    )
    assert sorted([*unstored, *values(new_df, "id")]) == [
        70,
        500,
        *range(8010, BARS + CORRECTED),
    ]
    assert [n for n, id_exists in unstored.items() if id_exists] == [
        70
    ] and 9000 in unstored
    assert candidates_df.count() + stored_subset_df.count() < BARS / 10


@pytest.fixture
def dealt_rows(bars, monkeypatch):
    """Record the shuffled row count of each month-partitioned write. Treat all files as large."""
    counts, original_hint = [], type(bars).hint

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(bars), "hint", hint_spy)
    monkeypatch.setattr("tickwake.sources.store._LEAST_FILE_BYTES", 0)
    return counts


def test_compaction_shuffles_only_bars_that_may_change_partition(
    bars, store, dealt_rows
):
    is_late = F.expr(f"id >= {BARS - 10}")
    initial = store.snapshot().stage(Append(PRICES_TABLE, bars.filter(~is_late)))
    initial.stage(
        Append(
            PRICES_TABLE, bars.filter(is_late).withColumn(MONTH_COLUMN, F.lit(UNPLACED))
        )
    ).publish()
    compacted_df = compact_tables(store).read(PRICES_TABLE, notes=True)
    assert_same_rows(
        compacted_df.collect(), prices.assign_bar_partitions(bars).collect()
    )
    assert dealt_rows[-1] < BARS / 10


def test_rewrite_does_not_shuffle_unchanged_rows(spark, store, dealt_rows):
    table = "event_windows"
    df = spark.range(BARS).selectExpr(
        "id", "0 AS window_days", f"int(id % 3) AS {MONTH_COLUMN}"
    )
    initial = store.snapshot().stage(Append(table, df))
    old_df = df.filter("id < 10")
    new_df = old_df.filter("id > 0").withColumn("window_days", F.lit(1))
    rewritten = initial.stage(plan_rewrite(initial, table, "id", old_df, new_df).change)
    expected_df = df.filter("id >= 10").union(new_df)
    assert_same_rows(rewritten.read(table, notes=True).collect(), expected_df.collect())
    assert dealt_rows[-1] < BARS / 10


def test_merge_captures_shuffles_only_metrics_of_duplicate_events(
    spark, store, monkeypatch
):
    def build_table(name, column):
        return conform_to_schema(
            spark.range(BARS + CORRECTED).selectExpr("id", column),
            get_table_schema(name),
        )

    columns = {
        "guidance_events": f"id % {BARS} AS company_id",
        "guidance_metrics": "id AS event_id",
        "source_documents": "id AS event_id",
    }
    staged_tables = {}

    def fake_stage(snapshot, *changes):
        staged_tables.update({change.table: change.rows for change in changes})
        return snapshot

    monkeypatch.setattr(Snapshot, "stage", fake_stage)
    merge_captures(
        Overlay(None, {name: build_table(name, columns[name]) for name in columns}),
        store,
    )
    metrics_df = staged_tables["merged_guidance_metrics"]
    assert values(metrics_df, "id", "event_id") == [(n, n) for n in range(BARS)]
    assert count_shuffled_rows(metrics_df) < BARS / 5


def test_large_month_partitions_are_compacted_in_slices(
    bars, store, dealt_rows, monkeypatch
):
    monkeypatch.setattr("tickwake.sources.layouts._SORTED_BYTES", 1)
    monkeypatch.setattr("tickwake.sources.layouts._MOST_SLICES", 3)
    initial = store.snapshot().stage(Append(PRICES_TABLE, bars.filter(f"id < {BARS}")))
    initial.stage(Append(PRICES_TABLE, bars.filter(f"id >= {BARS}"))).publish()
    slices = split_scan_by_month(initial.read(PRICES_TABLE, notes=True))
    assert [slice_df.count() for slice_df in slices] == [31 * 200, 19 * 200, 0]
    compacted_df = compact_months(store).read(PRICES_TABLE, notes=True)
    assert_same_rows(
        compacted_df.collect(), prices.assign_bar_partitions(bars).collect()
    )
    assert dealt_rows[-1] < BARS / 10


def test_all_table_layouts_use_zstd_compression(bars, store, tmp_path):
    store.snapshot().stage(
        *(Append(table, bars) for table in (PRICES_TABLE, "event_windows", "other"))
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.fixture
def announced(spark, bars, store):
    """Return a staged, unbucketed snapshot with ten announcements per company."""
    df = spark.range(2000).selectExpr(
        "id",
        "id AS event_id",
        "id % 200 AS company_id",
        "DATE '2024-01-01' + int(id DIV 200) AS announcement_date",
    )
    tables = {"guidance_events": df, "guidance_metrics": df, PRICES_TABLE: bars}
    with settings(spark, {BUCKETS_SETTING: 0}):
        return with_store_tables(store.snapshot()).stage(
            *map(Append, tables, tables.values())
        )


def test_partial_study_fetches_only_affected_windows(announced, monkeypatch):
    fetched = {}

    def plan_rewrite_spy(snapshot, table, key, old, new):
        fetched[table] = old
        return plan_rewrite(snapshot, table, key, old, new)

    monkeypatch.setattr(event_study, "plan_rewrite", plan_rewrite_spy)
    staged = event_study.stage_full_study(announced)
    event_study.stage_partial_study(
        staged, [staged.read("guidance_events").filter("id < 10")]
    )
    assert values(fetched["event_windows"], "metric_id") == sorted([*range(10)] * 5)
    assert count_shuffled_rows(fetched["event_windows"]) < 1000


@pytest.fixture
def source(spark, bars, empty_dir):
    """Return a source with the bars and every company but the last. Other tables are empty."""
    companies_df = spark.range(199).selectExpr("id", "id AS ticker", "id AS name")
    tables = {
        PRICES_TABLE: bars,
        "companies": conform_to_schema(companies_df, get_table_schema("companies")),
    }
    return Overlay(SourceFolder(spark, empty_dir), tables)


def test_validation_does_not_shuffle_valid_bars(source, store):
    valid_df, rejected_df = load._validate_tables(
        source, with_store_tables(store.snapshot())
    )[PRICES_TABLE]
    assert values(rejected_df, "id") == list(range(BARS - 50, BARS))
    assert values(valid_df, "id") == [*range(BARS - 50), *range(BARS, BARS + CORRECTED)]
    assert count_shuffled_rows(valid_df) < BARS / 10


def test_load_does_not_shuffle_metrics(spark, source, store, dealt_rows):
    df = spark.range(BARS).selectExpr(
        "id",
        "0 AS event_id",
        "0 AS company_id",
        "'eps' AS metric_type",
        "DATE '2024-01-02' AS announcement_date",
    )
    row_counts = {"guidance_events": 1, "guidance_metrics": BARS, PRICES_TABLE: 0}
    tables = {
        name: conform_to_schema(df.filter(f"id < {n}"), get_table_schema(name))
        for name, n in row_counts.items()
    }
    loaded_df = load.load_tables(Overlay(source, tables), store).read(
        "guidance_metrics", notes=True
    )
    assert_same_rows(
        loaded_df.drop(MONTH_COLUMN).collect(), tables["guidance_metrics"].collect()
    )
    assert sum(dealt_rows) == 1


def test_full_detail_table_is_shuffled_at_metric_grain(spark):
    metric_columns = [
        f"nullif(id % {BARS} DIV 5, 3) AS {name}" for name in DETAIL_COLUMNS[:-2]
    ]
    dataset = spark.range(BARS + CORRECTED).selectExpr(
        *metric_columns,
        "nullif(id % 4, 0) * 0.00005 AS abnormal_return",
        "nullif(id % 5, 0) window_days",
    )
    assert_same_rows(
        get_all_window_details(dataset).collect(), get_detail_rows(dataset).collect()
    )
    assert count_shuffled_rows(get_all_window_details(dataset)) < BARS / 4


def test_validation_compares_only_possibly_stored_or_duplicate_rows(
    bars, store, monkeypatch
):
    compared_counts = []

    def materialize_spy(df, materialize=load.materialize):
        compared_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(load, "materialize", materialize_spy)
    batch_df = bars.union(bars.filter("id IN (5, 101, 7000)"))
    _, new_df = load.validate_incoming_rows(
        store.snapshot(), PRICES_TABLE, batch_df, bars.filter("id < 100")
    )
    assert_same_rows(new_df.collect(), bars.filter("id >= 100").collect())
    assert 0 < sum(compared_counts) < BARS / 10


def test_audit_groups_only_possible_duplicate_ids_and_dates(bars, source):
    source_with_duplicate = Overlay(
        source, {PRICES_TABLE: bars.union(bars.filter("id = 700"))}
    )
    violations_df = audit_bars(source_with_duplicate, PRICES_TABLE)
    assert values(violations_df, "row_id", "rule") == [
        *((n, "repeated_bar") for n in range(CORRECTED)),
        (700, "unique"),
        *((n, "foreign_key") for n in range(BARS - 50, BARS)),
    ]
    assert count_shuffled_rows(violations_df) < BARS / 5


def test_unbucketed_study_does_not_shuffle_individual_bars(announced):
    subset = {
        n: announced.read(n).filter("id < 10")
        for n in ("guidance_events", "guidance_metrics")
    }
    tables = Overlay(announced, subset)
    actual_df = event_study.build_study_plan(announced, tables, DEFAULT_RULES)
    with patch.object(joins, "ONE_TASK_BYTES", 2**40):
        expected_df = event_study.build_study_plan(announced, tables, DEFAULT_RULES)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert count_shuffled_rows(actual_df) < BARS / 5


def test_get_bars_with_actions_groups_only_bars_with_multiple_versions(bars, store):
    annotated_df = bars.withColumn(
        "_message_id", F.expr(f"IF(id >= {BARS - 10}, id, NULL)")
    )
    with settings(store.spark, {BUCKETS_SETTING: 0}):
        result_df = prices.get_bars_with_actions(
            store.snapshot().stage(Append(PRICES_TABLE, annotated_df))
        )
    actions = (
        ["kept"] * (BARS - CORRECTED - 10) + ["inserted"] * 10 + ["updated"] * CORRECTED
    )
    assert values(result_df, "close", "action") == list(
        enumerate(actions, start=CORRECTED + 1)
    )
    assert count_shuffled_rows(result_df) < BARS / 10


def test_upsert_groups_only_bars_with_multiple_versions(bars, store, monkeypatch):
    monkeypatch.setattr(Snapshot, "stage", lambda _, change: change.rows)
    latest_df = upsert_bars(store.snapshot(), bars)
    versions = [1] * (BARS - CORRECTED) + [2] * CORRECTED
    assert values(latest_df, "id", "versions") == list(
        enumerate(versions, start=CORRECTED)
    )
    assert count_shuffled_rows(latest_df) < BARS / 10


def test_window_totals_detect_duplicates_without_full_shuffle(spark):
    df = spark.range(BARS + CORRECTED).selectExpr(
        f"nullif(id % {BARS} - 70, 7) AS metric_id",
        "1 AS window_days",
        "0.5 AS stock_return",
    )
    totals_df = event_study.window_totals(
        conform_to_schema(df, get_table_schema("event_windows"))
    )
    assert totals_df.collect() == [(1, BARS + CORRECTED, BARS - 1, 0, 5050, None, None)]
    assert count_shuffled_rows(totals_df) < BARS / 10
