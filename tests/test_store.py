"""Tests for store publishing, upserts and failure handling."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, get_physical_plan, settings, values
from tickwake.jobs.schema import compact_tables
from tickwake.sources.layouts import BUCKETS_SETTING, LAYOUTS
from tickwake.sources.manifests import ConcurrentPublish
from tickwake.sources.store import Append, MissingTable, Replace, Store, Upsert


@pytest.fixture
def pairs(spark):
    def build_df(*rows):
        return frame(
            spark, "key string, value int", [{"key": k, "value": v} for k, v in rows]
        )

    return build_df


@pytest.fixture
def bars(spark):
    def build_df(*rows):
        return frame(
            spark, "price_history", [{"id": n, "trade_date": day} for n, day in rows]
        )

    return build_df


def content(store, table="t"):
    return values(store.snapshot().read(table), "key", "value")


def test_staged_tables_are_published_atomically(store, pairs):
    staged = store.snapshot().stage(
        Replace("t", pairs(("a", 1))), Replace("u", pairs(("b", 2)))
    )
    assert staged.read("t").count() == 1
    with pytest.raises(MissingTable):
        store.snapshot().read("t")
    staged.publish()
    assert (content(store), content(store, "u")) == ([("a", 1)], [("b", 2)])


def test_failed_write_leaves_published_tables_unchanged(store, pairs):
    published = store.snapshot().stage(Replace("t", pairs(("a", 1)))).publish()
    failing_df = pairs(("b", 2)).withColumn(
        "value", F.raise_error(F.lit("disk full")).cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        published.stage(
            Upsert("t", pairs(("a", 5)), ["key"]), Replace("u", failing_df)
        ).publish()
    assert content(store) == [("a", 1)] and "u" not in store.snapshot()


def test_upserts_appends_and_deletes_apply_in_order(store, pairs):
    changes = [
        Append("t", pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 0))),
        Upsert("t", pairs(("a", 5), ("c", 6), (None, 7)), ["key"]),
        Append("t", pairs(("a", 8))),
        Upsert("t", pairs(("c", 9)), ["key"], covering=pairs(("b", 0), ("c", 0))),
    ]
    for change in changes:
        store.snapshot().stage(change).publish()
    expected = [(None, 7), ("a", 5), ("a", 8), ("c", 9), ("d", 0)]
    assert content(store) == expected
    assert (
        len(store.snapshot().merge_increments("t").publish().tables["t"].folders) == 2
    )
    assert content(store) == expected
    assert len(compact_tables(store).tables["t"].folders) == 1
    assert content(store) == expected


def test_metadata_columns_are_hidden_and_survive_merge_and_compaction(store, pairs):
    annotated_df = pairs(("b", 3)).withColumn("_why", F.lit("late"))
    initial = store.snapshot().stage(Replace("t", pairs(("a", 1), ("b", 2))))
    initial.stage(Upsert("t", annotated_df, ["key"])).merge_increments("t").publish()
    compacted = compact_tables(store)
    assert compacted.read("t").columns == ["key", "value"]
    assert values(compacted.read("t", notes=True), "key", "_why") == [
        ("a", None),
        ("b", "late"),
    ]


def test_bars_are_read_and_replaced_by_month_partition(store, bars):
    january, february = 2024 * 12, 2024 * 12 + 1
    snapshot = store.snapshot().stage(
        Append("price_history", bars((1, "2024-01-31"), (2, None)))
    )
    snapshot = snapshot.stage(Append("price_history", bars((3, "2024-02-01"))))
    assert values(snapshot.read("price_history", [january]), "id") == [1]
    replaced = snapshot.stage(
        Replace("price_history", bars((7, "2024-02-09")), [february])
    )
    assert values(replaced.read("price_history"), "id") == [1, 2, 7]
    assert len(replaced.tables["price_history"].folders) == 2
    assert replaced.highest_id("price_history") == 7


def test_read_prunes_month_partitions(store, bars, capsys):
    df = bars((1, "2024-01-31"), (2, "2024-02-01"))
    snapshot = store.snapshot().stage(Append("price_history", df))
    snapshot.read("price_history", [2024 * 12]).explain()
    assert re.search(
        rf"PartitionFilters: \[[^]]*_month#\d+ = {2024 * 12}", capsys.readouterr().out
    )
    assert snapshot.read("price_history", []).isEmpty()


def test_highest_id_is_computed_from_data_not_manifest(store, bars):
    df = bars((1, "2024-01-31"), (9, "2024-02-01"))
    snapshot = store.snapshot().stage(Append("price_history", df)).publish()
    manifest_entry = json.loads(store.log.read(1))["tables"]["price_history"]
    assert not {"months", "highest_id"} & manifest_entry.keys()
    assert [snapshot.highest_id("price_history", min_id) for min_id in (5, 20)] == [
        9,
        20,
    ]
    replaced = snapshot.stage(Replace("price_history", bars(), [2024 * 12 + 1]))
    assert replaced.highest_id("price_history") == 1
    assert values(
        replaced.merge_increments("price_history").read("price_history"), "id"
    ) == [1]


def test_bucketed_tables_aggregate_without_shuffle_and_leave_no_catalog_entry(
    spark, tmp_path
):
    rows = [{"company_id": n % 5, "trade_date": f"2024-01-{n}"} for n in range(10, 30)]
    change = Append("price_history", frame(spark, "price_history", rows))
    appended = Store(spark, str(tmp_path / "Ann's store 100%")).snapshot().stage(change)
    with settings(spark, {BUCKETS_SETTING: 3}):
        appended = appended.stage(change).publish()
        compacted = compact_tables(appended.store)
    for snapshot, num_buckets in ((appended, 2), (compacted, 3)):
        counts = (
            snapshot.read("price_history", notes=True)
            .groupBy("company_id", "_month")
            .count()
        )
        assert [row["count"] for row in counts.collect()] == [8] * 5
        assert "Exchange" not in get_physical_plan(counts)
        assert snapshot.tables["price_history"].buckets == num_buckets
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucket_count_scales_with_row_count_unless_configured(spark):
    layout = LAYOUTS["price_history"]
    cores = spark.sparkContext.defaultParallelism
    row_counts = [None, 0, 100_000, cores * 2**20, 2**40, 2**50]
    with settings(spark, {BUCKETS_SETTING: ""}):
        bucket_counts = [layout.buckets(spark, row_count) for row_count in row_counts]
    assert bucket_counts == [cores, 2, 2, max(cores, 2), 2**15, 100_000]
    with settings(spark, {BUCKETS_SETTING: 0}):
        assert {layout.buckets(spark, row_count) for row_count in row_counts} == {0}


def test_empty_increment_leaves_table_unchanged(store, pairs):
    initial = store.snapshot().stage(Replace("t", pairs(("a", 1))))
    updated = initial.stage(Append("t", pairs())).stage(
        Upsert("t", pairs(), ["key"], pairs())
    )
    assert updated.tables == initial.tables


def test_snapshot_is_isolated_from_later_writes(store, pairs):
    initial = store.snapshot().stage(Replace("t", pairs(("a", 1)))).publish()
    initial.stage(Replace("t", pairs(("a", 2)))).publish().emptied().publish()
    assert values(initial.read("t"), "value") == [1]


def test_upsert_into_linked_table_leaves_source_unchanged(
    spark, store, pairs, tmp_path
):
    df = pairs(("a", 1), ("b", 2))
    source_path = str(tmp_path / "source")
    df.write.parquet(source_path)
    linked = store.snapshot().create("t", df.schema, source_path)
    linked.stage(Upsert("t", pairs(("a", 3)), ["key"])).publish()
    assert content(store) == [("a", 3), ("b", 2)]
    assert values(spark.read.parquet(source_path), "value") == [1, 2]


def test_concurrent_publish_rejects_second_writer(store, pairs):
    first, second = (
        store.snapshot().stage(Replace("t", pairs(("a", n)))) for n in (1, 2)
    )
    first.publish()
    with pytest.raises(ConcurrentPublish):
        second.publish()
    assert content(store) == [("a", 1)]


def test_snapshot_uses_latest_manifest(store):
    for version in range(10):
        assert store.snapshot().version == version
        store.snapshot().publish()


def test_stage_rejects_changed_upsert_key_and_duplicate_table(store, pairs):
    df = pairs(("a", 1))
    upserted = store.snapshot().stage(Replace("t", df)).stage(Upsert("t", df, ["key"]))
    with pytest.raises(ValueError, match="upserted by"):
        upserted.stage(Upsert("t", df, ["value"]))
    with pytest.raises(ValueError, match="only once"):
        upserted.stage(Append("t", df), Append("t", df))


def test_store_path_can_contain_spaces(spark, pairs, tmp_path):
    store = Store(spark, str(tmp_path / "my store 100%"))
    store.snapshot().stage(Replace("t", pairs(("a", 1)))).publish()
    assert content(store) == [("a", 1)]
