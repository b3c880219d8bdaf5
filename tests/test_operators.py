"""Test the generic operators against plain Python references, using multi-partition input."""

import statistics
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import broadcast_limit, frame, get_physical_plan, settings, values
from tickwake.functions.arithmetic import (
    mean_from_moments,
    moment_sums,
    stddev_from_moments,
)
from tickwake.operators.asof import surrounding_bars
from tickwake.operators.buckets import equal_width_buckets
from tickwake.operators.components import connected_components
from tickwake.operators.joins import materialize_lookup, prefilter_by_keys
from tickwake.operators.ordered_files import read_in_order, sort_for_files
from tickwake.operators.quantiles import exact_quantiles, value_ranks
from tickwake.operators.ranking import top_rows
from tickwake.operators.runs import find_runs
from tickwake.operators.versions import generate_ids


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_surrounding_bars_match_linear_search(spark):
    rng = Random(1)
    calendar = [date(1969, 12, 1) + timedelta(days=n) for n in range(60)]
    trade_dates = {
        "a": sorted(rng.sample(calendar[5:55], 20)),
        "b": calendar[30:31],
        "c": [],
    }
    bars = [
        {"series": s, "trade_date": day} for s in trade_dates for day in trade_dates[s]
    ]
    days = [{"series": s, "day": day} for s in trade_dates for day in calendar * 2]
    actual = surrounding_bars(
        frame(spark, "series string, day date", days),
        frame(spark, "series string, trade_date date", bars),
        "series",
        ahead=3,
        behind=2,
        day="day",
    ).collect()
    assert len(actual) == len(trade_dates) * len(calendar)
    for row in actual:
        dates = trade_dates[row.series]
        assert [bar.trade_date for bar in row.ahead] == [
            d for d in dates if d >= row.day
        ][:3]
        assert [bar.trade_date for bar in row.behind] == [
            d for d in dates if d < row.day
        ][-2:]


@pytest.fixture(scope="module")
def samples():
    rng = Random(2)
    return {
        "spread": [Decimal(rng.randint(-(10**7), 10**7)) / 10**6 for _ in range(401)],
        "tied": [Decimal(rng.choice(["-0.1", "0", "0", "0.1"])) for _ in range(50)],
        "extreme": [Decimal("-9999.999999"), Decimal("9999.999999")],
        None: [Decimal("0.000001")],
    }


@pytest.fixture
def sample_rows(spark, samples):
    rows = [
        {"key": key, "value": value}
        for key in samples
        for value in [*samples[key], None]
    ]
    return frame(
        spark, "key string, value decimal(10,6)", [*rows, {"key": "only null"}]
    )


@pytest.mark.parametrize("limit", [-1, 10**7])
def test_exact_quantiles_match_numpy(spark, samples, sample_rows, limit):
    levels = {"least": 0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "most": 1}
    with broadcast_limit(spark, limit):
        actual = exact_quantiles(sample_rows, ["key"], "value", levels).collect()
    assert {row.key for row in actual} == set(samples)
    for key, *quantiles in actual:
        expected = np.quantile(np.array(samples[key], float), list(levels.values()))
        assert list(map(float, quantiles)) == pytest.approx(expected, abs=1e-10)


def test_value_ranks_count_smaller_values(samples, sample_rows):
    ranks = value_ranks(sample_rows, ["key"], "value").collect()
    assert len(ranks) == sum(len(set(group)) for group in samples.values())
    for row in ranks:
        group = samples[row.key]
        n_below = sum(value < row.value for value in group)
        assert (row.copies, row.below, row.total) == (
            group.count(row.value),
            n_below,
            len(group),
        )


def test_moments_preserve_precision_for_large_values(spark):
    numbers = [Decimal("-9999.999999") + Decimal(step) / 10**6 for step in (0, 1, 1, 5)]
    df = frame(spark, "value decimal(10,6)", [{"value": number} for number in numbers])
    sums_df = df.agg(*moment_sums(F.col("value")))
    expected = [float(statistics.mean(numbers)), float(statistics.stdev(numbers))]
    assert sums_df.select(
        mean_from_moments(), stddev_from_moments()
    ).first() == pytest.approx(expected, rel=1e-14, abs=0)


@pytest.mark.parametrize(
    "numbers", [[0, 2, 4, 6, 8, 10], [3, 3], [0], [-7, -7], [-1, 0.25, 9]]
)
def test_equal_width_buckets_match_pandas_cut(spark, numbers):
    df = frame(spark, "x decimal(10,4)", [{"x": x} for x in [*numbers, None]])
    actual = values(
        equal_width_buckets(df, "x", 5), "x", "bucket", "bucket_low", "bucket_high"
    )
    buckets, edges = pd.cut(np.array(numbers, float), 5, labels=False, retbins=True)
    expected = [
        pytest.approx((bucket, edges[bucket], edges[bucket + 1])) for bucket in buckets
    ]
    assert [row[1:] for row in actual] == expected


def test_find_runs_merges_runs_across_blocks(spark):
    rng = Random(3)
    series = {
        "choppy": [rng.choice("ab") for _ in range(300)],
        "long runs": ["a"] * 400 + ["b"] + ["a"] * 250,
        "short": ["b"],
    }
    rows = [
        {"key": k, "at": i, "value": v} for k in series for i, v in enumerate(series[k])
    ]
    expected = []
    for key, letters in series.items():
        runs = groupby(range(len(letters)), letters.__getitem__)
        for run_number, (letter, indices) in enumerate(runs, start=1):
            indices = list(indices)
            expected.append(
                (key, run_number, letter, len(indices), indices[0], indices[-1])
            )
    df = frame(spark, "key string, at int, value string", rows)
    runs_df = find_runs(df, ["key"], ["at"], "value")
    assert values(runs_df, *runs_df.columns) == expected


@pytest.mark.parametrize("links_per_task", [100, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = Random(4)
    shuffled_nodes = rng.sample(range(10_000, 12_000), 2_000)
    edges = [
        *((node, node + 1) for node in range(2_000)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((-(2**63), -node) for node in range(1, 1_000)),
        *(
            (rng.randrange(20_000, 21_000), rng.randrange(20_000, 21_000))
            for _ in range(500)
        ),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))

    edges_df = frame(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
    labels_df = connected_components(edges_df, links_per_task)
    actual = labels_df.groupBy("leader").agg(F.collect_list("node")).collect()
    expected = {id(component): sorted(component) for component in components.values()}
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(expected.values())


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_rows_with_and_without_limit_pushdown(spark, count):
    df = spark.range(4_000).withColumn("key", F.col("id") % 2)
    top_df = top_rows(df, ["key"], [F.desc("id")], count)
    expected = [
        (key, n + 1, 3_998 + key - 2 * n) for key in (0, 1) for n in range(count)
    ]
    assert values(top_df, "key", "position", "id") == expected


def test_positions_are_consecutive_across_files(spark, tmp_path):
    df = spark.range(1_000)
    output_dir = tmp_path / "sorted"
    writer = sort_for_files(df, [F.desc("id")]).write.option("maxRecordsPerFile", 50)
    writer.parquet(str(output_dir))
    assert len(list(output_dir.glob("*.parquet"))) >= 20
    numbered_df = read_in_order(spark, str(output_dir), df.schema)
    assert values(numbered_df, "position", "id") == [
        (n + 1, 999 - n) for n in range(1_000)
    ]


@pytest.mark.parametrize("limit, broadcast", [(100, False), (10**6, True)])
def test_lookup_is_broadcast_only_if_actual_size_is_below_threshold(
    spark, limit, broadcast
):
    # Spark estimates a million rows for this one-row lookup, so a broadcast needs the actual size.
    lookup_df = (
        spark.range(10**6).where("id = 5").withColumn("text", F.repeat(F.lit("x"), 200))
    )
    with broadcast_limit(spark, limit):
        joined_df = spark.range(10**6).join(materialize_lookup(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert joined_df.count() == 1
        assert prefilter_by_keys(spark.range(20), spark.range(10)).count() == 10


def test_prefilter_with_many_keys_keeps_all_matches_and_few_false_positives(spark):
    keys_df = spark.range(10**6).selectExpr("int(id) AS id")
    df = prefilter_by_keys(spark.range(2 * 10**6), keys_df)
    matches, false_positives = df.selectExpr(
        "count_if(id < 1e6)", "count_if(id >= 1e6)"
    ).first()
    assert matches == 10**6 and false_positives < 20_000


def test_generated_ids_are_unique_and_greater_than_existing_ids(spark):
    id_col = generate_ids(spark.range(5), spark.range(70, 80), spark.range(0))
    new_ids = values(spark.range(100).select(id_col.alias("new")), "new")
    assert len(set(new_ids)) == 100 and min(new_ids) >= 80
