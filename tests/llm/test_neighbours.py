"""Test nearest-neighbour search over binary-quantized vectors against brute force."""

import numpy as np
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpus import table, with_conflicting_columns
from tickwake.llm import neighbours
from tickwake.llm.neighbours import build_index, nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def search(spark, rows, query_filter="true", **settings) -> dict[int, list[tuple]]:
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter(query_filter), **settings
    )
    neighbours_by_query: dict[int, list[tuple]] = {}
    for row in sorted(result_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append(
            (row.vec_id, row.distance)
        )
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall(neighbours_by_query: dict[int, list[tuple]], points: np.ndarray) -> float:
    hits = 0
    for query_id, nearest in neighbours_by_query.items():
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        assert [d for _, d in nearest] == pytest.approx(
            [distances[n] for n, _ in nearest]
        )
        hits += len({n for n, _ in nearest} & set(np.argsort(distances)[1:11]))
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize("dimensions, spread", [(64, 0), (100, 20), (3, 1000)])
def test_recall_is_high_and_distances_are_exact(spark, dimensions, spread):
    rng = np.random.default_rng(5)
    centres = spread * rng.normal(size=(8, dimensions))[rng.integers(8, size=4000)]
    points = (centres + rng.normal(size=(4000, dimensions))).astype(np.float32)
    results = search(
        spark, list(enumerate(points)), "vec_id % 50 = 0", tile_values=30 * dimensions
    )
    assert sorted(results) == list(range(0, 4000, 50))
    assert recall(results, points) >= 0.98


def test_multi_pass_search_matches_single_pass_without_shuffling_index(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(
        rows, purpose, materialize=neighbours.materialize_columns
    ):
        plans.extend([get_physical_plan(rows)] * (purpose == "neighbours"))
        return materialize(rows, purpose)

    rows = list(
        enumerate(np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32))
    )
    single_pass = search(spark, rows, "vec_id % 10 = 0")
    monkeypatch.setattr(neighbours, "materialize_columns", capture_plan_and_materialize)
    assert (
        search(spark, rows, "vec_id % 10 = 0", tile_values=80, pass_values=160)
        == single_pass
    )
    shuffles = [
        node
        for plan in plans
        for node in plan.split("\n\n")[1:]
        if ") Exchange" in node
    ]
    assert len(plans) == len(shuffles) == 3 and not any(
        "vectors" in node for node in shuffles
    )


def test_zero_error_bound_reduces_recall(spark):
    points = np.random.default_rng(6).normal(size=(6000, 64)).astype(np.float32)
    results = search(spark, list(enumerate(points)), "vec_id % 100 = 0", confidence=0.0)
    assert 0.4 < recall(results, points) < 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    points = np.random.default_rng(7).normal(size=(3000, 16)).astype(np.float32)
    points[::3] = points[0]
    results = search(spark, list(enumerate(points))[::-1], "vec_id = 6", k=4)
    assert results == {6: [(0, 0), (3, 0), (9, 0), (12, 0)]}


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [(1, [1, 0]), (2, [4, 4]), (2, [4, 4]), (3, [1, 1, 1]), (None, [1, 1])]
    results = search(spark, rows + list(enumerate(invalid_vectors, 10)))
    assert results == {1: [(2, 5), (2, 5)], 2: [(1, 5)]}
    assert search(spark, rows, "false") == search(spark, []) == {}
