"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its edge partition and picks one leader per
component. When a node gets different leaders in different tasks, those leaders are connected, and
this much smaller edge set is the next iteration's graph. Leaders are picked in a pseudorandom order
that changes every iteration, so even a long chain shrinks geometrically (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). The task count scales with the edge count, so
the last iteration runs in a single task and leaves no conflicts to resolve.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.operators.joins import salted_join
from tickwake.workspace import materialize

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches contracted per chunk. Bounds task memory without affecting the result.
_BATCHES_PER_CHUNK = 256
_LABELS_SCHEMA = "node bigint, leader bigint"


def connected_components(edges: DataFrame, links_per_task: int = 1 << 18) -> DataFrame:
    """Find the connected components of an undirected edge list with two bigint columns.

    Returns ``node`` and ``leader``, an arbitrary representative of its component, for every node
    in ``edges``. Edges are range-partitioned, so those of a high-degree node are spread across
    many tasks.
    """
    edges = edges.toDF("node", "neighbour")
    label_history = []
    for iteration in count():
        edges = materialize(edges)
        num_partitions = math.ceil(edges.count() / links_per_task)
        if num_partitions <= 1:
            break
        min_hash_leader = F.min_by("leader", F.xxhash64("leader", F.lit(iteration)))
        leaders = materialize(
            _local_leaders(edges, num_partitions, iteration).withColumn(
                "chosen", min_hash_leader.over(Window.partitionBy("node"))
            )
        )
        label_history.append(leaders.filter("leader = chosen").select("node", "leader"))
        conflicts = leaders.filter("leader != chosen")
        edges = (
            conflicts.select("leader", "chosen").distinct().toDF("node", "neighbour")
        )

    labels = edges.coalesce(1).mapInArrow(
        partial(_contract_edges, seed=iteration, at_a_time=None), _LABELS_SCHEMA
    )
    for prev_labels in reversed(label_history):
        leader_map = labels.toDF("leader", "final_leader")
        labels = salted_join(
            prev_labels, leader_map, ["leader"], "left", spread_by="node"
        ).select("node", F.coalesce("final_leader", "leader").alias("leader"))
    return labels


def _local_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return distinct ``node`` and ``leader`` pairs, at most one per node per contracted chunk."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    partitioned_edges = symmetric_edges.repartitionByRange(
        num_partitions, "node", "neighbour"
    )
    return (
        # Sort so a retried task splits its edges into the same chunks as the failed attempt.
        partitioned_edges.sortWithinPartitions("node", "neighbour")
        .mapInArrow(
            partial(_contract_edges, seed=seed, at_a_time=_BATCHES_PER_CHUNK),
            _LABELS_SCHEMA,
        )
        .distinct()
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int, at_a_time: int | None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, at_a_time)):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        hash_order = np.argsort(_mix64(nodes, seed))
        src, dst = np.argsort(hash_order)[node_indices].reshape(2, -1)
        nodes = nodes[hash_order]
        leaders = nodes[lowest_reachable(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "leader": leaders})


def _mix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit ids, using the SplitMix64 constants."""
    hashes = nodes.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return hashes


def lowest_reachable(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node id reachable from each node in ``0 .. num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
