"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

Each fingerprint is replicated to every anchor within the covering radius plus the threshold, where
it is compared with the fingerprints that have it as their nearest anchor (Afrati, Das Sarma,
Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012). A code over all 64 bits
would need about 100,000 replicas per fingerprint. Instead, the threshold is split between the two
halves, at least one of which must be close, and each half is covered by the perfect Hamming code of
length 31 and radius 1. At distance 4 this gives 172 replicas over 134 million anchors, with no
false negatives.

Fingerprints are deduplicated first, skewed anchors are split into tiles, and each tile emits only a
spanning forest of its edges, so a group of duplicates is never expanded into all its pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwake.llm.columns import apply_row_udf, text_bytes
from tickwake.llm.words import pieces
from tickwake.operators.components import connected_components, lowest_reachable
from tickwake.operators.joins import join_lookup, salted_join
from tickwake.workspace import materialize_columns

_SEED = 42
_CODE_BITS = 31
_PARITY_BITS = 5
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 7
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit full-text ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is labeled with its smallest id. See :func:`fingerprint` for how text is handled.

    All rows are returned, including duplicates. Rows with a null id are matched like any other, and
    a component containing only such rows has a null id. Empty input produces no rows.
    """
    rows = _assign_groups(documents, F.col("doc_id"), shingle_words, max_distance)
    component_ids = (
        rows.groupBy("group")
        .agg(F.min("key").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return join_lookup(
        rows, component_ids, ["group"], "left", spread_by="key"
    ).selectExpr("key AS doc_id", "fingerprint", "coalesce(first, key) AS component_id")


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text and then by the remaining columns.
    """
    # Plain non-null join keys let the join reuse the aggregation's shuffle of the texts.
    key_columns = [
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    groups = _assign_groups(
        documents, F.struct(*key_columns), shingle_words, max_distance
    ).groupBy("group")
    canonical_keys = groups.agg(F.min("key").alias("key")).select("key.*")
    return (
        documents.select(*key_columns, F.struct("*").alias("row"))
        .groupBy(canonical_keys.columns)
        .agg(F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row"))
        .join(canonical_keys, canonical_keys.columns, "left_semi")
        .select("row.*")
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased, and every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle. Null texts and texts without
    words have fingerprint zero, so they are all duplicates of one another.
    """
    return apply_row_udf(
        lambda: partial(_simhash, shingle_words), "bigint", text_bytes()
    )


def hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Find edges that connect distinct ``fingerprint`` values by Hamming distance.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Returns ``node`` and ``neighbour``. Each tile compares about ``tile_size`` values per side.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    # A segment holds 31 bits of one half of a fingerprint; the next bit identifies the half.
    mask = 2**_CODE_BITS - 1
    segments = fingerprints.selectExpr(
        "fingerprint",
        f"stack(2, fingerprint & {mask}, shiftright(fingerprint, 32) & {mask} | {mask + 1})"
        " AS segment",
    )
    anchor_members = salted_join(
        segments,
        _route_to_anchors(segments, max_distance, tile_size),
        ["segment"],
        spread_by="fingerprint",
    )
    # Replicate each fingerprint across one column of the anchor's tile grid (as `visitor`). At its
    # nearest anchor, also replicate it across one row (as `resident`).
    tile_assignments = anchor_members.selectExpr(
        "*", "explode(sequence(IF(resident, -columns, 0), rows - 1)) AS step"
    ).selectExpr(
        "anchor",
        "IF(step < 0, pmod(xxhash64(fingerprint), rows), step) AS tile_row",
        "IF(step < 0, step + columns, pmod(hash(fingerprint), columns)) AS tile_column",
        "IF(step < 0, fingerprint, NULL) AS resident",
        "IF(step < 0, NULL, fingerprint) AS visitor",
    )
    return (
        tile_assignments.groupBy("anchor", "tile_row", "tile_column")
        .agg(
            *(
                F.collect_list(role).alias(f"{role}s")
                for role in ("resident", "visitor")
            )
        )
        .select("residents", "visitors")
        .mapInArrow(
            partial(_find_tile_edges, max_distance), "node bigint, neighbour bigint"
        )
        .distinct()
    )


def _assign_groups(
    documents: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its component's representative)."""
    rows = materialize_columns(
        documents.select(
            key.alias("key"), fingerprint(shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    edges = hamming_edges(rows.select("fingerprint").distinct(), max_distance)
    components = (
        connected_components(edges)
        .filter("node != leader")
        .toDF("fingerprint", "leader")
    )
    return join_lookup(
        rows, components, ["fingerprint"], "left", spread_by="key"
    ).select("key", "fingerprint", F.coalesce("leader", "fingerprint").alias("group"))


def _route_to_anchors(
    segments: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each distinct ``segment`` to the anchors in range that have candidate pairs.

    A segment is a ``resident`` at its nearest anchor and a ``visitor`` at every anchor in range;
    ``rows`` and ``columns`` are the dimensions of the anchor's tile grid. Few distinct segments lie
    near one anchor (4,992 within 3 bits), however many fingerprints share them, so no anchor is a
    hot key here.
    """
    spark = segments.sparkSession
    bit_flips = F.broadcast(_anchor_bit_flips(spark, max_distance))
    # The input is small relative to its fan-out, so Spark would otherwise use too few partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_syndromes = (
        segments.groupBy("segment")
        .count()
        .repartition(num_partitions, F.xxhash64("segment"))
        .withColumns(
            {"half": F.shiftright("segment", _CODE_BITS), "syndrome": _syndrome()}
        )
    )
    candidate_anchors = with_syndromes.join(bit_flips, ["half", "syndrome"]).select(
        F.expr("segment ^ step").alias("anchor"), "step", "count"
    )
    is_nearest = F.bit_count("step") <= _COVERING_RADIUS
    nearest_anchors = (
        candidate_anchors.filter(is_nearest).select("anchor").hint("shuffle_hash")
    )
    anchor_window = Window.partitionBy("anchor")
    return (
        candidate_anchors.join(nearest_anchors, "anchor", "left_semi")
        .withColumn(
            "residents", F.sum(F.when(is_nearest, F.col("count"))).over(anchor_window)
        )
        .withColumn("visitors", F.sum("count").over(anchor_window))
        .filter("visitors > 1")
        .select(
            F.expr("anchor ^ step").alias("segment"),
            "anchor",
            is_nearest.alias("resident"),
            F.ceil(F.col("residents") / tile_size).alias("rows"),
            F.ceil(F.col("visitors") / tile_size).alias("columns"),
        )
    )


def _anchor_bit_flips(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that map a segment to each anchor in range, by ``half`` and ``syndrome``.

    If both halves exceed their thresholds, the total distance must exceed ``max_distance``.
    """
    thresholds = {0: max_distance // 2, 1: (max_distance - 1) // 2}
    rows = [
        (half, reduce(xor, positions, 0), sum(1 << (pos - 1) for pos in positions))
        for half, threshold in thresholds.items()
        for num_flips in range(threshold + _COVERING_RADIUS + 1)
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["half", "syndrome", "step"])
    )


def _syndrome() -> Column:
    """Compute the XOR of the 1-based positions of a segment's set bits. It is zero for anchors."""
    parity_checks = []
    for bit in range(_PARITY_BITS):
        parity_mask = sum(
            1 << (pos - 1) for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1
        )
        parity_checks.append(f"bit_count(segment & {parity_mask}) % 2 * {1 << bit}")
    return F.expr(" + ".join(parity_checks))


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for left, right in zip(*(column.to_numpy(False) for column in batch.columns)):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_indices):
                forests.append(
                    _spanning_forest(left[left_indices], right[right_indices])
                )
        nodes, roots = _spanning_forest(*np.concatenate(forests, axis=1))
        yield pa.record_batch({"node": nodes, "neighbour": roots})


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, indices = np.unique(np.append(left, right), return_inverse=True)
    roots = nodes[
        lowest_reachable(indices[: len(left)], indices[len(left) :], len(nodes))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]


def _simhash(shingle_words: int, text: bytes) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(shingle_words, text):
        joined = map(b" ".join, shingles)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(_SEED)), "<u8")
        num_shingles += len(hashes)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingles(length: int, text: bytes) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles ending in each text chunk, or one short shingle if words are too few."""
    words, num_words = [], 0
    for chunk in pieces(text):
        new_words = chunk.lower().split()
        words, num_words = words[
            max(len(words) - length + 1, 0) :
        ] + new_words, num_words + len(new_words)
        yield zip(*(words[offset:] for offset in range(length)))
    if 0 < num_words < length:
        yield [words]
