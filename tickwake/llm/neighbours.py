"""Approximate nearest neighbour search using random rotation and one-bit quantization.

Each vector is quantized to one bit per dimension (the signs of its rotated residual from a
centroid) plus two scalars. These give an unbiased estimate of its inner product with a query, and
an error bound (Gao and Long, "RaBitQ", 2024). Exact distances are computed only for vectors that
the bound cannot prune.

Queries are broadcast to the index partitions in passes of bounded size, so indexed codes and
vectors are never shuffled. Rows are not partitioned by content, so duplicate vectors do not cause
data skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.operators.ranking import top_rows
from tickwake.workspace import materialize_columns

_BLOCK_SCHEMA = (
    "ids array<bigint>, centre array<double>, codes array<bigint>, radii array<double>,"
    " alignments array<double>, vectors array<double>, dimensions int, size int"
)
_QUERIES_SCHEMA = "query_ids array<bigint>, query_vectors array<double>, dimensions int, components bigint"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, distance double"
# Queries are quantized to this many bits per dimension, so inner products reduce to popcounts.
_QUERY_BITS = 5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Blocks of quantized vectors and the seed of the rotation used to encode them."""

    blocks: DataFrame
    seed: int


class _VectorBlock(NamedTuple):
    """``radii`` are distances from the centroid; ``alignments`` are code-to-residual cosines."""

    ids: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray
    vectors: np.ndarray


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Build a quantized index of ``vec_id`` and ``embedding`` rows without sampling or shuffling.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. Rows are not deduplicated. Empty input produces an index that
    returns no results.
    """
    blocks = _filter_valid_vectors(vectors).mapInArrow(
        partial(_encode_vectors, seed), _BLOCK_SCHEMA
    )
    return VectorIndex(materialize_columns(blocks, "vector-index"), seed)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    tile_values: int = 1 << 19,
    pass_values: int = 1 << 23,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Distances are exact Euclidean distances, with ties broken by the smaller id. A candidate is
    pruned if its estimate exceeds the current k-th best by ``confidence`` standard errors. Each
    pass over the index handles queries with ``pass_values`` vector components in total (64 MB by
    default), plus at most one tile. Index blocks are joined to query tiles of ``tile_values``
    components.

    Queries have the same schema and validation rules as indexed rows. They are deduplicated by id,
    keeping the first vector in sort order. Candidates are rows with a different id and the same
    dimensionality; if there are fewer than ``k``, all are returned.
    """
    deduped = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    tiles = deduped.mapInArrow(partial(_tile_queries, tile_values), _QUERIES_SCHEMA)
    tiles = materialize_columns(
        tiles.withColumn("tile", F.monotonically_increasing_id()), "tiles"
    )
    offset = F.sum("components").over(Window.orderBy("tile")) - F.col("components")
    passes = tiles.select(
        "tile", F.floor(offset / pass_values).alias("number")
    ).groupBy("number")
    search = partial(_search_blocks, seed=index.seed, k=k, confidence=confidence)

    def run_pass(first_tile: int, last_tile: int) -> DataFrame:
        pass_tiles = F.broadcast(
            tiles.filter(F.col("tile").between(first_tile, last_tile))
        )
        candidates = index.blocks.join(pass_tiles, "dimensions").mapInArrow(
            search, _RESULT_SCHEMA
        )
        top_k = top_rows(candidates, ["query_id"], ["distance", "vec_id"], k)
        ranked = top_k.selectExpr("query_id", "position AS rank", "vec_id", "distance")
        return materialize_columns(ranked, "neighbours")

    tile_ranges = passes.agg(F.min("tile"), F.max("tile")).drop("number").collect() or [
        (0, 0)
    ]
    return reduce(
        DataFrame.union, [run_pass(*tile_range) for tile_range in tile_ranges]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.dropna().filter(is_finite & F.exists("vector", lambda value: value != 0))


def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random isometry that pads the dimensionality up to a multiple of 64."""
    padded_dims = 64 * math.ceil(dimensions / 64)
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dims, dimensions))
    )
    return basis.T


def _group_by_dimensions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and vector matrix for each distinct dimensionality in each batch."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimensions in pc.unique(lengths).to_pylist():
            rows = batch.filter(pc.equal(lengths, dimensions))
            vectors = rows["vector"].flatten().to_numpy().reshape(-1, dimensions)
            yield rows["vec_id"].to_numpy(), vectors


def _encode_vectors(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _group_by_dimensions(batches):
        (size, dimensions), centroid = vectors.shape, vectors.mean(axis=0)
        residuals = (vectors - centroid) @ _random_rotation(dimensions, seed)
        radii = np.linalg.norm(residuals, axis=1)
        projections = np.abs(residuals).sum(axis=1) / math.sqrt(residuals.shape[1])
        alignments = np.divide(projections, radii, out=np.ones(size), where=radii > 0)
        codes = _pack_bits(residuals > 0).view(np.int64)
        block = _VectorBlock(ids, centroid, codes, radii, alignments, vectors)
        columns = {name: [values.ravel()] for name, values in block._asdict().items()}
        shape = {"dimensions": np.int32([dimensions]), "size": np.int32([size])}
        yield pa.record_batch(columns | shape)


def _tile_queries(
    tile_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _group_by_dimensions(batches):
        tile_rows = max(tile_values // vectors.shape[1], 1)
        for rows in (
            slice(start, start + tile_rows) for start in range(0, len(ids), tile_rows)
        ):
            queries = {
                "query_ids": [ids[rows]],
                "query_vectors": [vectors[rows].ravel()],
            }
            shape = {
                "dimensions": np.int32(vectors.shape[1:]),
                "components": [vectors[rows].size],
            }
            yield pa.record_batch(queries | shape)


def _search_blocks(
    pairs: Iterator[pa.RecordBatch], seed: int, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` in a partition, using results so far to prune later blocks."""
    empty_result = (np.empty(0, np.int64), np.empty(0))
    top_k = {}
    get_rotation = lru_cache(maxsize=1)(partial(_random_rotation, seed=seed))
    for pair in (batch.slice(i, 1) for batch in pairs for i in range(len(batch))):
        columns = "query_ids", "query_vectors", *_VectorBlock._fields
        query_ids, queries, *fields = (
            pair[name][0].values.to_numpy() for name in columns
        )
        block = _VectorBlock(*fields)
        block = block._replace(
            codes=block.codes.view(np.uint64).reshape(len(block.ids), -1),
            vectors=block.vectors.reshape(len(block.ids), -1),
        )
        for query_id, query in zip(
            query_ids.tolist(), queries.reshape(len(query_ids), -1)
        ):
            estimates, errors = _estimate_distances(
                block, (query - block.centre) @ get_rotation(len(query))
            )
            rows = np.flatnonzero(block.ids != query_id)
            current = top_k.get(query_id, empty_result)
            lower_bounds = estimates - confidence * errors
            top_k[query_id] = _rerank(block, query, rows, lower_bounds, current, k)
    ids, distances = map(np.concatenate, zip(empty_result, *top_k.values()))
    query_id_col = np.int64(list(top_k)).repeat(
        np.int64([len(hits) for hits, _ in top_k.values()])
    )
    yield pa.record_batch(
        {"query_id": query_id_col, "vec_id": ids, "distance": distances}
    )


def _estimate_distances(
    block: _VectorBlock, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate squared distances and standard errors from the rotated query residual ``offset``."""
    padded_dims, min_value = len(offset), offset.min()
    step = (offset.max() - min_value) / (2**_QUERY_BITS - 1)
    quantized = np.rint((offset - min_value) / (step or 1)).astype(np.uint8)
    bit_planes = _pack_bits(
        quantized >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
    )
    masked_sums = min_value * np.bitwise_count(block.codes).sum(axis=1)
    for bit, plane in enumerate(bit_planes):
        masked_sums += step * 2**bit * np.bitwise_count(block.codes & plane).sum(axis=1)
    projections = (2 * masked_sums - (min_value + step * quantized).sum()) / math.sqrt(
        padded_dims
    )

    query_radius = np.linalg.norm(offset)
    correction = 2 * block.radii / block.alignments
    orthogonal_std = np.sqrt(np.maximum(1 - block.alignments**2, 0) / (padded_dims - 1))
    estimates = block.radii**2 + query_radius**2 - correction * projections
    return estimates, correction * (
        query_radius * orthogonal_std + step / math.sqrt(12)
    )


def _rerank(
    block: _VectorBlock,
    query: np.ndarray,
    rows: np.ndarray,
    lower_bounds: np.ndarray,
    top_k: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Update the ``top_k`` ids and distances by reranking candidate ``rows`` on exact distance.

    Candidates are scored in growing batches, lowest bounds first, so each batch prunes more rows.
    """
    batch_size = k
    while len(rows):
        bounds = lower_bounds[rows]
        cutoff_idx = min(batch_size, len(rows)) - 1
        cutoff = np.partition(bounds, cutoff_idx)[cutoff_idx]
        # Bounds of duplicate vectors differ only by rounding error, so score all such ties.
        is_deferred = bounds > cutoff + abs(cutoff) * _ROUNDING_TOLERANCE
        batch = rows[~is_deferred]
        ids = np.append(top_k[0], block.ids[batch])
        distances = np.append(
            top_k[1], np.sqrt(((block.vectors[batch] - query) ** 2).sum(axis=1))
        )
        nearest = np.lexsort((ids, distances))[:k]
        top_k = (ids[nearest], distances[nearest])
        batch_size = 4 * batch_size
        rows = rows[
            is_deferred & (bounds <= top_k[1][-1] ** 2 * (1 + _ROUNDING_TOLERANCE))
        ]
    return top_k


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
