"""Aggregate per-block counts of 64-bit keys and return each block the global totals for its keys.

Each shard owns a range of key hashes. It streams the counts into one entry per key and then streams
the lookup requests against those entries, so its memory is bounded for any number of blocks.

The shard count grows with the corpus, but each block's fan-out is capped to keep its messages
large. When the shard count exceeds that cap, messages go through intermediate relays. Each relay
merges the messages from a group of blocks for one hash range, repartitions the result into narrower
ranges, and routes the responses back.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "shard bigint, block bigint, keys binary, counts binary"

_RESPONSE_SCHEMA = "shard bigint, block bigint, answers binary, digest bigint"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "answers": pa.binary(),
        "digest": pa.int64(),
    }
)
_KEYS_PER_SHARD = 1 << 21
_MOST_RECEIVERS = 512
_BATCH_SIZE = 256

# Maps a shard id and its per-key totals to per-key results and a single summary value (the digest).
ShardResponder = Callable[[int, np.ndarray], tuple[np.ndarray, int]]


@dataclass(frozen=True)
class Routes:
    """Routing from blocks to shards in ``levels`` hops, each to one of ``fan_out`` hash ranges.

    A key is hashed by multiplying it by ``spread``.
    """

    fan_out: int
    levels: int
    spread: int = 1

    @classmethod
    def plan(cls, num_keys: int, min_shards: int, spread: int = 1) -> "Routes":
        """Plan enough shards for ``num_keys`` distinct keys, using as few levels as possible."""
        num_shards = max(min_shards, math.ceil(num_keys / _KEYS_PER_SHARD))
        levels = 1
        while _MOST_RECEIVERS**levels < num_shards:
            levels += 1
        return cls(math.ceil(num_shards ** (1 / levels)), levels, spread)

    @property
    def shards(self) -> int:
        """The number of hash ranges at the last level."""
        return self.fan_out**self.levels

    def messages(
        self, block_id: int, keys: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.RecordBatch:
        """Partition a block's ``keys`` and rows of ``counts`` into one message per hash range."""
        range_ids, partitions = self._deal(keys, level)
        return pa.record_batch(
            {
                "shard": range_ids.astype(np.int64),
                "block": np.full(len(range_ids), block_id),
                "keys": [
                    to_bytes(np.diff(keys[indices], prepend=0))
                    for indices in partitions
                ],
                "counts": [to_bytes(counts[:, indices]) for indices in partitions],
            }
        )

    def answers(
        self, keys: np.ndarray, responses: pa.Table, level: int = 1
    ) -> np.ndarray:
        """Decode one block's ``responses`` and return the results in the order of its ``keys``."""
        partitions = self._deal(keys, level)[1]
        pairs = zip(
            partitions, responses.sort_by("shard")["answers"].to_pylist(), strict=True
        )
        results = np.hstack(
            [
                from_bytes(payload).reshape(-1, len(indices))
                for indices, payload in pairs
            ]
        )
        ordered_results = np.empty_like(results)
        ordered_results[:, np.concatenate(partitions)] = results
        return ordered_results

    def ask(
        self, messages: DataFrame, num_blocks: int, tell: ShardResponder, level: int = 1
    ) -> DataFrame:
        """Route ``messages`` to shards and return one response each, with ``answers`` from ``tell``.

        Each shard also emits one row with its ``digest``, marked by a negative block id.
        """
        if level == self.levels:
            # Send each message twice: with counts to aggregate, and without as a lookup request.
            return (
                messages.withColumn("counts", F.explode(F.array("counts", F.lit(None))))
                .repartition("shard")
                .sortWithinPartitions("shard", F.isnull("counts"))
                .mapInArrow(partial(_answer_lookups, tell), _RESPONSE_SCHEMA)
            )
        num_relays = max(math.ceil(num_blocks / self.fan_out), 1)
        relay_id = F.col("shard") * num_relays + F.pmod(
            F.xxhash64("block"), F.lit(num_relays)
        )
        by_relay = messages.withColumn("relay", relay_id).groupBy("relay")
        merged_df = by_relay.applyInArrow(
            lambda sent: self._forward(sent, level + 1), MESSAGE_SCHEMA
        )
        responses = self.ask(merged_df, num_relays, tell, level + 1).groupBy("block")
        return by_relay.cogroup(responses).applyInArrow(
            lambda sent, received: self._hand_back(sent, received, level + 1),
            _RESPONSE_SCHEMA,
        )

    def _deal(
        self, keys: np.ndarray, level: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hash-partition ``keys``, returning the non-empty range ids and their key indices."""
        num_ranges = self.fan_out**level
        hashes = keys.view(np.uint64) * np.uint64(self.spread)
        assignments = ((hashes >> 32) * num_ranges >> 32).astype(
            np.min_scalar_type(num_ranges)
        )
        range_ids, sizes = np.unique(assignments, return_counts=True)
        return range_ids, np.split(
            np.argsort(assignments, kind="stable"), sizes.cumsum()[:-1]
        )

    def _forward(self, requests: pa.Table, level: int) -> pa.Table:
        return pa.table(
            self.messages(
                requests["relay"][0].as_py(),
                *_sum_counts_by_key(requests.to_pylist()),
                level,
            )
        )

    def _hand_back(
        self, requests: pa.Table, responses: pa.Table, level: int
    ) -> pa.Table:
        if not len(requests):
            return responses
        messages = requests.to_pylist()
        request_keys = list(map(_decode_keys, messages))
        unique_keys, inverse = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        results = self.answers(unique_keys, responses, level)
        index_groups = np.split(inverse, np.cumsum(list(map(len, request_keys)))[:-1])
        rows = [
            _build_response(message, results[:, indices])
            for message, indices in zip(messages, index_groups)
        ]
        return pa.Table.from_pylist(rows, _RESPONSE_ARROW_SCHEMA)


def to_bytes(values: np.ndarray) -> bytes:
    """Compress integers with zstd, grouping bytes by significance for a much better ratio."""
    planes = values.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def from_bytes(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`to_bytes` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.ravel().view("<i8")


def _answer_lookups(
    tell: ShardResponder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Respond to lookup requests (messages without counts), which must come last in each shard."""
    messages = (
        message
        for batch in batches
        for offset in range(0, len(batch), _BATCH_SIZE)
        for message in batch.slice(offset, _BATCH_SIZE).to_pylist()
    )

    def generate_responses() -> Iterator[dict]:
        for shard_id, shard_messages in groupby(messages, itemgetter("shard")):
            phases = (
                phase
                for _, phase in groupby(shard_messages, lambda row: not row["counts"])
            )
            unique_keys, totals = _sum_counts_by_key(next(phases))
            results, digest = tell(shard_id, totals)
            yield {"shard": shard_id, "block": -1 - shard_id, "digest": digest}
            for request in next(phases):
                yield _build_response(
                    request,
                    results[:, np.searchsorted(unique_keys, _decode_keys(request))],
                )

    rows = generate_responses()
    while chunk := list(islice(rows, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_ARROW_SCHEMA)


def _sum_counts_by_key(messages: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in ``messages`` and their total counts."""

    def merge_counts(partials: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        all_keys, counts = map(np.hstack, zip(*partials))
        unique_keys, inverse = np.unique(all_keys, return_inverse=True)
        return unique_keys, np.array(
            [np.bincount(inverse, row) for row in counts], np.int64
        )

    pending, num_pending_keys = [], 0
    for message in messages:
        if num_pending_keys > _KEYS_PER_SHARD // 2:
            pending = [merge_counts(pending)]
            num_pending_keys = 0
        keys = _decode_keys(message)
        pending.append((keys, from_bytes(message["counts"]).reshape(-1, len(keys))))
        num_pending_keys += len(keys)
    return merge_counts(pending)


def _decode_keys(message: dict) -> np.ndarray:
    return from_bytes(message["keys"]).cumsum()


def _build_response(message: dict, results: np.ndarray) -> dict:
    return {
        "shard": message["shard"],
        "block": message["block"],
        "answers": to_bytes(results),
    }
