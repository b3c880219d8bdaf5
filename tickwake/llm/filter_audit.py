"""Audit the overlap between document filters by evaluating every filter order at once.

A document's outcome in every order is determined by the bitmask of filters it fails. Each mask
maps to one packed integer, whose 64-bit fields hold its outcomes at every step of every order.
Adding these integers sums all their counters in one operation. Spark first counts documents by
group (``part``) and mask, so a group's sum has one term per mask regardless of its size.
"""

import hashlib
import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.llm.columns import apply_row_udf, text_bytes
from tickwake.llm.words import pieces
from tickwake.operators.joins import salted_join
from tickwake.workspace import materialize_columns

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")
# Maps each standard filter's letter to the column that flags documents failing it.
STANDARD_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

# Seven filters produce 35,280 steps, and the packed integers for all their masks take 180 MB.
_MAX_FILTERS = 7
_COUNTER_DTYPE = np.dtype("<i8")
_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = string.ascii_uppercase.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def evaluate_filters(
    documents: DataFrame,
    carry: Sequence[str] = (),
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_uppercase_percent: int = 10,
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and failure flags for :data:`STANDARD_FILTERS`.

    Words are split on ASCII whitespace and compared exactly. The uppercase percentage counts A-Z
    over all code points, and symbols are ``#$%&*|``. A row is a duplicate (``is_copy``) if its text
    has the same SHA-256 digest as a row with a smaller id. Rows with the same id and text therefore
    do not flag each other, and a row with a null id is neither a duplicate nor an original. Null
    text is treated as empty, long text is processed in chunks, and empty input returns no rows.
    """
    schema = "words long, distinct long, capitals long, length long, symbols boolean, digest binary"
    stats = apply_row_udf(lambda: _compute_text_stats, schema, text_bytes())
    failures = {
        "too_short": stats["words"] < min_words,
        "repetitive": 100 * stats["distinct"] < min_distinct_percent * stats["words"],
        "shouting": 100 * stats["capitals"] > max_uppercase_percent * stats["length"],
        "has_symbols": stats["symbols"],
    }
    passthrough_cols = [
        f"`{name}`"
        for name in carry
        if name not in ("doc_id", *STANDARD_FILTERS.values())
    ]
    row = F.struct(
        "doc_id",
        *passthrough_cols,
        *(fails.alias(name) for name, fails in failures.items()),
    )
    row_id = F.monotonically_increasing_id().alias("number")
    flagged_df = materialize_columns(
        documents.select(row.alias("row"), stats["digest"].alias("digest"), row_id),
        "verdicts",
    )
    duplicate_groups = (
        flagged_df.groupBy("digest")
        .agg(F.min("row.doc_id").alias("first"), F.max("row.doc_id").alias("last"))
        .filter("first < last")
    )
    joined_df = salted_join(
        flagged_df, duplicate_groups, ["digest"], "left", spread_by="number"
    )
    return joined_df.selectExpr(
        "row.*", "coalesce(row.doc_id > first, false) AS is_copy"
    )


def with_label_flags(
    df: DataFrame, labels: DataFrame, flag_cols: Sequence[str]
) -> DataFrame:
    """Set each of ``flag_cols`` to whether it is 1 in any ``labels`` row for that ``doc_id``."""
    flags_df = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(c) == 1).alias(c) for c in flag_cols)
    )
    keyed_df = df.select("doc_id", F.struct("*").alias("row"))
    joined_df = salted_join(keyed_df, flags_df, ["doc_id"], "left", spread_by="row")
    flagged_row = F.col("row")
    for flag_col in flag_cols:
        flagged_row = flagged_row.withField(
            flag_col, F.coalesce(flag_col, F.lit(False))
        )
    return joined_df.select(flagged_row.alias("row")).select("row.*")


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count filter outcomes at each ``step`` of each ``filter_order``, grouped by ``group_col``.

    ``filters`` maps one-letter filter names to failure conditions. Each group, output as ``part``,
    has a row for every order and step, including zero counts. The metrics count rows of ``df``:

    - ``kept``: remaining after the step;
    - ``removed``: removed by the step;
    - ``redundant``: failing the step's filter, but removed earlier;
    - ``unique_fails``: failing only that filter;
    - each of ``losses``: removed by the step and meeting that condition;
    - ``shapley``: removed by that filter, summed over all orders. Divided by the number of orders,
      this is the filter's Shapley share of all removals.

    Null conditions are treated as false, and null group keys as empty strings. Duplicate rows are
    each counted, and empty input returns no rows.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"expected 1 to {_MAX_FILTERS} one-letter filters, got {list(filters)}"
        )
    losses = losses or {}
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(filters.values())
    )
    mask_counts = (
        df.groupBy(F.coalesce(group_col.cast("string"), F.lit("")), mask)
        .agg(F.array(F.count("*"), *map(F.count_if, losses.values())))
        .toDF("part", "mask", "counts")
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "counts")).alias("tallies"))
    )
    metric_names = [*OUTCOMES[:-1], *losses, OUTCOMES[-1]]
    schema_fields = [
        "part string, filter_order string, step int",
        *(f"`{c}` long" for c in metric_names),
    ]
    audit = partial(_audit_parts, "".join(filters), list(losses), metric_names)
    return mask_counts.mapInArrow(audit, ", ".join(schema_fields))


class PackedCounters:
    """Counters for :data:`OUTCOMES` at every step of every filter order, packed in one integer."""

    def __init__(self, filters: str):
        self._orders = np.array(list(permutations(range(len(filters)))))
        names = map("".join, permutations(filters))
        self.steps = [
            (name, step) for name in names for step in range(1, len(filters) + 1)
        ]
        self._of_mask = [self._pack(mask) for mask in range(1 << len(filters))]

    def total(self, mask_counts: Mapping[int, int]) -> dict[str, np.ndarray]:
        """Return each outcome's count at each step, given the document count for each mask."""
        # A document adds at most the number of orders to a field, so this bound prevents a carry
        # into the next field.
        if sum(mask_counts.values()) * len(self._orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError("too many documents for 64-bit counters")
        packed = sum(count * self._of_mask[mask] for mask, count in mask_counts.items())
        shape = len(OUTCOMES), len(self.steps)
        buffer = packed.to_bytes(math.prod(shape) * _COUNTER_DTYPE.itemsize, "little")
        return dict(zip(OUTCOMES, np.frombuffer(buffer, _COUNTER_DTYPE).reshape(shape)))

    def _pack(self, mask: int) -> int:
        fails = mask >> self._orders & 1
        cum_fails = fails.cumsum(axis=1)
        removed = fails * (cum_fails == 1)
        shapley = np.bincount(self._orders.ravel(), removed.ravel())
        is_unique_fail = mask.bit_count() == 1
        outcomes = (
            cum_fails == 0,
            removed,
            fails - removed,
            fails * is_unique_fail,
            shapley[self._orders],
        )
        return int.from_bytes(np.array(outcomes, _COUNTER_DTYPE).tobytes(), "little")


def _audit_parts(
    filters: str, losses: list[str], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = PackedCounters(filters)
    orders, steps = zip(*counters.steps)
    for batch in batches:
        for group_key, mask_counts in zip(batch["part"], batch["tallies"]):
            masks, counts = zip(
                *((entry["mask"], entry["counts"]) for entry in mask_counts.as_py())
            )
            outcomes, *loss_outcomes = (
                counters.total(dict(zip(masks, values))) for values in zip(*counts)
            )
            outcomes |= {
                name: totals["removed"] for name, totals in zip(losses, loss_outcomes)
            }
            keys = {"part": pa.repeat(group_key, len(steps)), "filter_order": orders}
            metrics = {name: outcomes[name] for name in names}
            yield pa.record_batch({**keys, "step": np.int32(steps), **metrics})


def _compute_text_stats(text: bytes) -> tuple:
    num_words = 0
    num_uppercase = 0
    length = 0
    distinct_words = set()
    for chunk in pieces(text):
        words = chunk.split()
        num_words += len(words)
        distinct_words.update(words)
        num_uppercase += len(chunk) - len(chunk.translate(None, _CAPITALS))
        length += len(chunk.translate(None, _CONTINUATION_BYTES))
    has_symbols = _SYMBOL.search(text) is not None
    return (
        num_words,
        len(distinct_words),
        num_uppercase,
        length,
        has_symbols,
        hashlib.sha256(text).digest(),
    )
