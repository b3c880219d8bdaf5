"""Skew-tolerant joins that avoid broadcasting large tables.

Adaptive query execution (AQE) splits a skewed join key across tasks, except on the nullable side
of an outer join or when an aggregate before or after the join shares the join's partitioning.
These helpers either avoid those cases or salt the hot keys explicitly.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.workspace import materialize

# Tables up to this size are broadcast even if auto-broadcast is disabled: they have too few keys
# for a shuffle to distribute the other side.
TINY_TABLE_BYTES = 1024 * 1024
# A single task can handle a table up to this size on disk, even if all its rows share a key.
ONE_TASK_BYTES = 32 * 1024 * 1024
# Maximum size of a field in a Spark row, excluding string contents.
_BYTES_PER_FIELD = 24
# Caps both the number of hot keys to salt and the number of salts per key. No unsalted key or
# salt bucket then holds more than about 0.1% of the rows.
_MAX_HOT_KEYS = 1024
_MIN_ROWS_PER_SALT = 128
# Bloom filter size in 64-bit words. The false positive rate is about 1% at a million keys.
_BLOOM_FILTER_WORDS = 1 << 18
# Filters sized by key count achieve the same rate, up to the largest size worth broadcasting.
_KEYS_PER_WORD, _MOST_FILTER_WORDS = 4, 1 << 20

Split = tuple[DataFrame, DataFrame]


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise ``rows`` and check whether the result fits the broadcast threshold.

    Spark cannot estimate the size of an aggregate. By the time runtime statistics are available,
    it has already shuffled the large side of the join.
    """
    row_size_sql = str(_BYTES_PER_FIELD * len(rows.columns))
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_size_sql += f" + coalesce(octet_length(`{name}`), 0)"
        elif dtype.startswith("struct"):
            row_size_sql += f" + 2 * coalesce(octet_length(to_json(`{name}`)), 0)"
    materialized_df = materialize(rows)
    ((size,),) = materialized_df.selectExpr(
        f"coalesce(sum({row_size_sql}), 0)"
    ).collect()
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return materialized_df, size <= max(broadcast_threshold, TINY_TABLE_BYTES)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for a join, adding a broadcast hint if the result is small enough."""
    lookup_df, can_broadcast = materialize_and_check_broadcast(rows)
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Broadcasts the lookup if its measured size allows; otherwise uses :func:`salted_join`.
    """
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return _join(rows, F.broadcast(lookup_df), keys, how, nulls_match)
    return salted_join(
        rows, lookup_df, keys, how, spread_by=spread_by, nulls_match=nulls_match
    )


def join_large_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join like :func:`join_lookup` when the lookup is too large or too wide to materialise.

    The strategy depends on Spark's file-based size estimates: a regular join if ``rows`` fits in
    one task or Spark will broadcast the lookup, otherwise :func:`salted_join`. The result is the
    same either way, and downstream filters and projections are still pushed down to both scans.
    """
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if (
        estimated_bytes(rows) <= ONE_TASK_BYTES
        or estimated_bytes(lookup) <= broadcast_threshold
    ):
        return _join(rows, lookup, keys, how, nulls_match)
    return salted_join(
        rows, lookup, keys, how, spread_by=spread_by, nulls_match=nulls_match
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

    Hot keys are detected by counting rows per key first. Their rows are salted with a hash of
    ``spread_by``, and the few matching ``lookup`` rows are replicated for every salt value.
    """
    key_hash = _key_hash(rows, lookup, keys)
    hot_key_salts = F.least(
        F.ceil(F.col("count") / _MIN_ROWS_PER_SALT), F.lit(_MAX_HOT_KEYS)
    )
    hot_keys = (
        rows.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(F.col("count") > _MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
        .select("_hot_key", hot_key_salts.alias("_parts"))
    )
    hot_keys = F.broadcast(materialize(hot_keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return tagged_df.withColumn("_salt", salt).drop("_hot_key", "_parts")

    num_salts = F.coalesce("_parts", F.lit(1))
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(salted_df, replicated_lookup, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter out most ``rows`` with no match in ``keys``, without shuffling them.

    This is only an optimisation. The keys are broadcast as a Bloom filter of bounded size, so the
    false positive rate grows with the number of keys.
    """
    bloom_df, might_match = _build_bloom_filter(rows, keys, _BLOOM_FILTER_WORDS)
    return rows.join(F.broadcast(bloom_df), might_match, "left_semi")


def make_key_splitter(
    template_df: DataFrame, keys: DataFrame
) -> Callable[[DataFrame], Split]:
    """Build a function that splits rows into possible matches of ``keys`` and definite non-matches.

    The rows are not shuffled and must have the same key types as ``template_df``. Matching is
    null-safe, and rows with the same key go to the same output. ``keys`` is read twice, so it
    should be stored or materialised.
    """
    num_keys = keys.count()
    if not num_keys:
        return lambda rows: (rows.limit(0), rows)
    bloom_df, might_match = _build_bloom_filter(
        template_df, keys, min(num_keys // _KEYS_PER_WORD + 1, _MOST_FILTER_WORDS)
    )
    bloom_df = F.broadcast(materialize(bloom_df))
    return lambda rows: (
        rows.join(bloom_df, might_match, "semi"),
        rows.join(bloom_df, might_match, "anti"),
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> Split:
    """Split ``rows`` using :func:`make_key_splitter`.

    An input that fits in one task is not worth filtering, so all its rows are possible matches.
    """
    return (
        (rows, rows.limit(0))
        if fits_one_task(rows)
        else make_key_splitter(rows, keys)(rows)
    )


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where most ``rows`` have no match in the lookup.

    Broadcasts the lookup if its measured size allows. Otherwise only possible matches are
    shuffled, using :func:`salted_join` if ``spread_by`` is given.
    """
    if fits_one_task(rows):
        return _join(rows, lookup, keys, how, nulls_match)
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return _join(rows, F.broadcast(lookup_df), keys, how, nulls_match)
    candidate_df, unmatched_df = split_by_keys(rows, lookup_df.select(*keys))
    if spread_by:
        joined_df = salted_join(
            candidate_df,
            lookup_df,
            keys,
            how,
            spread_by=spread_by,
            nulls_match=nulls_match,
        )
    else:
        joined_df = _join(candidate_df, lookup_df, keys, how, nulls_match)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on grouping keys, keeping the key columns from ``left``.

    A null-safe join is partitioned differently from an aggregate on the same columns, so the
    aggregate keeps its map-side combine and AQE can still split skewed join partitions.
    """
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, staying parallel when one parent has most of the children."""
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to justify an extra pass to improve the plan."""
    return estimated_bytes(rows) <= ONE_TASK_BYTES


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, size: int
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of ``size`` words over ``keys`` and the join condition to probe it."""
    key_hash = _key_hash(rows, keys, keys.columns)
    word_index = F.pmod(key_hash, F.lit(size))
    offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return bloom_df, (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting to common types, so both join sides hash identically."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in common_schema))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    return (
        join_groups(left, right, keys, how)
        if nulls_match
        else left.join(right, list(keys), how)
    )
