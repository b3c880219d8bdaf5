"""Detect rare duplicate keys without shuffling the rows whose keys are unique.

The last key column must be a date or an integer. Each block of 64 consecutive values is encoded as
one bitmap word, so a task stores and shuffles one row per word. Widely spaced keys still take one
row each, as they would in a regular count aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tickwake.operators.joins import Split, fits_one_task, make_key_splitter
from tickwake.operators.versions import latest_versions
from tickwake.workspace import materialize


def bitmap_block(int_expr: str) -> Column:
    """Return the index of the 64-value bitmap block that contains ``int_expr``."""
    return F.expr(f"shiftright(bigint({int_expr}), 6)")


def bitmap_mask(int_expr: str) -> Column:
    """Return the bit mask for ``int_expr`` within its bitmap block."""
    return F.expr(f"shiftleft(1L, int({int_expr} & 63))")


def split_possible_duplicates(df: DataFrame, keys: Sequence[str]) -> Split:
    """Split ``df`` into possible duplicates on ``keys`` and rows known to be unique.

    Key comparison is null-safe and input rows are not shuffled. If ``df`` fits in one task, all
    rows are treated as possible duplicates.
    """
    if fits_one_task(df):
        return df, df.limit(0)
    *series_cols, last_key = keys
    ordinal = (
        F.unix_date(last_key)
        if df.schema[last_key].dataType == DateType()
        else F.col(last_key)
    )
    indexed_df = df.withColumn("_place", F.coalesce(ordinal.cast("bigint"), F.lit(0)))
    candidate_df, unique_df = make_key_splitter(
        indexed_df, materialize(_candidate_duplicate_positions(indexed_df, series_cols))
    )(indexed_df)
    return candidate_df.drop("_place"), unique_df.drop("_place")


def deduplicate_sparse_versions(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    **extra_aggs: tuple[Column, Column],
) -> DataFrame:
    """Compute :func:`latest_versions` for mostly unique keys, aggregating only possible duplicates.

    Each entry in ``extra_aggs`` pairs an aggregate over a record's versions with the equivalent
    expression for a single-version record.
    """
    candidate_df, unique_df = split_possible_duplicates(df, keys)
    agg_exprs = [agg_expr.alias(name) for name, (agg_expr, _) in extra_aggs.items()]
    value_exprs = [F.when(F.isnotnull("id"), F.col(name)) for name in columns]
    passthrough_df = unique_df.select(
        *keys, *value_exprs, *(expr for _, expr in extra_aggs.values())
    )
    return latest_versions(candidate_df, keys, columns, *agg_exprs).union(
        passthrough_df
    )


def _candidate_duplicate_positions(
    indexed_df: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Return every duplicated ``_place`` in each series, possibly with a few false positives.

    A position seen an even number of times is a duplicate. If one extra row for each of these
    accounts for the block's row count, there are no other duplicates; otherwise every position
    seen in the block is a candidate.
    """
    mask = bitmap_mask("_place")
    return (
        indexed_df.groupBy(*series_cols, bitmap_block("_place").alias("_block"))
        .agg(
            F.count("*").alias("_n"),
            F.bit_or(mask).alias("_seen"),
            F.bit_xor(mask).alias("_odd"),
        )
        .filter("_n > bit_count(_seen)")
        .selectExpr("*", "_seen ^ _odd AS _even")
        .selectExpr(
            "*", "IF(_n = bit_count(_seen) + bit_count(_even), _even, _seen) AS _doubts"
        )
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(_doubts, _bit) = 1")
        .selectExpr(*series_cols, "shiftleft(_block, 6) + _bit AS _place")
    )
