"""Exact distinct counts that can be rolled up over any set of cells (dimension value combinations).

Per-cell distinct counts are not additive, since a key may occur in several cells. Keys are instead
grouped into equivalence classes by the set of cells they occur in. The classes are disjoint, so the
distinct count for a set of cells is the total size of the classes that overlap it. Unlike a bitmap,
this summary supports any key type and grows with the number of observed cell combinations rather
than with key cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_key_classes(
    df: DataFrame, dimension_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return one row per key class and cell it occurs in, with the class size in ``members``.

    A class is identified by ``counted`` (the key column's name) and ``least_member`` (its minimum
    key). Null keys are ignored.
    """
    return (
        df.filter(F.isnotnull(key_col))
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_set(F.struct(*dimension_cols))).alias("cells"))
        .groupBy("cells")
        .agg(
            F.min(key_col).cast("string").alias("least_member"),
            F.count("*").alias("members"),
        )
        .select(
            F.inline("cells"),
            F.lit(key_col).alias("counted"),
            "least_member",
            "members",
        )
    )


def count_distinct_keys(
    key_classes: DataFrame, group_cols: Sequence[str], **keys_by_alias: str
) -> DataFrame:
    """Count each named key's distinct values per group from :func:`build_key_classes` rows."""
    count_exprs = [
        F.sum(F.when(F.col("counted") == key_col, F.col("members")).otherwise(0)).alias(
            alias
        )
        for alias, key_col in keys_by_alias.items()
    ]
    distinct_classes = key_classes.select(
        *group_cols, "counted", "least_member", "members"
    ).distinct()
    return distinct_classes.groupBy(*group_cols).agg(*count_exprs)
