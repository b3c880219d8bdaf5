"""Select the rows at given positions in a sort order without sorting the whole table.

Based on the Floyd-Rivest selection algorithm. Two pivots that bracket the target positions are
picked from a bounded random sample, and their exact ranks are found by counting. Each iteration
leaves about 5% of the rows between the pivots, until few enough remain to rank directly. Sampling
affects only the number of iterations, never the result.
"""

from collections.abc import Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.operators.joins import join_lookup
from tickwake.workspace import materialize

_SAMPLE_ROWS = 1 << 13


@dataclass(frozen=True)
class SortOrder:
    """A sort order over ``columns``, ascending unless listed in ``descending``. Nulls sort last."""

    columns: Sequence[str]
    descending: Collection[str] = ()

    def keys(self, row: Column | None = None) -> list[Column]:
        """Return sort expressions for top-level columns, or for the fields of the struct ``row``."""
        sort_cols = {
            name: F.col(name) if row is None else row[name] for name in self.columns
        }
        return [
            (
                column.desc_nulls_last()
                if name in self.descending
                else column.asc_nulls_last()
            )
            for name, column in sort_cols.items()
        ]

    def precedes(self, row: Column, other: Column) -> Column:
        """Return whether the struct ``row`` sorts strictly before ``other``."""
        comparisons = []
        for name in self.columns:
            left, right = row[name], other[name]
            is_before = left > right if name in self.descending else left < right
            comparisons.append(
                F.when(~left.eqNullSafe(right), F.coalesce(is_before, right.isNull()))
            )
        return F.coalesce(*comparisons, F.lit(False))


def rows_at_positions(
    df: DataFrame, group_key: Column, order: SortOrder, first: int, last: int
) -> DataFrame:
    """Select the rows at 1-based positions ``first`` to ``last`` for each non-null ``group_key``.

    Returns ``group``, its ``total`` row count, ``position`` and the sort columns. ``df`` is cached
    while iterating. Duplicate rows are counted, never collected, regardless of their number.
    """
    with ExitStack() as cache_stack:

        def persist_with_cleanup(stage_df: DataFrame) -> DataFrame:
            cache_stack.callback(stage_df.unpersist)
            return stage_df.persist()

        candidates = persist_with_cleanup(
            df.select(group_key.alias("group"), F.struct(*order.columns).alias("row"))
        )
        total = F.count("*")
        null_row = F.lit(None).cast(candidates.schema["row"].dataType)
        initial_bounds = _make_bound(null_row, F.lit(0), F.lit(0)), _make_bound(
            null_row, total, total
        )
        group_stats = (
            candidates.groupBy("group")
            .agg(total, *initial_bounds)
            .toDF("group", "total", "low", "high")
        )
        bounds = materialize(
            group_stats.filter(F.isnotnull("group") & (F.col("total") >= first))
        )
        while not bounds.filter(
            _count_between_bounds() > _SAMPLE_ROWS + 2 * (last - first)
        ).isEmpty():
            bounds = materialize(_narrow_bounds(candidates, bounds, order, first, last))
            candidates = persist_with_cleanup(
                _filter_between_bounds(candidates, bounds, order).select("group", "row")
            )
        selected_rows = _select_positions(candidates, bounds, order, first, last)
        return materialize(selected_rows.select("group", "total", "position", "row.*"))


def _make_bound(row: Column, count_before: Column, count_through: Column) -> Column:
    """Build a struct of ``row`` and the row counts before it and through its last duplicate."""
    counts = count_before.cast("bigint").alias("before"), count_through.cast(
        "bigint"
    ).alias("through")
    return F.struct(row.alias("row"), *counts)


def _count_between_bounds() -> Column:
    """Return the number of rows strictly between the ``low`` and ``high`` bounds."""
    return F.col("high.before") - F.col("low.through")


def _join_on_group(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return join_lookup(df, lookup_df, ["group"], spread_by="row")


def _filter_between_bounds(
    df: DataFrame, bounds: DataFrame, order: SortOrder
) -> DataFrame:
    row = F.col("row")
    low = F.col("low.row")
    high = F.col("high.row")
    is_after_low = low.isNull() | order.precedes(low, row)
    return _join_on_group(df, bounds).filter(
        is_after_low & (high.isNull() | order.precedes(row, high))
    )


def _narrow_bounds(
    candidates: DataFrame, bounds: DataFrame, order: SortOrder, first: int, last: int
) -> DataFrame:
    """Narrow the bounds using sampled pivots, ignoring any on the wrong side of the target range."""
    row = F.col("row")
    group_window = Window.partitionBy("group")
    ranges = bounds.select(
        "group",
        F.col("low.through").alias("passed"),
        _count_between_bounds().alias("gap"),
    )
    sample = _join_on_group(candidates, ranges).filter(
        F.rand() * F.col("gap") < _SAMPLE_ROWS
    )
    row_number = F.row_number().over(group_window.orderBy(*order.keys(row)))
    ranked_sample = sample.withColumns(
        {"place": row_number, "drawn": F.count("*").over(group_window)}
    )

    def select_pivot(position: int, direction: int) -> Column:
        """Select the sampled row four standard errors from ``position`` in the given direction."""
        sample_size = F.col("drawn")
        expected_rank = (position - F.col("passed")) / F.col("gap") * sample_size
        pivot_rank = F.least(
            F.greatest(expected_rank, F.lit(0)), sample_size
        ) + direction * 2 * F.sqrt(sample_size)
        return F.max(F.when(F.col("place") == F.ceil(pivot_rank), row))

    def rank_pivot(name: str) -> Column:
        is_before = order.precedes(row, F.col(name))
        is_after = order.precedes(F.col(name), row)
        return F.array(F.count_if(is_before), F.count_if(~is_after)).alias(
            f"{name}_ranks"
        )

    def pivot_to_bound(name: str) -> Column:
        offset = F.col("low.through")
        ranks = F.col(f"{name}_ranks")
        return F.when(
            F.isnotnull(name),
            _make_bound(F.col(name), offset + ranks[0], offset + ranks[1]),
        )

    pivot_exprs = select_pivot(first, -1).alias("lower"), select_pivot(last, 1).alias(
        "upper"
    )
    pivots = materialize(ranked_sample.groupBy("group").agg(*pivot_exprs))
    pivot_ranks = (
        _join_on_group(candidates, pivots)
        .groupBy("group")
        .agg(rank_pivot("lower"), rank_pivot("upper"))
    )
    lower = pivot_to_bound("lower")
    upper = pivot_to_bound("upper")
    return bounds.join(pivots.join(pivot_ranks, "group"), "group", "left").select(
        "group",
        "total",
        F.when(lower["before"] < first, lower).otherwise(F.col("low")).alias("low"),
        F.when(upper["through"] >= last, upper).otherwise(F.col("high")).alias("high"),
    )


def _select_positions(
    candidates: DataFrame, bounds: DataFrame, order: SortOrder, first: int, last: int
) -> DataFrame:
    """Select the target positions from the remaining candidates and the rows equal to a bound."""
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(*order.keys(F.col("row")))
    )
    inner_rows = _join_on_group(candidates, bounds).withColumn(
        "position", F.col("low.through") + row_number
    )
    start = F.greatest(F.col("before") + 1, F.lit(first))
    end = F.least("through", F.lit(last))
    boundary_rows = (
        bounds.select(
            "group", "total", F.inline(F.array_distinct(F.array("low", "high")))
        )
        .filter(start <= end)
        .select(
            "group", "total", "row", F.explode(F.sequence(start, end)).alias("position")
        )
    )
    return (
        inner_rows.select(boundary_rows.columns)
        .filter(F.col("position").between(first, last))
        .union(boundary_rows)
    )
