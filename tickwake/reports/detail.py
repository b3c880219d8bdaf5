"""Build, filter and paginate the detail table, and export the full dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.operators.joins import join_lookup
from tickwake.operators.ordered_files import read_in_order, sort_for_files
from tickwake.operators.ranking import with_position
from tickwake.operators.selection import SortOrder, rows_at_positions
from tickwake.plans.dataset import DATASET_COLUMNS
from tickwake.plans.study import explode_windows
from tickwake.reports.filters import RequestMatcher
from tickwake.workspace import new_work_folder

# The detail table's columns, in display order.
DETAIL_COLUMNS = (
    "ticker",
    "sector",
    "announcement_date",
    "metric_type",
    "revision_type",
    "pct_change",
    "abnormal_return",
    "window_days",
)
PAGE_SIZE = 25

# Pages up to this row position use a top-N query; later pages are selected by rank.
_TOP_ROWS_LIMIT = 10_000


def get_detail_rows(dataset: DataFrame) -> DataFrame:
    """Select distinct :data:`DETAIL_COLUMNS`, then round returns half to even to 4 places."""
    return _round_returns(dataset.select(*DETAIL_COLUMNS).distinct())


def get_all_window_details(dataset: DataFrame) -> DataFrame:
    """Return :func:`get_detail_rows` for callers that read all windows, shuffling them as one row."""
    *group_keys, return_column, window_column = DETAIL_COLUMNS
    nested = dataset.groupBy(*group_keys).agg(
        F.collect_set(F.struct(return_column, window_column)).alias("returns")
    )
    return _round_returns(nested.select(*group_keys, F.inline("returns")))


def filter_details(details: DataFrame, conditions: Sequence[Column | str]) -> DataFrame:
    """Return the detail rows that meet all conditions, given as columns or Spark SQL strings."""
    for condition in conditions:
        details = details.filter(condition)
    return details


def paginate_details(
    details: DataFrame,
    sort_by: str,
    descending: bool = False,
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page (1-based), with each row's ``position`` in the sort order.

    The other columns break ties, so each row appears on exactly one page. Nulls sort last.
    The full table is never sorted or written, regardless of the page offset.
    """
    order = _build_sort_order(details.columns, sort_by, descending, page, size)
    first, last = (page - 1) * size + 1, page * size
    if last <= _TOP_ROWS_LIMIT:
        numbered = with_position(
            details.orderBy(*order.keys()).limit(last), [], order.keys()
        )
    else:
        numbered = rows_at_positions(details, F.lit(0), order, first, last)
    on_page = F.col("position").between(first, last)
    return numbered.filter(on_page).select(
        F.col("position").cast("bigint"), *details.columns
    )


def browse_details(
    dataset: DataFrame,
    requests: DataFrame,
    conditions: Sequence[Column | str],
    sort_by: str,
    descending: bool = False,
    page: int | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Filter, sort and paginate the detail table for each of ``requests`` in one call.

    Rows that pass a request's sector and revision filters and all ``conditions`` are ordered as
    in :func:`paginate_details`. Each has its ``position`` and ``page`` within the request, and the
    request's total ``pages``. A given ``page`` is selected by rank, without a sort. If omitted,
    all pages are returned: rows are sorted once, in parallel, into files that can serve any page.
    """
    order = _build_sort_order(
        DETAIL_COLUMNS, sort_by, descending, 1 if page is None else page, size
    )
    details = RequestMatcher(requests).match(
        filter_details(get_detail_rows(dataset), conditions)
    )
    if page is None:
        numbered = _add_positions_and_totals(
            details.select("request_id", *DETAIL_COLUMNS), order
        )
    else:
        page_rows = rows_at_positions(
            details, F.col("request_id"), order, (page - 1) * size + 1, page * size
        )
        numbered = page_rows.withColumnRenamed("group", "request_id")
    return numbered.selectExpr(
        "request_id",
        "position",
        f"(position - 1) div {size:d} + 1 AS page",
        f"(total - 1) div {size:d} + 1 AS pages",
        *DETAIL_COLUMNS,
    )


def export_dataset(figures: DataFrame, output_dir: str) -> DataFrame:
    """Write the wide dataset to a new directory, newest announcement first, and read it back.

    ``figures`` holds its windows in an array. Exploding it after the sort means only a fifth as
    many rows are shuffled. The result includes each row's ``position`` in the export.
    """
    ordered = sort_for_files(
        figures, [F.desc("announcement_date"), "ticker", "metric_id"]
    )
    dataset = explode_windows(ordered).select(*DATASET_COLUMNS)
    dataset.write.parquet(output_dir)
    return read_in_order(figures.sparkSession, output_dir, dataset.schema)


def _round_returns(details: DataFrame) -> DataFrame:
    rounded = F.bround("abnormal_return", 4).cast("decimal(10,4)")
    return details.withColumn("abnormal_return", rounded)


def _build_sort_order(
    columns: Sequence[str], sort_by: str, descending: bool, page: int, size: int
) -> SortOrder:
    if sort_by not in columns:
        raise ValueError(f"cannot sort by {sort_by!r}; the columns are {columns}")
    if page < 1 or size < 1:
        raise ValueError(f"page and size start at 1, got {page} and {size}")
    tiebreakers = [name for name in columns if name != sort_by]
    return SortOrder(
        [sort_by, *tiebreakers], descending=[sort_by] if descending else []
    )


def _add_positions_and_totals(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's ``position`` within its request and the request's ``total`` row count."""
    work_dir = new_work_folder(rows.sparkSession, "sorted-details")
    sort_for_files(rows, ["request_id", *order.keys()]).write.parquet(work_dir)
    numbered = read_in_order(rows.sparkSession, work_dir, rows.schema)
    request_ranges = numbered.groupBy("request_id").agg(
        F.min("position").alias("first"), F.count("*").alias("total")
    )
    joined = join_lookup(numbered, request_ranges, ["request_id"], spread_by="position")
    return joined.withColumn("position", F.col("position") - F.col("first") + 1)
