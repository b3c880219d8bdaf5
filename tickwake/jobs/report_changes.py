"""Compare published report values between two snapshots of a store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.jobs.refresh import DATASET_TABLE
from tickwake.sources.store import Snapshot

# Charts to compare, as name -> (table, item expression, value expression).
_CHARTS = {
    "distribution": ("overview_revision_mix", "revision_type", "metric_count"),
    "timeline": ("overview_timeline", "month || ' ' || revision_type", "metric_count"),
    "sectors": ("sectors_ranking", "sector", "avg_abnormal"),
    "reactions": ("reactions_boxes", "string(window_days)", "median"),
}
# Tables compared by row count only.
_DETAIL_TABLES = {
    "dataset": DATASET_TABLE,
    "revisions": "revisions_points",
    "data": "data_details",
}
_KEY = ["request_id", "report", "item"]


def read_published_values(snapshot: Snapshot, prefix: str = "") -> DataFrame:
    """Read the published ``value`` for each request, ``report`` and ``item``.

    The ``rows`` report holds the row counts of the detail tables across all requests.
    """
    chart_values = [
        snapshot.read(prefix + table).selectExpr(
            "request_id", f"'{name}'", item_expr, value_expr
        )
        for name, (table, item_expr, value_expr) in _CHARTS.items()
    ]
    row_counts = [
        snapshot.read(prefix + table).selectExpr(
            "NULL", "'rows'", f"'{item}'", "double(count(*))"
        )
        for item, table in _DETAIL_TABLES.items()
    ]
    return reduce(DataFrame.union, chart_values + row_counts).toDF(*_KEY, "value")


def diff_reports(before: Snapshot, after: Snapshot, prefix: str = "") -> DataFrame:
    """Return the published values of both snapshots as ``value_before`` and ``value_after``."""
    old, new = (read_published_values(snapshot, prefix) for snapshot in (before, after))
    value_dfs = old.toDF(*_KEY, "value_before"), new.toDF(*_KEY, "value_after")
    combined = value_dfs[0].unionByName(value_dfs[1], allowMissingColumns=True)
    return combined.groupBy(*_KEY).agg(
        *(F.max(name).alias(name) for name in combined.columns[len(_KEY) :])
    )
