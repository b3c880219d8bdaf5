"""Query a store through Spark SQL views, without running a server or copying tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tickwake.operators.versions import latest_versions
from tickwake.plans.scope import read_store_tables
from tickwake.sources.schemas import SERIES_COLUMNS, STORE_TABLES, get_field_names
from tickwake.sources.store import Snapshot

# Per-company summary of the store. Child tables are aggregated before joining to their parents, so
# neither a heavily duplicated announcement nor a large company causes join key skew.
COMPANY_HOLDINGS_SQL = """
WITH by_metric AS (
    SELECT metric_id, count(*) AS windows,
           max(abnormal_return) FILTER (WHERE window_days = 1) AS day_one
    FROM event_windows
    GROUP BY metric_id
), figures AS (
    SELECT event_id, count(*) AS metrics, sum(windows) AS windows,
           sum(day_one) AS total, count(day_one) AS n
    FROM guidance_metrics LEFT JOIN by_metric ON metric_id = id
    GROUP BY event_id
), filings AS (
    SELECT event_id, count(*) AS documents FROM source_documents GROUP BY event_id
), announced AS (
    SELECT company_id, count(*) AS events, sum(metrics) AS metrics, sum(documents) AS documents,
           sum(windows) AS windows, try_divide(double(sum(total)), sum(n)) AS avg_abnormal
    FROM guidance_events e
    LEFT JOIN figures ON figures.event_id = e.id
    LEFT JOIN filings ON filings.event_id = e.id
    GROUP BY company_id
), index_days AS (
    SELECT trade_date AS index_day FROM benchmark_history WHERE index_name = 'SPY'
), traded AS (
    SELECT /*+ BROADCAST(index_days) */ company_id, count(*) AS bars,
           max_by(close, trade_date) AS last_close, count_if(index_day IS NULL) AS unmatched
    FROM price_history LEFT JOIN index_days ON index_day = trade_date
    GROUP BY company_id
)
SELECT ticker, sector, coalesce(events, 0) AS events, coalesce(metrics, 0) AS metrics,
       coalesce(documents, 0) AS documents, coalesce(windows, 0) AS windows, avg_abnormal,
       coalesce(bars, 0) AS bars, last_close, coalesce(unmatched, 0) AS bars_without_benchmark
FROM companies c
LEFT JOIN announced ON announced.company_id = c.id
LEFT JOIN traded ON traded.company_id = c.id
"""


class InvalidQuery(ValueError):
    """Raised when a SQL statement is not a valid query against the store."""


def build_store_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return a snapshot's seven tables with their declared columns and each bar's latest version."""
    tables, views = read_store_tables(snapshot), {}
    for table, fields in STORE_TABLES.items():
        df, columns = tables.read(table), get_field_names(fields)
        if table in SERIES_COLUMNS:
            key_columns = [SERIES_COLUMNS[table], "trade_date"]
            df = latest_versions(
                df, key_columns, [name for name in columns if name not in key_columns]
            )
        views[table] = df.select(columns)
    return views


def register_views(snapshot: Snapshot, prefix: str = "") -> None:
    """Register the tables from :func:`build_store_views` as temporary views ``<prefix><table>``.

    The views stay pinned to this snapshot even if newer ones are published. Register another
    snapshot under a different prefix to compare the two in one query.
    """
    for table, df in build_store_views(snapshot).items():
        df.createOrReplaceTempView(prefix + table)


def run_sql(snapshot: Snapshot, query: str) -> DataFrame:
    """Run a Spark SQL query that references the tables from :func:`build_store_views` by name.

    The names are scoped to this statement, so queries on other snapshots can run concurrently and
    the session's views are unaffected. Non-query statements raise :class:`InvalidQuery`.
    """
    views = build_store_views(snapshot)
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in views)
    escaped_query = query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    try:
        return snapshot.store.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **views)
    except AnalysisException as error:
        raise InvalidQuery(str(error).strip().splitlines()[0]) from error
