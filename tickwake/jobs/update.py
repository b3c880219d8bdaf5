"""Incrementally update a live store: ingest companies, announcements and prices in one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.jobs import announcements, benchmarks, companies, event_study, prices
from tickwake.plans.dataset import company_events
from tickwake.plans.normalize import FILLED_COLUMNS, with_events
from tickwake.plans.reach import events_affected_by_index, events_affected_by_prices
from tickwake.sources.files import Tables
from tickwake.sources.store import Snapshot, Store


def update_store(
    store: Store, inboxes: Tables, index_bars: DataFrame | None = None
) -> Snapshot:
    """Atomically apply the three inboxes and any ``index_bars`` to a store with study results.

    Companies are upserted first so that their announcements and prices are accepted in the same
    run. The study then runs once, using the stored rules, on new announcements and those affected
    by new bars. The result matches a full study of the supplied metrics on the final bars. The
    update is idempotent, including after an interrupted run.
    """
    before = store.snapshot()
    rules = event_study.get_stored_rules(before)
    staged = companies.stage_companies(before, inboxes.read("company_inbox"))
    staged, new_events = announcements.stage_announcements(
        staged, inboxes.read("announcement_inbox")
    )
    staged, bars = prices.stage_price_lines(staged, inboxes.read("price_inbox"))
    affected_events = [new_events, events_affected_by_prices(before, bars, rules)]
    if index_bars is not None:
        staged = benchmarks.stage_index_bars(staged, index_bars)
        affected_events.append(events_affected_by_index(before, staged, rules))
    updated, _ = event_study.stage_partial_study(staged, affected_events)
    return updated.publish()


def event_states(snapshot: Snapshot, window_days: int = 20) -> DataFrame:
    """Return each announcement with its origin, child row counts and one window's abnormal return.

    ``origin_id`` is the event ID for ``loaded`` rows and the message ID for ``inbox`` rows.
    """
    return_column = f"abnormal_{window_days}"
    is_target_window = F.col("window_days") == window_days
    windows_by_metric = snapshot.read("event_windows").groupBy(
        F.col("metric_id").alias("id")
    )
    abnormal_return = F.max(F.when(is_target_window, F.col("abnormal_return"))).alias(
        return_column
    )
    metric_stats = (
        snapshot.read("guidance_metrics")
        .join(
            windows_by_metric.agg(F.count("*").alias("windows"), abnormal_return),
            "id",
            "left",
        )
        .groupBy("event_id")
        .agg(F.count("*"), F.sum("windows"), F.max(return_column))
        .toDF("event_id", "metrics", "windows", return_column)
    )
    document_counts = snapshot.read("source_documents").groupBy("event_id").count()
    return (
        company_events(snapshot, "left")
        .join(snapshot.read(announcements.ACCEPTED_TABLE), "event_id", "left")
        .join(metric_stats, "event_id", "left")
        .join(document_counts.toDF("event_id", "documents"), "event_id", "left")
        .selectExpr(
            "IF(message_id IS NULL, 'loaded', 'inbox') AS origin",
            "coalesce(message_id, event_id) AS origin_id",
            "announcement_date",
            "ticker",
            "sector",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("metrics", "documents", "windows")
            ),
            return_column,
        )
    )


def get_metric_states(
    snapshot: Snapshot, windows: tuple[int, ...] = (1, 20)
) -> DataFrame:
    """Return each stored metric with its origin, values, and abnormal returns or quarantine reason.

    A ``loaded`` metric is identified by its ID, and an ``inbox`` metric by message ID and position.
    """
    window_days = F.col("window_days")
    abnormal_return = F.col("abnormal_return")
    returns = (
        snapshot.read("event_windows")
        .filter(window_days.isin(*windows))
        .groupBy("metric_id")
        .agg(
            *(
                F.max(F.when(window_days == n, abnormal_return)).alias(f"abnormal_{n}")
                for n in windows
            )
        )
    )
    return (
        with_events(snapshot.read("guidance_metrics"), company_events(snapshot), "left")
        .join(snapshot.read(announcements.METRIC_ORIGINS_TABLE), "metric_id", "left")
        .join(
            snapshot.read(event_study.QUARANTINE_TABLE)["metric_id", "reason"],
            "metric_id",
            "left",
        )
        .join(returns, "metric_id", "left")
        .selectExpr(
            "IF(message_id IS NULL, 'loaded', 'inbox') AS origin",
            "coalesce(message_id, metric_id) AS origin_id",
            "coalesce(figure_no, 0) AS figure_no",
            "ticker",
            "sector",
            *FILLED_COLUMNS,
            "reason",
            *returns.columns[1:],
        )
    )
