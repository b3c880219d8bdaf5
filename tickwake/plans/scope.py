"""Read study inputs from the store, either in full or pruned to a subset of events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.dates import month_number
from tickwake.operators.joins import prefilter_by_keys
from tickwake.sources.files import Overlay, Tables
from tickwake.sources.layouts import MONTH_COLUMN, SUPERSEDED, UNPLACED
from tickwake.sources.store import Snapshot
from tickwake.workspace import materialize


def read_unsuperseded_bars(snapshot: Snapshot) -> DataFrame:
    """Read stored prices with their metadata columns, excluding versions marked as superseded."""
    return snapshot.read("price_history", notes=True).filter(
        F.col(MONTH_COLUMN) != SUPERSEDED
    )


def read_store_tables(snapshot: Snapshot) -> Tables:
    """Read the store with prices from :func:`read_unsuperseded_bars`. Metrics include metadata columns."""
    prices = read_unsuperseded_bars(snapshot)
    metrics = snapshot.read("guidance_metrics", notes=True)
    return Overlay(snapshot, {"guidance_metrics": metrics, "price_history": prices})


def prune_tables_to_events(
    snapshot: Snapshot, events: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> Tables:
    """Restrict ``snapshot`` to ``events`` and the rows they may depend on.

    Reads only the price partitions that overlap an event's windows, even if far apart, and only
    the metric partitions for the announcement months. Most unrelated prices and metrics are also
    filtered out before any shuffle. Metrics include their metadata columns.
    """
    events = materialize(events.drop("source_url"))
    start = F.col("announcement_date")
    end = F.date_add("announcement_date", rules.reach_days)
    min_date, max_date, event_months, price_months = events.agg(
        F.min(start),
        F.max(end),
        _months_in_range(start, start),
        _months_in_range(start, end),
    ).first()
    in_date_range = F.col("trade_date").between(F.lit(min_date), F.lit(max_date))
    prices = snapshot.read("price_history", [*price_months, UNPLACED]).filter(
        in_date_range
    )
    metrics = snapshot.read("guidance_metrics", [*event_months, UNPLACED], notes=True)
    prices = prefilter_by_keys(prices, events.select("company_id"))
    metrics = prefilter_by_keys(metrics, events.selectExpr("id AS event_id"))
    return Overlay(
        snapshot,
        {
            "guidance_events": events,
            "guidance_metrics": metrics,
            "price_history": prices,
        },
    )


def collect_months_in_ranges(
    date_ranges: DataFrame, start_col: str, end_col: str
) -> list[int]:
    """Collect the distinct months that overlap any of the ``date_ranges``."""
    return date_ranges.agg(_months_in_range(F.col(start_col), F.col(end_col))).first()[
        0
    ]


def _months_in_range(start: Column, end: Column) -> Column:
    month_sequences = F.collect_set(F.sequence(month_number(start), month_number(end)))
    return F.array_distinct(F.flatten(month_sequences))
