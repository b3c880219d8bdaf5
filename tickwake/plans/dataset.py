"""Build the wide dataset for all reports: companies, events, guidance metrics (figures) and windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.operators.joins import join_large_lookup
from tickwake.plans.normalize import (
    announced_figures,
    fill_derived_values,
    with_derived_values,
    with_events,
)
from tickwake.plans.returns import (
    COMPANY_DAY,
    RETURN_COLUMNS,
    find_overflow_dates,
    reactions,
    get_window_prices,
)
from tickwake.plans.study import explode_windows, build_study_metrics
from tickwake.sources.files import Overlay, Tables

# Dataset columns, grouped by source table.
COMPANY_COLUMNS = ("ticker", "company_name", "sector", "exchange", "market_cap_usd")
EVENT_COLUMNS = (
    "event_id",
    "announcement_date",
    "fiscal_year",
    "fiscal_quarter",
    "source_type",
)
METRIC_COLUMNS = (
    "metric_id",
    "metric_type",
    "prior_value",
    "new_value",
    "revision_type",
    "pct_change",
    "abs_change",
    "unit",
)
WINDOW_COLUMNS = ("window_days", *RETURN_COLUMNS, "is_positive_revision")
FIGURE_COLUMNS = (*COMPANY_COLUMNS, *EVENT_COLUMNS, *METRIC_COLUMNS)
DATASET_COLUMNS = (*FIGURE_COLUMNS, *WINDOW_COLUMNS)


def company_profiles(companies: DataFrame) -> DataFrame:
    """Select the company columns, renamed for use in joins."""
    renamed_companies = companies.withColumnsRenamed(
        {"id": "company_id", "name": "company_name"}
    )
    return renamed_companies.select("company_id", *COMPANY_COLUMNS)


def company_events(tables: Tables, how: str = "inner") -> DataFrame:
    """Join events to companies, renaming ``id`` to ``event_id``. Handles skew on ``company_id``."""
    events = tables.read("guidance_events").withColumnRenamed("id", "event_id")
    profiles = company_profiles(tables.read("companies"))
    return join_large_lookup(
        events, profiles, ["company_id"], how, spread_by="event_id"
    )


def events_with_figures(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the events that have metrics, with the metric count in the ``metrics`` column."""
    metric_counts = metrics.groupBy("event_id").agg(F.count("*").alias("metrics"))
    return events.withColumnRenamed("id", "event_id").join(metric_counts, "event_id")


def company_figures(tables: Tables, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Join normalised metrics to their event and company, without reading prices."""
    return announced_figures(
        company_events(tables), tables.read("guidance_metrics"), rules
    )


def classified_figures(tables: Tables, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return the metrics of :func:`compute_figures` with a ``quarantined`` flag instead of windows.

    Intended for reports that show no returns: only the few prices that could overflow are evaluated.
    """
    overflow_dates = find_overflow_dates(tables, rules).withColumn(
        "return_overflow", F.lit(True)
    )
    events = tables.read("guidance_events")
    flagged_events = join_large_lookup(
        events, overflow_dates, COMPANY_DAY, "left", spread_by="id"
    )
    enriched_events = company_events(
        Overlay(tables, {"guidance_events": flagged_events})
    )
    event_metrics = with_events(tables.read("guidance_metrics"), enriched_events)
    flagged_metrics = with_derived_values(event_metrics, rules).selectExpr(
        "*", "overflow OR return_overflow IS NOT NULL AS quarantined"
    )
    return fill_derived_values(flagged_metrics, "NOT quarantined").selectExpr(
        *FIGURE_COLUMNS, "quarantined"
    )


def compute_figures(
    tables: Tables,
    windows: Sequence[int] | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the study on the source tables and return one row per metric with a ``windows`` array.

    Pass ``windows`` to compute and return only the ones needed. Quarantine checks always cover
    all windows.
    """
    if windows is not None and not (windows and set(windows) <= set(rules.windows)):
        raise ValueError(f"windows must be some of {rules.windows}, got {windows}")
    market_reactions = reactions(get_window_prices(tables, rules), windows)
    # Reactions are still partitioned by company and have no hot key, unlike the events.
    company_reactions = market_reactions.join(
        company_profiles(tables.read("companies")), "company_id"
    )
    metrics = tables.read("guidance_metrics")
    events = tables.read("guidance_events")
    study_metrics = build_study_metrics(metrics, events, company_reactions, rules)
    return study_metrics.selectExpr("company_id", *FIGURE_COLUMNS, "windows")


def compute_dataset(
    tables: Tables,
    windows: Sequence[int] | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the wide dataset directly from the source tables; see :func:`compute_figures`."""
    return explode_windows(compute_figures(tables, windows, rules)).selectExpr(
        *DATASET_COLUMNS
    )


def join_dataset(tables: Tables) -> DataFrame:
    """Build the wide dataset using the windows stored by a previous study run."""
    return (
        with_events(tables.read("guidance_metrics"), company_events(tables))
        .join(tables.read("event_windows"), "metric_id", "left")
        .select(*DATASET_COLUMNS)
    )


def join_full_dataset(tables: Tables) -> DataFrame:
    """Return the rows of :func:`join_dataset`, optimised for reading all columns and windows.

    Each metric's windows are collected into an array and the wide event rows are joined last. This
    colocates each event's rows, so they compress well and are pre-aggregated before later shuffles.
    """
    windows_by_metric = tables.read("event_windows").groupBy(
        F.col("metric_id").alias("id")
    )
    windows = windows_by_metric.agg(
        F.collect_list(F.struct(*WINDOW_COLUMNS)).alias("windows")
    )
    metrics = tables.read("guidance_metrics").join(windows, "id", "left")
    event_metrics = with_events(metrics, company_events(tables))
    return event_metrics.select(*FIGURE_COLUMNS, F.inline_outer("windows"))


def distinct_figures(dataset: DataFrame) -> DataFrame:
    """Drop the window columns and deduplicate any subset of the dataset to one row per metric."""
    return dataset.drop(*WINDOW_COLUMNS).distinct()


def figures_at(dataset: DataFrame, window_days: int) -> DataFrame:
    """Select one row per metric with its returns for the given window, without a shuffle.

    Assumes ``dataset`` contains that window for every metric that has any windows.
    """
    return dataset.filter(
        F.isnull("window_days") | (F.col("window_days") == window_days)
    )


def at_window(
    dataset: DataFrame, window_days: Column | int, *required_cols: str
) -> DataFrame:
    """Filter the dataset to rows of the given window where all ``required_cols`` are non-null."""
    condition = F.col("window_days") == window_days
    for name in required_cols:
        condition &= F.isnotnull(name)
    return dataset.filter(condition)


def event_returns(
    dataset: DataFrame, window_days: int, *required_cols: str
) -> DataFrame:
    """Select one row per event with non-null ``required_cols`` and abnormal return for the window."""
    window_rows = at_window(dataset, window_days, "abnormal_return", *required_cols)
    return window_rows.select("event_id", *required_cols, "abnormal_return").distinct()
