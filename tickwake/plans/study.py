"""Build the event study: each guidance metric with its market reaction or quarantine reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.revisions import is_positive_revision
from tickwake.operators.joins import join_large_lookup
from tickwake.plans.normalize import (
    fill_derived_values,
    with_derived_values,
    with_events,
)
from tickwake.plans.returns import COMPANY_DAY

NO_EVENT = "no_event"


def build_study_metrics(
    metrics: DataFrame,
    events: DataFrame,
    reactions: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    include_orphans: bool = False,
) -> DataFrame:
    """Return one row per metric that has an event, with the columns of all three inputs.

    Metrics whose results fit the storage types are normalised and get a ``windows`` array. The rest
    are quarantined: they keep their source values, have no windows, and get a ``reason``.
    Windows stay in an array so that joins shuffle one row per metric instead of five.
    ``include_orphans`` also keeps metrics without an event, unchanged and with reason ``no_event``.
    """
    events = events.withColumnRenamed("id", "event_id")
    event_reactions = join_large_lookup(
        events, reactions, COMPANY_DAY, spread_by="event_id"
    )
    event_metrics = with_events(
        metrics, event_reactions, "left" if include_orphans else "inner"
    )
    flagged_metrics = with_derived_values(event_metrics, rules).selectExpr(
        "*",
        f"""CASE WHEN return_overflow IS NULL THEN '{NO_EVENT}'
                 WHEN overflow THEN 'change_overflow'
                 WHEN return_overflow THEN 'return_overflow' END AS reason""",
    )
    return (
        fill_derived_values(flagged_metrics, where="reason IS NULL")
        .withColumn("windows", F.expr("CASE WHEN reason IS NULL THEN windows END"))
        .drop("overflow", "return_overflow")
    )


def explode_windows(metrics: DataFrame) -> DataFrame:
    """Explode to one row per metric and window. A metric without windows keeps one row with nulls."""
    is_positive = F.when(
        F.isnotnull("window_days"), is_positive_revision(F.col("revision_type"))
    )
    return (
        metrics.select("*", F.inline_outer("windows"))
        .withColumn("is_positive_revision", is_positive)
        .drop("windows")
    )


def abnormal_return_at(window_days: int) -> Column:
    """Get a metric's abnormal return for the given window, or null if it is not in ``windows``."""
    position = F.array_position("windows.window_days", window_days).cast("int")
    return F.get("windows", position - 1)["abnormal_return"]
