"""Normalise guidance metrics: fill in range midpoints, direction, percent change and signed change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.functions.revisions import (
    point_or_midpoint,
    revision_direction,
    revision_percent,
)
from tickwake.operators.joins import join_large_lookup
from tickwake.sources.schemas import AMOUNT, PERCENT_CHANGE, TEXT

# Columns filled in by normalisation, mapped to their storage types.
FILLED_COLUMNS = {
    "prior_value": AMOUNT.simpleString(),
    "new_value": AMOUNT.simpleString(),
    "revision_type": TEXT.simpleString(),
    "pct_change": PERCENT_CHANGE.simpleString(),
    "abs_change": AMOUNT.simpleString(),
}


def with_derived_values(
    metrics: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Add columns derived from each metric's values, leaving the source columns unchanged.

    Adds ``derived_<name>`` for each of :data:`FILLED_COLUMNS`. Arithmetic is exact and each
    result is rounded once; a result that overflows its type is null. ``overflow`` flags rows
    where that happened in a column with no source value.
    """
    value_exprs = {
        f"exact_{prefix}_value": point_or_midpoint(
            F.col(f"{prefix}_value"), F.col(f"{prefix}_low"), F.col(f"{prefix}_high")
        )
        for prefix in ("prior", "new")
    }
    prior, new = map(F.col, value_exprs)
    change_exprs = {
        "exact_revision_type": revision_direction(prior, new, rules.reaffirm_band),
        "exact_pct_change": revision_percent(prior, new),
        "exact_abs_change": new - prior,
    }
    derived_exprs = [
        f"try_cast(exact_{name} AS {data_type}) AS derived_{name}"
        for name, data_type in FILLED_COLUMNS.items()
    ]
    overflow_condition = " OR ".join(
        f"({name} IS NULL AND derived_{name} IS NULL AND exact_{name} IS NOT NULL)"
        for name in ("pct_change", "abs_change")
    )
    return (
        metrics.withColumns(value_exprs)
        .withColumns(change_exprs)
        .selectExpr("*", *derived_exprs)
        .selectExpr("*", f"{overflow_condition} AS overflow")
        .drop(*value_exprs, *change_exprs)
    )


def fill_derived_values(metrics: DataFrame, where: str = "true") -> DataFrame:
    """Fill nulls from the :func:`with_derived_values` columns in rows matching ``where``."""
    fill_exprs = {
        name: F.expr(f"coalesce({name}, CASE WHEN {where} THEN derived_{name} END)")
        for name in FILLED_COLUMNS
    }
    return metrics.withColumns(fill_exprs).drop(
        *(f"derived_{name}" for name in FILLED_COLUMNS)
    )


def normalize(metrics: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Fill each metric's missing values and add ``overflow``. Source values take precedence."""
    return fill_derived_values(with_derived_values(metrics, rules))


def announced_figures(
    events: DataFrame, metrics: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise metrics and inner join them to their events, without reading prices."""
    return with_events(
        normalize(metrics, rules), events.withColumnRenamed("id", "event_id")
    )


def with_events(metrics: DataFrame, events: DataFrame, how: str = "inner") -> DataFrame:
    """Join metrics to events, renaming ``id`` to ``metric_id``. Handles skew on ``event_id``."""
    renamed_metrics = metrics.withColumnRenamed("id", "metric_id")
    return join_large_lookup(
        renamed_metrics,
        events,
        ["event_id"],
        how,
        spread_by="metric_id",
        nulls_match=True,
    )
