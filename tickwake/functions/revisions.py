"""Column expressions that classify and measure guidance revisions from prior and new values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwake.domain import POSITIVE_REVISIONS, DEFAULT_RULES
from tickwake.functions.arithmetic import rounded_ratio


def point_or_midpoint(point: Column, low: Column, high: Column) -> Column:
    """Return the point estimate, falling back to the unrounded midpoint if both bounds are set."""
    return F.coalesce(point, (low + high) * F.lit(Decimal("0.5")))


def revision_direction(
    prior: Column, new: Column, tolerance: Decimal = DEFAULT_RULES.reaffirm_band
) -> Column:
    """Classify a revision as ``raised``, ``lowered`` or, within ``tolerance``, ``reaffirmed``.

    The thresholds are multiples of the signed prior, so they swap when it is negative: an
    unchanged loss is classified as raised. Returns null if either value is null.
    """
    return (
        F.when(new > prior * F.lit(1 + tolerance), "raised")
        .when(new < prior * F.lit(1 - tolerance), "lowered")
        .when(prior.isNotNull() & new.isNotNull(), "reaffirmed")
    )


def revision_percent(prior: Column, new: Column) -> Column:
    """Return the change as a percent of ``abs(prior)`` to 4 decimals, or null for a zero prior."""
    return rounded_ratio(new - prior, F.abs(prior)) * 100


def is_positive_revision(revision_type: Column) -> Column:
    """Return whether the revision is positive, or null if its type is null."""
    return revision_type.isin(*POSITIVE_REVISIONS)


def default_unit(metric_type: Column) -> Column:
    """Return the default unit for a metric that does not specify one."""
    return (
        F.when(metric_type == "revenue", "billions")
        .when(metric_type == "eps", "dollars")
        .otherwise("percent")
    )
