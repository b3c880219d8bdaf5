"""Validate the wide dataset before reports use it."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickwake.domain import METRIC_TYPES


class InvalidDataset(ValueError):
    """Raised when the wide dataset fails validation."""


def get_validation_summary(dataset: DataFrame) -> DataFrame:
    """Return one row of counts with the ``failure``, if any: ``empty`` or ``unknown_metric_type``."""
    is_known_type = F.coalesce(F.col("metric_type").isin(*METRIC_TYPES), F.lit(False))
    counts_by_metric = dataset.groupBy("event_id", "metric_id").agg(
        F.count("*").alias("rows"), F.count_if(~is_known_type).alias("unknown")
    )
    totals = counts_by_metric.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_distinct("event_id").alias("events"),
        F.count("metric_id").alias("metrics"),
        F.coalesce(F.sum("unknown"), F.lit(0)).alias("unknown_type_rows"),
    )
    failure_reason = F.when(F.col("events") == 0, "empty").when(
        F.col("unknown_type_rows") > 0, "unknown_metric_type"
    )
    return totals.withColumn("failure", failure_reason).withColumn(
        "passed", F.isnull("failure")
    )


def require_valid(dataset: DataFrame) -> Row:
    """Return the :func:`get_validation_summary` row, or raise :class:`InvalidDataset` on failure."""
    summary = get_validation_summary(dataset).first()
    if not summary.passed:
        raise InvalidDataset(f"the dataset failed validation: {summary.asDict()}")
    return summary
