"""Query the study's intermediate results from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwake.domain import DEFAULT_WINDOW
from tickwake.plans.dataset import FIGURE_COLUMNS, compute_dataset, compute_figures
from tickwake.plans.normalize import FILLED_COLUMNS, normalize
from tickwake.sources.files import SourceFolder


def normalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every guidance metric with its midpoints, direction, percent change and signed change."""
    metrics = SourceFolder(spark, data_dir).read("guidance_metrics")
    return normalize(metrics.withColumnRenamed("id", "metric_id")).select(
        "metric_id", "event_id", "metric_type", *FILLED_COLUMNS, "unit", "overflow"
    )


def full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per metric and window, with its company, event and returns."""
    return compute_dataset(SourceFolder(spark, data_dir))


def distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide dataset with one row per metric and no window columns."""
    return compute_figures(SourceFolder(spark, data_dir), [DEFAULT_WINDOW]).select(
        *FIGURE_COLUMNS
    )
