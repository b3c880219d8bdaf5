"""Guidance history and trends. Inputs are normalized metrics joined to their announcements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.functions.dates import month_label, month_number
from tickwake.operators.runs import find_runs
from tickwake.operators.versions import latest_versions

OUTLOOK_KEY = ["company_id", "metric_type", "fiscal_year", "fiscal_quarter"]


def build_outlook_history(metrics: DataFrame) -> DataFrame:
    """Build the point-in-time (SCD Type 2) history of each outlook.

    Only the latest metric per day is kept, which also limits each outlook to one row per date.
    ``prior_mismatch`` flags a revision whose prior value differs from the value it replaces.
    """
    latest_per_day = latest_versions(
        metrics.withColumnRenamed("announcement_date", "valid_from"),
        [*OUTLOOK_KEY, "valid_from"],
        ["metric_id", "prior_value", "new_value"],
        version="metric_id",
    )
    outlook_window = Window.partitionBy(*OUTLOOK_KEY).orderBy("valid_from")
    return latest_per_day.select(
        "metric_id",
        *OUTLOOK_KEY,
        "valid_from",
        F.lead("valid_from").over(outlook_window).alias("valid_to"),
        F.col("new_value").alias("guided_value"),
        (F.col("prior_value") != F.lag("new_value").over(outlook_window)).alias(
            "prior_mismatch"
        ),
    )


def find_streaks(metrics: DataFrame) -> DataFrame:
    """Find runs of consecutive revisions of the same type, per company and metric type."""
    partition_cols = ["company_id", "metric_type"]
    classified_metrics = metrics.filter(F.isnotnull("revision_type"))
    runs = find_runs(
        classified_metrics,
        partition_cols,
        ["announcement_date", "metric_id"],
        "revision_type",
    )
    return runs.withColumnsRenamed(
        {
            "run_no": "streak_no",
            "length": "metrics",
            "first": "first_date",
            "last": "last_date",
        }
    )


def sector_breadth(metrics: DataFrame, months: int = 3) -> DataFrame:
    """Compute (raised - lowered) / all revisions per sector, monthly and over trailing ``months``."""
    monthly_counts = (
        metrics.dropna(subset=["sector", "revision_type"])
        .groupBy("sector", month_number(F.col("announcement_date")).alias("month_no"))
        .agg(
            F.count("*").alias("metrics"),
            F.count_if(F.col("revision_type") == "raised").alias("raised"),
            F.count_if(F.col("revision_type") == "lowered").alias("lowered"),
        )
    )
    net_raised = F.col("raised") - F.col("lowered")
    rolling_window = (
        Window.partitionBy("sector").orderBy("month_no").rangeBetween(1 - months, 0)
    )
    return monthly_counts.select(
        "sector",
        month_label(F.col("month_no")).alias("month"),
        "metrics",
        "raised",
        "lowered",
        (net_raised / F.col("metrics")).alias("breadth"),
        (
            F.sum(net_raised).over(rolling_window)
            / F.sum("metrics").over(rolling_window)
        ).alias(f"breadth_{months}m"),
    )
