"""Micro-batch handlers for report aggregates. They store exact sums, which merge in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW
from tickwake.functions import arithmetic
from tickwake.plans.dataset import at_window, company_figures, compute_dataset
from tickwake.plans.scope import prune_tables_to_events
from tickwake.reports.overview import count_monthly_revisions
from tickwake.sources.files import Overlay
from tickwake.sources.store import Replace, Snapshot

REVISION_COUNTS_TABLE = "revision_counts"
SECTOR_REACTIONS_TABLE = "sector_reactions"


def count_revisions(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Add a batch of guidance metrics to the counts per month and revision type."""
    metrics = company_figures(Overlay(snapshot, {"guidance_metrics": batch}))
    counts = count_monthly_revisions(metrics).drop("type_order")
    if REVISION_COUNTS_TABLE in snapshot:
        counts = (
            counts.unionByName(snapshot.read(REVISION_COUNTS_TABLE))
            .groupBy("month", "revision_type")
            .agg(F.sum("metric_count").alias("metric_count"))
        )
    return snapshot.stage(Replace(REVISION_COUNTS_TABLE, counts))


def track_sector_reactions(
    snapshot: Snapshot, batch: DataFrame, window_days: int = DEFAULT_WINDOW
) -> Snapshot:
    """Merge a batch's abnormal returns into each sector's count, mean and standard deviation."""
    dataset = compute_dataset(prune_tables_to_events(snapshot, batch), [window_days])
    moments = (
        at_window(dataset, window_days, "sector")
        .groupBy("sector")
        .agg(*arithmetic.moment_sums(F.col("abnormal_return")))
    )
    if SECTOR_REACTIONS_TABLE in snapshot:
        existing_moments = snapshot.read(SECTOR_REACTIONS_TABLE).select(moments.columns)
        moments = (
            moments.unionByName(existing_moments)
            .groupBy("sector")
            .agg(*arithmetic.merge_moments())
        )
    statistics = {
        "avg_abnormal": arithmetic.mean_from_moments(),
        "std": arithmetic.stddev_from_moments(),
    }
    return snapshot.stage(
        Replace(SECTOR_REACTIONS_TABLE, moments.withColumns(statistics))
    )
