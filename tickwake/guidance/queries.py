"""Guidance queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwake.guidance import announcements, history
from tickwake.plans.dataset import company_figures
from tickwake.plans.normalize import announced_figures
from tickwake.sources.files import SourceFolder, read_tables

_EVENTS_AND_METRICS = ("guidance_events", "guidance_metrics")
_EVENTS_AND_DOCUMENTS = ("guidance_events", "source_documents")


def guidance_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time history of each outlook, flagging mismatched prior values."""
    metrics = announced_figures(*read_tables(spark, data_dir, *_EVENTS_AND_METRICS))
    return history.build_outlook_history(metrics)


def revision_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's runs of consecutive revisions of the same type."""
    return history.find_streaks(
        announced_figures(*read_tables(spark, data_dir, *_EVENTS_AND_METRICS))
    )


def sector_revision_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raises minus cuts as a share of all revisions, per sector and month."""
    return history.sector_breadth(company_figures(SourceFolder(spark, data_dir)))


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each announcement with its filings and their retrieval lag."""
    return announcements.with_documents(
        *read_tables(spark, data_dir, *_EVENTS_AND_DOCUMENTS)
    )


def linked_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group announcements by shared filings to find duplicates and chains of follow-ups."""
    return announcements.group_events_by_filing(
        *read_tables(spark, data_dir, *_EVENTS_AND_DOCUMENTS)
    )


def overlapping_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each announcement, count the company's others whose event windows may overlap it."""
    (events,) = read_tables(spark, data_dir, "guidance_events")
    return announcements.count_nearby_announcements(events)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count announcements per month and estimate monthly and cumulative distinct companies."""
    return announcements.monthly_coverage(
        *read_tables(spark, data_dir, *_EVENTS_AND_METRICS)
    )
