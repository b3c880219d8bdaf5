"""Link announcements to their filings and to related announcements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES
from tickwake.functions.dates import month_label, month_number
from tickwake.operators.components import connected_components
from tickwake.operators.joins import join_lookup, left_join_children
from tickwake.plans.dataset import events_with_figures
from tickwake.plans.returns import COMPANY_DAY, join_to_events
from tickwake.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def with_documents(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join announcements to their filings and add the retrieval lag in days."""
    joined = left_join_children(
        events.withColumnRenamed("id", "event_id"),
        documents.withColumnRenamed("id", "document_id"),
        "event_id",
    )
    lag_days = F.datediff(F.col("retrieved_at").cast("date"), "announcement_date")
    return joined.select(
        "event_id",
        "document_id",
        *COMPANY_DAY,
        "doc_type",
        "url",
        lag_days.alias("lag_days"),
    )


def group_events_by_filing(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Group announcements into connected components by shared filing URL.

    The group id is the lowest event id in the component. Announcements that cite the same URL are
    each linked to the one with the lowest id rather than pairwise, so the edge count is linear
    in the number of citations.
    """
    event_ids = events.select(F.col("id").alias("event_id"))
    citations = documents.filter(F.col("url") != "").join(
        event_ids, "event_id", "left_semi"
    )
    shared_urls = (
        citations.groupBy("url")
        .agg(
            F.min("event_id").alias("first_citer"),
            F.max("event_id").alias("last_citer"),
        )
        .filter("first_citer < last_citer")
    )
    edges = (
        join_lookup(citations, shared_urls, ["url"], spread_by="id")
        .select("event_id", "first_citer")
        .filter("event_id != first_citer")
        .distinct()
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "event_id"
    )
    group_stats = components.groupBy("leader").agg(
        F.min("event_id").alias("group_id"), F.count("*").alias("group_size")
    )
    event_groups = join_lookup(
        components, group_stats, ["leader"], spread_by="event_id"
    )
    return event_ids.join(event_groups, "event_id", "left").select(
        "event_id",
        F.coalesce("group_id", "event_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def count_nearby_announcements(
    events: DataFrame, days: int = DEFAULT_RULES.reach_days
) -> DataFrame:
    """For each announcement, count the company's others on the same date and within ``days``.

    Nearby announcements confound each other's event windows. Counts are aggregated per day and
    then summed over a sliding range window, which avoids a pairwise self-join.
    """
    company_window = Window.partitionBy("company_id").orderBy(
        F.unix_date("announcement_date")
    )

    def count_in_range(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("count").over(company_window.rangeBetween(start, end)), F.lit(0)
        )

    next_date = F.lead("announcement_date").over(company_window)
    daily_counts = events.groupBy(*COMPANY_DAY).count()
    nearby_counts = daily_counts.select(
        *COMPANY_DAY,
        (F.col("count") - 1).alias("same_day"),
        count_in_range(-days, -1).alias("earlier"),
        count_in_range(1, days).alias("later"),
        F.datediff(next_date, "announcement_date").alias("days_to_next"),
    )
    is_isolated = F.col("same_day") + F.col("earlier") + F.col("later") == 0
    return join_to_events(events, nearby_counts.withColumn("isolated", is_isolated))


def monthly_coverage(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count metrics, announcements and distinct companies per month, plus companies to date.

    Distinct companies are estimated with HyperLogLog sketches. The monthly sketches are merged
    for the cumulative count, which avoids a shuffle by company.
    """
    month = month_number(F.col("announcement_date")).alias("month_no")
    events_with_metrics = events_with_figures(events, metrics)
    monthly_stats = events_with_metrics.groupBy(month).agg(
        F.sum("metrics").alias("metrics"),
        F.count("*").alias("events"),
        F.hll_sketch_agg("company_id", _SKETCH_BITS).alias("company_sketch"),
    )
    cumulative_sketch = F.hll_union_agg("company_sketch").over(
        Window.orderBy("month_no")
    )
    return monthly_stats.select(
        month_label(F.col("month_no")).alias("month"),
        "metrics",
        "events",
        F.hll_sketch_estimate("company_sketch").alias("companies"),
        F.hll_sketch_estimate(cumulative_sketch).alias("companies_to_date"),
    )
