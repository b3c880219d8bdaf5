"""Dataset overview: coverage, revision distribution and headline KPIs.

These functions take one row per metric or, where noted, the output of
:func:`summarize_by_sector_and_revision`. ``by`` lists additional grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW, REVISION_TYPES
from tickwake.functions import labels
from tickwake.functions.arithmetic import exact_mean, mean_from_sums, mean_sums
from tickwake.functions.dates import month_label, month_number
from tickwake.operators.distinct_counts import count_distinct_keys, build_key_classes
from tickwake.operators.ranking import with_position


def summarize_dataset_coverage(metrics: DataFrame) -> DataFrame:
    """Return one row with the announcement, metric and company counts and the date range."""
    per_announcement = metrics.groupBy("event_id", "ticker", "announcement_date")
    return summarize_announcement_coverage(
        per_announcement.agg(F.count("*").alias("metrics"))
    )


def summarize_announcement_coverage(announcements: DataFrame) -> DataFrame:
    """Compute :func:`summarize_dataset_coverage` from per-announcement ``metrics`` counts."""
    return announcements.agg(
        F.count("*").alias("total_events"),
        F.coalesce(F.sum("metrics"), F.lit(0)).alias("total_metrics"),
        F.count_distinct("ticker").alias("total_companies"),
        F.min("announcement_date").alias("first_date"),
        F.max("announcement_date").alias("last_date"),
    )


def summarize_by_sector_and_revision(metrics: DataFrame) -> DataFrame:
    """Pre-aggregate ``metrics`` by sector and revision type for the overview.

    Any subset of these groups can be re-aggregated exactly. The result has one row per group and
    month, with the metric count (``figures``) and day-1 return sums, plus the
    :func:`build_key_classes` rows for announcements and companies. Its size does not grow with
    the number of metrics.
    """
    group_keys = ["sector", "revision_type"]
    month = F.trunc("announcement_date", "month").alias("announcement_date")
    sums = metrics.groupBy(*group_keys, month).agg(
        F.count("*").alias("figures"), *mean_sums(_day_one_return())
    )
    key_classes = build_key_classes(metrics, group_keys, "event_id").union(
        build_key_classes(metrics, group_keys, "ticker")
    )
    return sums.unionByName(key_classes, allowMissingColumns=True)


def compute_headlines_from_summary(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact headline KPIs per group of :func:`summarize_by_sector_and_revision` rows."""
    aggregates = summary.groupBy(*by).agg(
        _percent_raised(F.col("figures")), mean_from_sums().alias("avg_day1_abnormal")
    )
    counts = count_distinct_keys(
        summary, by, total_events="event_id", total_companies="ticker"
    )
    return counts.join(aggregates, list(by))


def revision_mix(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count metrics per non-null revision type. Also accepts a summary.

    The most frequent type has ``position`` 1.
    """
    counts = _count_revisions(metrics, *by)
    return with_position(counts, by, [F.desc("metric_count"), "revision_type"])


def count_monthly_revisions(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count metrics per month and non-null revision type. Also accepts a summary.

    ``type_order`` is the display order of the revision types.
    """
    month = month_number(F.col("announcement_date")).alias("month")
    return _count_revisions(metrics, *by, month).withColumns(
        {
            "month": month_label(F.col("month")),
            "type_order": labels.category_order(F.col("revision_type"), REVISION_TYPES),
        }
    )


def compute_headlines(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute announcement and company counts, percent raised and mean day-1 abnormal return.

    ``metrics`` must include day-1 returns. Metrics of unknown revision type count as not raised.
    """
    return cast_headlines_to_double(_compute_exact_headlines(metrics, by))


def build_headline_cards(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the KPIs of :func:`compute_headlines` as four rows of display text."""
    return format_headlines_as_cards(_compute_exact_headlines(metrics, by), by)


def cast_headlines_to_double(headlines: DataFrame) -> DataFrame:
    """Cast the exact percent raised and mean return to double."""
    columns = "pct_raised", "avg_day1_abnormal"
    return headlines.withColumns({name: F.col(name).cast("double") for name in columns})


def format_headlines_as_cards(
    headlines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Format each row of exact headline KPIs as four rows of display text."""
    # Keyed by card label, in display order.
    cards = {
        "Total Events": labels.count_label(F.col("total_events")),
        "Companies": labels.count_label(F.col("total_companies")),
        "% Raised": labels.percent_label(F.col("pct_raised"), 1),
        "Avg Day-1 Abnormal Return": labels.percent_label(
            F.col("avg_day1_abnormal"), 2
        ),
    }
    card_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            text.alias("value"),
        )
        for position, (label, text) in enumerate(cards.items(), start=1)
    ]
    return headlines.select(*by, F.inline(F.array(*card_structs)))


def get_available_filters(dataset: DataFrame) -> DataFrame:
    """Return the wide dataset's distinct sectors, metric types and windows, in menu order."""
    filter_columns = ["sector", "metric_type", "window_days"]
    options = (
        dataset.select(filter_columns)
        .distinct()
        .withColumn("window_days", F.col("window_days").cast("string"))
        .unpivot([], filter_columns, "kind", "value")
        .dropna()
        .distinct()
    )
    kind, value = F.col("kind"), F.col("value")
    numeric_sort_key = F.when(kind == "window_days", value.try_cast("int"))
    label = (
        F.when(kind == "window_days", labels.window_label(value))
        .when(kind == "metric_type", labels.title_label(value))
        .otherwise(value)
    )
    return with_position(options, ["kind"], [numeric_sort_key, value]).withColumn(
        "label", label
    )


def _count_revisions(metrics: DataFrame, *group_keys: Column | str) -> DataFrame:
    count = F.sum("figures") if "figures" in metrics.columns else F.count("*")
    counts = metrics.groupBy(*group_keys, "revision_type").agg(
        count.alias("metric_count")
    )
    return counts.dropna(subset=["revision_type", "metric_count"])


def _compute_exact_headlines(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    return metrics.groupBy(*by).agg(
        F.count_distinct("event_id").alias("total_events"),
        F.count_distinct("ticker").alias("total_companies"),
        _percent_raised(F.lit(1)),
        exact_mean(_day_one_return()).alias("avg_day1_abnormal"),
    )


def _percent_raised(metric_count: Column) -> Column:
    raised_count = F.sum(F.when(F.col("revision_type") == "raised", metric_count)).cast(
        "decimal(19,0)"
    )
    return F.coalesce(
        F.try_divide(raised_count * 100, F.sum(metric_count)), F.lit(0)
    ).alias("pct_raised")


def _day_one_return() -> Column:
    return F.when(F.col("window_days") == DEFAULT_WINDOW, F.col("abnormal_return"))
