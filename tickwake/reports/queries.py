"""Report queries over a folder of tables. Each runs only the event study steps it needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_METRIC, DEFAULT_WINDOW, DEFAULT_RULES
from tickwake.plans.dataset import (
    classified_figures,
    company_profiles,
    compute_dataset,
    compute_figures,
    events_with_figures,
)
from tickwake.plans.study import explode_windows
from tickwake.reports import cube, detail, overview, reactions
from tickwake.reports.filters import ReportFilter
from tickwake.reports.tabs import ANSWERS_TABLE, TAB_BUILDERS, stage_tabs
from tickwake.sources.files import SourceFolder, read_tables
from tickwake.sources.store import Snapshot, Store
from tickwake.workspace import materialize, new_work_folder

# Guidance cuts in 2024 with a positive 5-day abnormal return.
POSITIVE_RETURN_CUT_CONDITIONS = (
    "window_days = 5",
    "pct_change <= -2",
    "abnormal_return > 0",
    "announcement_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'",
    "contains(sector, 'e')",
)

# Revisions with a negative abnormal return over a window of three or more trading days.
SUSTAINED_LOSS_CONDITIONS = ("window_days >= 3", "abnormal_return < 0")

# EPS guidance cuts in the 5-day window.
EARNINGS_CUTS_FILTER = ReportFilter(
    metric_type="eps", window_days=5, revision_type="lowered"
)

# Metric columns required by the report tabs.
_TAB_COLUMNS = (
    "ticker",
    "sector",
    "event_id",
    "announcement_date",
    "metric_id",
    "metric_type",
    "revision_type",
    "pct_change",
    "windows",
)


def _load_single_window_dataset(
    spark: SparkSession, data_dir: str, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the wide dataset for a single window, giving one row per metric."""
    return compute_dataset(SourceFolder(spark, data_dir), [window_days])


def _publish_tabs(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tabs: str
) -> Snapshot:
    """Publish the datasets and request responses for ``tabs``, by default to a new store."""
    source = SourceFolder(spark, data_dir)
    metrics = compute_figures(source).select(*_TAB_COLUMNS)
    dataset = explode_windows(
        metrics if tabs == ("reactions",) else materialize(metrics)
    )
    store = Store(spark, store_dir or new_work_folder(spark, "report"))
    return stage_tabs(
        store.snapshot(), dataset, source.read("report_requests"), tabs
    ).publish()


def sector_reaction(
    spark: SparkSession, data_dir: str, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute abnormal return statistics per sector, ranked by mean (day 1 by default)."""
    return reactions.compute_sector_statistics(
        _load_single_window_dataset(spark, data_dir, window_days), window_days
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the dataset."""
    companies, events, metrics = read_tables(
        spark, data_dir, "companies", "guidance_events", "guidance_metrics"
    )
    enriched_events = events.join(company_profiles(companies), "company_id")
    return overview.summarize_announcement_coverage(
        events_with_figures(enriched_events, metrics)
    )


def revision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guidance metrics by revision type."""
    return overview.revision_mix(classified_figures(SourceFolder(spark, data_dir)))


def revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by month and revision type."""
    return overview.count_monthly_revisions(
        classified_figures(SourceFolder(spark, data_dir))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs for the full dataset as numbers."""
    return overview.compute_headlines(_load_single_window_dataset(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs for the full dataset, formatted for display."""
    return overview.build_headline_cards(_load_single_window_dataset(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sectors, metric types and windows that reports can be filtered by."""
    metrics = classified_figures(SourceFolder(spark, data_dir))
    filter_values = metrics.select("sector", "metric_type", "quarantined").distinct()
    windows = F.when(~F.col("quarantined"), F.lit(list(DEFAULT_RULES.windows)))
    return overview.get_available_filters(
        filter_values.withColumn("window_days", F.explode_outer(windows))
    )


def reaction_by_magnitude(
    spark: SparkSession,
    data_dir: str,
    metric_type: str = DEFAULT_METRIC,
    window_days: int = DEFAULT_WINDOW,
    bins: int = 5,
) -> DataFrame:
    """Compute the mean abnormal return per equal-width bucket of percent change.

    Defaults to revenue revisions, the day-1 window and five buckets.
    """
    dataset = _load_single_window_dataset(spark, data_dir, window_days)
    return reactions.compute_bucket_returns(dataset, metric_type, window_days, bins)


def magnitude_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each revenue revision to an equal-width bucket of percent change."""
    return reactions.bucket_revisions(_load_single_window_dataset(spark, data_dir))


def market_cap_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean day-1 abnormal return by market cap tier."""
    return reactions.compute_size_tier_returns(
        _load_single_window_dataset(spark, data_dir)
    )


def sector_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sectors by mean day-1 abnormal return, with labels for a bar chart."""
    return reactions.rank_sectors(_load_single_window_dataset(spark, data_dir))


def reaction_distribution(
    spark: SparkSession, data_dir: str, report_filter: ReportFilter = ReportFilter()
) -> DataFrame:
    """Compute box-plot statistics of the abnormal return in each window."""
    filtered = report_filter.apply(compute_dataset(SourceFolder(spark, data_dir)))
    return reactions.compute_box_statistics(
        reactions.compute_return_frequencies(filtered)
    )


def sector_revision_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean day-1 abnormal returns, with sectors as rows and revision types as columns."""
    return reactions.pivot_sector_returns(_load_single_window_dataset(spark, data_dir))


def reaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by sector, cap tier, metric type and revision type, with all subtotals."""
    return cube.compute_subtotals(compute_figures(SourceFolder(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sector's ten highest and ten lowest day-1 abnormal returns."""
    return reactions.find_sector_extremes(_load_single_window_dataset(spark, data_dir))


def magnitude_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of revenue percent change against day-1 abnormal return."""
    return reactions.get_scatter_points(_load_single_window_dataset(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of up to 500 scatter points per revision type."""
    return reactions.sample_points(magnitude_points(spark, data_dir))


def filtered_dataset(
    spark: SparkSession,
    data_dir: str,
    report_filter: ReportFilter = EARNINGS_CUTS_FILTER,
) -> DataFrame:
    """Filter the wide dataset by sector, metric type, window and revision type."""
    return report_filter.apply(compute_dataset(SourceFolder(spark, data_dir)))


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table of distinct revisions and their rounded abnormal returns."""
    return detail.get_detail_rows(compute_dataset(SourceFolder(spark, data_dir)))


def detail_filter(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[Column | str] = POSITIVE_RETURN_CUT_CONDITIONS,
) -> DataFrame:
    """Return the detail rows that meet all user-supplied conditions."""
    return detail.filter_details(detail_table(spark, data_dir), conditions)


def detail_page(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "abnormal_return",
    descending: bool = True,
    page: int = 3,
    report_filter: ReportFilter = ReportFilter(),
    conditions: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply any filters and conditions, then return one page of details sorted by ``sort_by``."""
    details = detail.get_detail_rows(filtered_dataset(spark, data_dir, report_filter))
    filtered = detail.filter_details(details, conditions)
    return detail.paginate_details(filtered, sort_by, descending, page)


def detail_browse(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[Column | str] = SUSTAINED_LOSS_CONDITIONS,
    sort_by: str = "pct_change",
    descending: bool = True,
    page: int | None = None,
) -> DataFrame:
    """Filter, sort and paginate the detail rows for each data tab request."""
    source = SourceFolder(spark, data_dir)
    requests = source.read("report_requests").filter("tab = 'data'")
    dataset = compute_dataset(source)
    return detail.browse_details(
        dataset, requests, conditions, sort_by, descending, page
    )


def sorted_dataset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide dataset, newest announcement first, and return each row's position."""
    metrics = compute_figures(SourceFolder(spark, data_dir))
    exported = detail.export_dataset(
        metrics, output_dir or new_work_folder(spark, "export")
    )
    return exported.select(
        "position",
        "announcement_date",
        "ticker",
        "metric_id",
        "window_days",
        "abnormal_return",
    )


def report_overview_tab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each request's headline KPIs, revision mix and timeline; return the KPIs."""
    return _publish_tabs(spark, data_dir, store_dir, "overview").read(
        "overview_headlines"
    )


def report_revisions_tab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each request's scatter points and box plots; return the points."""
    return _publish_tabs(spark, data_dir, store_dir, "revisions").read(
        "revisions_points"
    )


def report_reactions_tab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return each request's box-plot statistics of abnormal returns per window."""
    return _publish_tabs(spark, data_dir, store_dir, "reactions").read(
        "reactions_boxes"
    )


def report_sectors_tab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each request's sector ranking and sector-by-revision pivot; return the ranking."""
    return _publish_tabs(spark, data_dir, store_dir, "sectors").read("sectors_ranking")


def report_data_tab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return each request's detail table."""
    return _publish_tabs(spark, data_dir, store_dir, "data").read("data_details")


def report_request_answers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish all tabs; return each request's status, with its cards or the reason it is empty."""
    return (
        _publish_tabs(spark, data_dir, store_dir, *TAB_BUILDERS)
        .read(ANSWERS_TABLE)
        .drop("tab")
    )
