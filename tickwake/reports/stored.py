"""Reports on a live store. They read the stored metrics and event windows, never the price data."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from tickwake.concurrency import run_concurrently
from tickwake.domain import DEFAULT_METRIC, DEFAULT_WINDOW
from tickwake.plans.dataset import distinct_figures, figures_at, join_dataset
from tickwake.reports import detail, overview, reactions
from tickwake.reports.filters import ReportFilter
from tickwake.sources.files import Tables
from tickwake.workspace import COMPACT_CODEC, materialize_columns


@dataclass(frozen=True)
class ReportOptions:
    """Filter and display options for a report, with the same semantics as in the tabs.

    The sector and revision type filters in ``choice`` apply to every report. Its metric type and
    window apply only to reports that show a single one. ``bins`` is the number of magnitude buckets.
    """

    choice: ReportFilter = ReportFilter()
    bins: int = 5

    @property
    def metric(self) -> str:
        """The metric type to chart."""
        return self.choice.metric_type or DEFAULT_METRIC

    @property
    def window(self) -> int:
        """The window to chart."""
        return (
            DEFAULT_WINDOW
            if self.choice.window_days is None
            else self.choice.window_days
        )

    def dataset(self, snapshot: Tables) -> DataFrame:
        """Return the store's denormalized dataset, filtered by sector and revision type."""
        base_filter = replace(self.choice, metric_type=None, window_days=None)
        return base_filter.apply(join_dataset(snapshot))


STORE_REPORTS: dict[str, Callable[[DataFrame, ReportOptions], DataFrame]] = {
    "filtered_dataset": lambda df, options: options.choice.apply(df),
    "detail_table": lambda df, _: detail.get_detail_rows(df),
    "filter_options": lambda df, _: overview.get_available_filters(df),
    "revision_summary": lambda df, _: overview.summarize_dataset_coverage(
        distinct_figures(df)
    ),
    "revision_distribution": lambda df, _: overview.revision_mix(distinct_figures(df)),
    "revision_timeline": lambda df, _: overview.count_monthly_revisions(
        distinct_figures(df)
    ),
    "kpi_summary": lambda df, _: overview.compute_headlines(
        figures_at(df, DEFAULT_WINDOW)
    ),
    "kpi_cards": lambda df, _: overview.build_headline_cards(
        figures_at(df, DEFAULT_WINDOW)
    ),
    "sector_reaction": lambda df, options: reactions.compute_sector_statistics(
        df, options.window
    ),
    "sector_mean_return": lambda df, options: reactions.rank_sectors(
        df, options.window
    ),
    "sector_revision_pivot": lambda df, options: reactions.pivot_sector_returns(
        df, options.window
    ),
    "market_cap_reaction": lambda df, options: reactions.compute_size_tier_returns(
        df, options.window
    ),
    "reaction_distribution": lambda df, options: reactions.compute_box_statistics(
        reactions.compute_return_frequencies(
            ReportFilter(metric_type=options.choice.metric_type).apply(df)
        )
    ),
    "magnitude_points": lambda df, options: reactions.get_scatter_points(
        df, options.metric, options.window
    ),
    "reaction_by_magnitude": lambda df, options: reactions.compute_bucket_returns(
        df, options.metric, options.window, options.bins
    ),
}

# SQL expressions for the report, item and position columns of each overview section.
_OVERVIEW_PARTS = {
    "sector_reaction": ("'sector_reaction'", "sector", "position"),
    "reaction_by_magnitude": ("'reaction_by_magnitude'", "string(bucket)", "bucket"),
    "market_cap_reaction": ("'market_cap_reaction'", "cap_tier", "tier_order"),
    "filter_options": ("'options_' || kind", "value", "position"),
}
_OVERVIEW_MEASURES = ("n", "avg_abnormal", "median", "std", "bucket_low", "bucket_high")


def build_store_report(
    snapshot: Tables, name: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Build one of the :data:`STORE_REPORTS`, with the same columns as the query of that name."""
    return STORE_REPORTS[name](options.dataset(snapshot), options)


def build_store_overview(
    snapshot: Tables, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Union a snapshot's sector statistics, magnitude buckets, market cap tiers and filter options.

    Each row holds one ``item`` of a ``report`` and its ``position``. Inapplicable measures are null.
    """
    metric_columns = (
        "metric_id",
        "sector",
        "market_cap_usd",
        "metric_type",
        "pct_change",
    )
    projected_df = options.dataset(snapshot).select(
        *metric_columns, "window_days", "abnormal_return"
    )
    dataset = materialize_columns(projected_df, "overview", COMPACT_CODEC)

    def build_section(name: str) -> DataFrame:
        report_df = STORE_REPORTS[name](dataset, options)
        report, item, position = _OVERVIEW_PARTS[name]
        measures = [
            m if m in report_df.columns else f"NULL AS {m}" for m in _OVERVIEW_MEASURES
        ]
        return report_df.selectExpr(
            f"{report} AS report",
            f"{item} AS item",
            f"int({position}) AS position",
            *measures,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(dataset.sparkSession, build_section, _OVERVIEW_PARTS),
    )
