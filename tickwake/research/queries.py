"""Research queries over a directory of tables. Each runs only the event study stages it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwake.domain import DEFAULT_WINDOW
from tickwake.plans.dataset import (
    at_window,
    compute_dataset,
    compute_figures,
    event_returns,
)
from tickwake.plans.normalize import announced_figures
from tickwake.research import clusters, forecasts, inference, patterns
from tickwake.research.bootstrap import bootstrap_means
from tickwake.research.clipping import compute_sigma_clipped_means
from tickwake.research.fixed_effects import fit_fixed_effects_slopes
from tickwake.sources.files import SourceFolder, read_tables

# Models are trained on announcements before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 7, 1)


def _load_day_one_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_dataset(SourceFolder(spark, data_dir), [DEFAULT_WINDOW])


def reaction_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mean abnormal return for each revision type differs from zero."""
    return inference.run_t_tests(compute_dataset(SourceFolder(spark, data_dir)))


def clustered_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean abnormal return per revision type, with cluster-robust standard errors."""
    return inference.compute_clustered_standard_errors(
        compute_dataset(SourceFolder(spark, data_dir))
    )


def magnitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the day-1 abnormal return on revision size, per sector and metric type."""
    return inference.fit_regression_lines(_load_day_one_dataset(spark, data_dir))


def approx_reaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of abnormal returns per sector and window."""
    return inference.compute_approx_quantiles(
        compute_dataset(SourceFolder(spark, data_dir))
    )


def bootstrap_sector_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a standard error and 95% CI for each sector's mean day-1 abnormal return."""
    events = event_returns(
        _load_day_one_dataset(spark, data_dir), DEFAULT_WINDOW, "sector"
    )
    intervals = bootstrap_means(events, "sector", "event_id", "abnormal_return")
    return intervals.withColumnRenamed("mean", "avg_abnormal").drop("resamples")


def clipped_sector_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average day-1 abnormal returns per sector, sigma-clipping outliers such as bad ticks."""
    returns = at_window(
        _load_day_one_dataset(spark, data_dir),
        DEFAULT_WINDOW,
        "sector",
        "abnormal_return",
    )
    clipped_means = compute_sigma_clipped_means(returns, "sector", "abnormal_return")
    return clipped_means.withColumnsRenamed(
        {"passes": "rounds", "mean": "avg_abnormal"}
    )


def fixed_effects_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate abnormal return per percent of revision, with company and month fixed effects."""
    return fit_fixed_effects_slopes(_load_day_one_dataset(spark, data_dir))


def event_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean abnormal return per revision type for each trading day through day 20."""
    return patterns.compute_daily_return_curve(SourceFolder(spark, data_dir))


def drift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure post-announcement drift from day 1 to day 20, by decile of revision size."""
    windows = (1, 20)
    return patterns.compute_decile_drift(
        compute_figures(SourceFolder(spark, data_dir), windows), *windows
    )


def mixed_signal_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reactions to announcements that raise, cut, do both or neither, by source type."""
    return patterns.compute_signal_reactions(
        compute_figures(SourceFolder(spark, data_dir))
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's guidance raises and cuts, and how its stock responded."""
    return patterns.build_company_scorecards(
        compute_figures(SourceFolder(spark, data_dir), [DEFAULT_WINDOW])
    )


def reaction_direction_model(
    spark: SparkSession, data_dir: str, split_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that the stock beats the benchmark on day 1, per holdout metric."""
    return forecasts.predict_direction(
        _load_day_one_dataset(spark, data_dir), split_date
    )


def next_revision_model(
    spark: SparkSession, data_dir: str, split_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout revision is a raise, given company history."""
    tables = read_tables(spark, data_dir, "guidance_events", "guidance_metrics")
    return forecasts.predict_raises(announced_figures(*tables), split_date)


def company_reaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into four clusters by their median reactions to raises and cuts."""
    metrics = compute_figures(SourceFolder(spark, data_dir), clusters.PROFILE_WINDOWS)
    return clusters.cluster_profiles(clusters.reaction_profiles(metrics))
