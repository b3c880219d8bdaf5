"""Data-quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwake.plans.dataset import company_figures, compute_dataset
from tickwake.quality import audits, constraints, gate, suspects
from tickwake.sources.files import SourceFolder, read_tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key, foreign key, category and length violations, plus duplicate price bars."""
    return constraints.audit_tables(SourceFolder(spark, data_dir))


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide dataset's validation summary; ``gate.require_valid`` raises on failure."""
    return gate.get_validation_summary(compute_dataset(SourceFolder(spark, data_dir)))


def supplied_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics whose supplied direction or change is inconsistent with their values."""
    return audits.find_inconsistent_metrics(
        SourceFolder(spark, data_dir).read("guidance_metrics")
    )


def price_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price bars with conflicting versions, placeholder closes or invalid ranges."""
    return audits.find_suspect_bars(SourceFolder(spark, data_dir).read("price_history"))


def missing_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event window that has no abnormal return, with the reason."""
    return audits.find_windows_without_returns(SourceFolder(spark, data_dir))


def split_distorted_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event windows whose return is distorted by a stock split or payout."""
    tables = read_tables(spark, data_dir, "guidance_events", "price_history")
    return audits.find_windows_across_splits(*tables)


def suspect_figure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all guidance metrics by the likelihood of a data-entry or unit error."""
    return suspects.score_metric_outliers(
        company_figures(SourceFolder(spark, data_dir))
    )
