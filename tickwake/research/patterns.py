"""Reaction patterns over time and by company, computed from guidance metrics and event windows."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW, DEFAULT_RULES, StudyRules
from tickwake.functions.arithmetic import mean, price_return
from tickwake.operators.joins import materialize_lookup
from tickwake.operators.quantiles import value_ranks
from tickwake.plans.dataset import company_figures
from tickwake.plans.returns import COMPANY_DAY, has_return_overflow, get_window_prices
from tickwake.plans.study import abnormal_return_at
from tickwake.sources.files import Tables
from tickwake.workspace import materialize


def compute_daily_return_curve(
    tables: Tables, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean unrounded abnormal return for each trading day up to the longest window.

    Each day's return is computed once per company and date, then weighted by its metric count.
    """
    weights = (
        company_figures(tables, rules)
        .filter("NOT overflow AND revision_type IS NOT NULL")
        .groupBy(*COMPANY_DAY, "revision_type")
        .agg(F.count("*").alias("figures"))
    )
    daily_rules = replace(rules, windows=tuple(range(max(rules.windows) + 1)))
    stock_return, index_return = (
        price_return(F.col(f"{prefix}_start"), F.col(f"{prefix}_end"))
        for prefix in ("stock", "index")
    )
    has_overflow = F.col("window_days").isin(*rules.windows) & has_return_overflow()
    daily_returns = (
        get_window_prices(tables, daily_rules)
        .withColumn(
            "quarantined",
            F.bool_or(has_overflow).over(Window.partitionBy(*COMPANY_DAY)),
        )
        .filter("NOT quarantined")
        .select(
            *COMPANY_DAY, "window_days", (stock_return - index_return).alias("abnormal")
        )
    )
    n = F.sum(F.when(F.isnull("abnormal"), 0).otherwise(F.col("figures")))
    weighted_sum = F.sum(F.col("abnormal") * F.col("figures"))
    return (
        daily_returns.join(weights, COMPANY_DAY)
        .groupBy("revision_type", "window_days")
        .agg(n.alias("n"), F.try_divide(weighted_sum, n).alias("avg_abnormal"))
    )


def compute_decile_drift(
    metrics: DataFrame, early_day: int = 1, late_day: int = 20
) -> DataFrame:
    """Compute the mean early return and early-to-late drift by decile of percent change.

    Deciles are computed within each metric type. Ties fall in the same decile.
    """
    returns = metrics.select(
        "metric_type",
        "pct_change",
        abnormal_return_at(early_day).alias("early"),
        (abnormal_return_at(late_day) - abnormal_return_at(early_day)).alias("drift"),
    )
    ranks = value_ranks(
        materialize(returns.dropna(subset=["pct_change", "drift"])),
        ["metric_type"],
        "pct_change",
        F.sum("early").alias("early"),
        F.sum("drift").alias("drift"),
    )
    decile = F.expr("int(1 + 10 * below div total)")
    n = F.sum("copies")
    return ranks.groupBy("metric_type", decile.alias("decile")).agg(
        n.alias("n"),
        F.min("pct_change").alias("min_pct"),
        F.max("pct_change").alias("max_pct"),
        (F.sum("early").cast("double") / n).alias(f"avg_day{early_day}"),
        (F.sum("drift").cast("double") / n).alias("avg_drift"),
    )


def compute_signal_reactions(metrics: DataFrame) -> DataFrame:
    """Aggregate abnormal returns by signal (up, down, mixed or neutral), source type and window.

    Unlike in the reports, each announcement counts once regardless of how many metrics it has.
    """
    has_raise, has_cut = (
        F.bool_or(F.col("revision_type") == kind) for kind in ("raised", "lowered")
    )
    signal = (
        F.when(has_raise & has_cut, "mixed").when(has_raise, "up").when(has_cut, "down")
    )
    return (
        metrics.groupBy("event_id", "source_type", "windows")
        .agg(signal.otherwise("neutral").alias("signal"))
        .select("signal", "source_type", F.inline("windows"))
        .groupBy("signal", "source_type", "window_days")
        .agg(
            F.count("*").alias("events"),
            F.count("abnormal_return").alias("n"),
            mean("abnormal_return").alias("avg_abnormal"),
        )
    )


def build_company_scorecards(
    metrics: DataFrame, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize each company's raise and cut counts, mean return after each, and sector rank.

    Companies are ranked by raises minus cuts. To avoid skew, the ranking window runs over each
    sector's few distinct scores, since one sector can contain a large share of all companies.
    """
    is_raised, is_lowered = (
        F.col("revision_type") == kind for kind in ("raised", "lowered")
    )
    companies = metrics.groupBy("ticker", "sector").agg(
        F.count_distinct("event_id").alias("events"),
        F.max("announcement_date").alias("last_announcement"),
        F.count_if(is_raised).alias("raised"),
        F.count_if(is_lowered).alias("lowered"),
        mean(F.when(is_raised, abnormal_return_at(window_days))).alias(
            "avg_after_raise"
        ),
        mean(F.when(is_lowered, abnormal_return_at(window_days))).alias(
            "avg_after_cut"
        ),
    )
    scored_df = materialize(
        companies.withColumn("score", F.col("raised") - F.col("lowered"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("sector").orderBy(F.desc("score"))
    )
    ranks = (
        scored_df.groupBy("sector", "score")
        .count()
        .withColumn("sector_rank", (running_count - F.col("count") + 1).cast("int"))
    )
    return scored_df.join(
        materialize_lookup(ranks), ["sector", "score"], "left"
    ).select(*companies.columns, "sector_rank")
