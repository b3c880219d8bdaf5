"""Rank guidance metrics by the likelihood of a data-entry or unit error.

These errors shift the decimal point, so values are compared on a log10 scale. Baselines are
computed per company, metric type and guidance period length, using medians for robustness to
outliers. The fewer values a company has, the more its baseline is shrunk toward its sector's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.operators.joins import join_lookup
from tickwake.operators.quantiles import value_ranks
from tickwake.workspace import materialize

_COMPANY_GROUP_KEYS = ["company_id", "metric_type", "full_year"]
_PEER_GROUP_KEYS = ["sector", "metric_type", "full_year"]

# Minimum spread in log10 units, so that even very stable guidance can vary by about 10%.
_MIN_SPREAD = 0.05
# Values are quoted to about this precision, so the magnitude of smaller ones is unreliable.
_QUOTED_PRECISION = 0.01
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Flag values at least this many spreads, and a factor of about eight, from the baseline.
_SUSPECT_SCORE_THRESHOLD = 4
_SUSPECT_SHIFT_THRESHOLD = 0.9
_SKETCH_ACCURACY = 200


def score_metric_outliers(metrics: DataFrame) -> DataFrame:
    """Compute outlier scores for normalised metrics joined with announcement and company columns.

    ``checked_column`` names whichever of the prior and new value is further from ``usual_value``.
    ``score`` is that deviation as an absolute robust z-score on the log scale, ``shift`` is the
    signed deviation in whole powers of ten, and ``rank`` 1 has the highest score.
    ``company_weight`` is the company's weight in the baseline; the remainder is its sector's.
    Metrics without a non-zero value score 0.
    """
    metrics = materialize(
        metrics.withColumn("full_year", F.isnull("fiscal_quarter")).select(
            "metric_id",
            "ticker",
            "sector",
            *_COMPANY_GROUP_KEYS,
            "announcement_date",
            "prior_value",
            "new_value",
        )
    )
    # Deduplicate values per day so that repeated records do not dominate the baseline.
    log_values = materialize(
        metrics.withColumn("value", F.explode(F.array("prior_value", "new_value")))
        .select(
            "sector",
            *_COMPANY_GROUP_KEYS,
            "announcement_date",
            _log_magnitude("value").alias("level"),
        )
        .filter(F.isnotnull("level"))
        .distinct()
    )
    with_baselines = metrics
    for keys, prefix in ((_PEER_GROUP_KEYS, "peer"), (_COMPANY_GROUP_KEYS, "own")):
        baselines = _compute_group_baselines(log_values, keys, prefix)
        with_baselines = join_lookup(
            with_baselines,
            baselines,
            keys,
            "left",
            spread_by="metric_id",
            nulls_match=True,
        )

    # A single value cannot be its own baseline. Two get a weight of 50%, three 80% and ten 99%.
    relative_weight = F.pow(F.coalesce(F.col("own_values") - 1, F.lit(0)), 2)
    weight = relative_weight / (relative_weight + 1)
    centre, spread = (
        weight * F.coalesce(f"own_{stat}", F.lit(0))
        + (1 - weight) * F.col(f"peer_{stat}")
        for stat in ("centre", "spread")
    )
    prior_deviation = _log_magnitude("prior_value") - centre
    new_deviation = _log_magnitude("new_value") - centre
    prior_deviates_more = F.abs(prior_deviation) > F.coalesce(
        F.abs(new_deviation), F.lit(-1)
    )
    deviation = F.col("off")
    score = F.coalesce(F.abs(deviation) / spread, F.lit(0)).cast("decimal(8,4)")
    scored = materialize(
        with_baselines.withColumn(
            "off", F.when(prior_deviates_more, prior_deviation).otherwise(new_deviation)
        ).select(
            "metric_id",
            "ticker",
            "metric_type",
            "prior_value",
            "new_value",
            F.when(prior_deviates_more, "prior_value")
            .when(deviation.isNotNull(), "new_value")
            .alias("checked_column"),
            (F.pow(10, centre) - _QUOTED_PRECISION).alias("usual_value"),
            weight.alias("company_weight"),
            F.rint(deviation).cast("int").alias("shift"),
            score.alias("score"),
            (
                (score >= _SUSPECT_SCORE_THRESHOLD)
                & (F.abs(deviation) >= _SUSPECT_SHIFT_THRESHOLD)
            ).alias("suspect"),
        )
    )
    higher_score_count = F.col("total") - F.col("below") - F.col("copies")
    ranks = value_ranks(scored.select("score"), [], "score").select(
        "score", (higher_score_count + 1).alias("rank")
    )
    ranked = join_lookup(scored, ranks, ["score"], spread_by="metric_id")
    return ranked.select(*scored.columns, "rank").withColumn(
        "score", F.col("score").cast("double")
    )


def _log_magnitude(column: str) -> Column:
    """Return log10 of the absolute value offset by the quoted precision, or null for zero."""
    abs_value = F.abs(F.col(column).cast("double"))
    return F.when(abs_value > 0, F.log10(abs_value + _QUOTED_PRECISION))


def _compute_group_baselines(
    log_values: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Compute ``<prefix>_centre``, ``<prefix>_spread`` and the ``<prefix>_values`` count per group."""
    quartiles = F.percentile_approx("level", [0.25, 0.5, 0.75], _SKETCH_ACCURACY)
    q1, median, q3 = (quartiles[i] for i in range(3))
    # In a small group an outlier can be a quartile. The harmonic mean of the IQR's two halves
    # is dominated by the narrower one, and for equal halves the result is the ordinary IQR.
    robust_iqr = F.coalesce(
        F.try_divide(4 * (median - q1) * (q3 - median), q3 - q1), F.lit(0)
    )
    return log_values.groupBy(*keys).agg(
        median.alias(f"{prefix}_centre"),
        F.hypot(robust_iqr / _NORMAL_IQR, F.lit(_MIN_SPREAD)).alias(f"{prefix}_spread"),
        F.count("*").alias(f"{prefix}_values"),
    )
