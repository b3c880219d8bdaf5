"""Models that train on guidance metrics announced before a split date and score the rest."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_WINDOW
from tickwake.functions.labels import cap_tier
from tickwake.operators.joins import join_lookup
from tickwake.plans.dataset import at_window
from tickwake.plans.returns import COMPANY_DAY
from tickwake.workspace import materialize

_CATEGORICAL_COLUMNS = [
    "revision_type",
    "metric_type",
    "sector",
    "cap_tier",
    "source_type",
]
_NUM_HASHED_FEATURES = 512
# Revisions are capped at this percentage. Larger ones are mostly data entry errors and add no signal.
_MAX_REVISION_SIZE = 25.0
# Quantization steps per unit of log size. The large scale leaves this feature almost unregularized.
_REVISION_SIZE_STEPS = 10
# L2 penalty: a category needs several times this many announcements for shrinkage to be negligible.
_REGULARIZATION_STRENGTH = 100.0

# Grid of priors for smoothing a company's raise rate: the prior mean and its weight in revisions.
_PRIOR_SHARES = (0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.7, 0.8)
_PRIOR_WEIGHTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
_UNINFORMATIVE_PRIOR = {"prior_share": 0.5, "prior_weight": 2.0}


def predict_direction(
    dataset: DataFrame, split_date: date, window_days: int = DEFAULT_WINDOW
) -> DataFrame:
    """Predict the probability of beating the benchmark for metrics on or after ``split_date``.

    Fits a logistic regression on revision size and type, metric type, source type, sector and
    market cap tier. Feature hashing handles null and unseen categories. Identical training examples
    are aggregated into weighted rows, which keeps iterations cheap at any data size.
    """
    change = F.coalesce(F.col("pct_change").cast("double"), F.lit(0.0))
    log_size = (
        F.signum(change)
        * F.log1p(F.least(F.abs(change), F.lit(_MAX_REVISION_SIZE)))
        * _REVISION_SIZE_STEPS
    )
    examples_df = materialize(
        at_window(dataset, window_days, "abnormal_return")
        .withColumns(
            {
                "cap_tier": cap_tier(F.col("market_cap_usd")),
                "size": F.rint(log_size),
                "went_up": F.col("abnormal_return") > 0,
            }
        )
        .select(
            "metric_id",
            "ticker",
            "announcement_date",
            *_CATEGORICAL_COLUMNS,
            "size",
            "went_up",
        )
    )
    test_df = examples_df.filter(F.col("announcement_date") >= split_date)
    train_df = materialize(
        _build_weighted_examples(
            examples_df.filter(F.col("announcement_date") < split_date)
        )
    )
    weight_sums = train_df.selectExpr("sum(weight)", "sum(weight * label)").first()
    total_weight, positive_weight = (value or 0 for value in weight_sums)
    if positive_weight in (0, total_weight):
        base_rate = F.lit((positive_weight + 1) / (total_weight + 2))
        return test_df.select("metric_id", "went_up", base_rate.alias("probability"))

    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, "size"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_STRENGTH / total_weight,
        standardization=False,
        tol=1e-5,
    )
    probability = _logistic_probability(regression.fit(hasher.transform(train_df)))
    return (
        hasher.transform(test_df)
        .withColumn("features", vector_to_array(F.col("features")))
        .select("metric_id", "went_up", probability.alias("probability"))
    )


def predict_raises(metrics_df: DataFrame, split_date: date) -> DataFrame:
    """Predict the probability that each revision on or after ``split_date`` is a raise.

    The estimate is the company's raise rate on strictly earlier days, smoothed with a prior
    (a beta-binomial model). Each metric type uses the prior with the lowest forecast error before
    ``split_date``. Both steps count a company's revision of a metric once per day, regardless of
    duplicates. The output columns ``earlier_count`` and ``earlier_raised`` include duplicates.
    """
    daily_keys = [*COMPANY_DAY, "metric_type"]
    examples_df = materialize(
        metrics_df.filter(
            F.col("revision_type").isin("raised", "lowered", "reaffirmed")
        ).select(
            "metric_id",
            *daily_keys,
            (F.col("revision_type") == "raised").alias("was_raised"),
        )
    )
    history_window = (
        Window.partitionBy("company_id")
        .orderBy(F.unix_date("announcement_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_aggs = {
        "earlier_count": F.sum("count"),
        "earlier_raised": F.sum("raised"),
        "revisions": F.count("*"),
        "raises": F.sum((F.col("raised") / F.col("count")).cast("decimal(3,2)")),
    }
    daily_df = materialize(
        examples_df.groupBy(*daily_keys)
        .agg(F.count("*").alias("count"), F.count_if("was_raised").alias("raised"))
        .withColumns(
            {name: agg.over(history_window) for name, agg in history_aggs.items()}
        )
        .fillna(0, list(history_aggs))
    )
    is_test = F.col("announcement_date") >= split_date
    priors_df = _select_best_priors(daily_df.filter(~is_test))
    forecasts_df = join_lookup(
        daily_df.filter(is_test),
        priors_df,
        ["metric_type"],
        "left",
        spread_by="company_id",
    )
    return (
        examples_df.filter(is_test)
        .join(forecasts_df.fillna(_UNINFORMATIVE_PRIOR), daily_keys)
        .withColumn("probability", _smoothed_raise_probability())
        .select(
            "metric_id", "was_raised", "earlier_count", "earlier_raised", "probability"
        )
    )


def _build_weighted_examples(examples_df: DataFrame) -> DataFrame:
    """Aggregate identical examples into single rows with a ``weight`` column.

    Examples from the same company and day share an outcome, so they split a weight of 1 equally.
    """
    daily_keys = ["ticker", "announcement_date"]
    return (
        examples_df.groupBy(
            *daily_keys,
            *_CATEGORICAL_COLUMNS,
            "size",
            F.col("went_up").cast("double").alias("label"),
        )
        .count()
        .withColumn(
            "weight",
            F.col("count") / F.sum("count").over(Window.partitionBy(*daily_keys)),
        )
        .groupBy(*_CATEGORICAL_COLUMNS, "size", "label")
        .agg(F.sum("weight").alias("weight"))
    )


def _logistic_probability(model: LogisticRegressionModel) -> Column:
    """Build an expression for the model's predicted probability from the ``features`` array.

    ``model.transform`` serializes the training summary, including the Spark session, to the
    executors. This fails in any session that has observed a metric.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    terms = [
        f"{model.intercept}D",
        *(f"features[{index}] * {w}D" for index, w in weights if w),
    ]
    margin = F.expr(
        f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
    )
    return 1 / (1 + F.exp(-margin))


def _smoothed_raise_probability() -> Column:
    return F.expr("(raises + prior_share * prior_weight) / (revisions + prior_weight)")


def _select_best_priors(daily_df: DataFrame) -> DataFrame:
    """Grid search ``prior_share`` and ``prior_weight`` per metric type to minimize squared error."""
    outcomes_df = daily_df.groupBy("metric_type", "revisions", "raises").agg(
        F.count("*").alias("days"),
        F.avg(F.col("raised") / F.col("count")).alias("outcome"),
    )
    squared_error = F.sum(
        F.col("days") * F.pow(_smoothed_raise_probability() - F.col("outcome"), 2)
    )
    return (
        outcomes_df.withColumn("prior_share", F.explode(F.lit(list(_PRIOR_SHARES))))
        .withColumn("prior_weight", F.explode(F.lit(list(_PRIOR_WEIGHTS))))
        .groupBy("metric_type", *_UNINFORMATIVE_PRIOR)
        .agg(squared_error.alias("error"))
        .groupBy("metric_type")
        .agg(F.min(F.struct("error", *_UNINFORMATIVE_PRIOR)).alias("best"))
        .select("metric_type", "best.prior_share", "best.prior_weight")
    )
