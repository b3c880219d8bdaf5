"""Test estimators and models against brute-force references, ground truth and holdout data."""

from datetime import date
from random import Random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import broadcast_limit, frame, settings, values
from tests.compare import assert_matches_definition, run_sql_definition
from tickwake.guidance.queries import approx_distinct_coverage
from tickwake.plans.dataset import company_figures, compute_dataset
from tickwake.quality.suspects import score_metric_outliers
from tickwake.research import clusters as clustering
from tickwake.research import queries
from tickwake.research.bootstrap import bootstrap_means
from tickwake.research.clipping import compute_sigma_clipped_means
from tickwake.research.clusters import PROFILE_FEATURES, cluster_profiles
from tickwake.research.fixed_effects import fit_fixed_effects_slopes
from tickwake.research.forecasts import predict_direction, predict_raises
from tickwake.sources.files import SourceFolder
from tickwake.workspace import materialize


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(name: str, folder: str) -> pd.DataFrame:
    pdf = pd.DataFrame(run_sql_definition(name, folder))
    return pdf.astype(
        {col: float for col in ("abnormal_return", "pct_change") if col in pdf}
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fixed_effects_match_dummy_variable_regression(spark, folder):
    pdf = table("full_dataset", folder).query("window_days == 1")
    groups = pdf.dropna(subset=["pct_change", "abnormal_return"]).groupby("metric_type")
    actual = {
        row[0]: row[1:] for row in queries.fixed_effects_slope(spark, folder).collect()
    }
    assert set(actual) == set(groups.groups)
    for metric_type, group in groups:
        months = group.announcement_date.map("{:%Y-%m}".format)
        x = group["pct_change"].clip(-50, 50)
        dummies = np.hstack(
            [pd.get_dummies(key, dtype=float) for key in (group.ticker, months)]
        )
        slope = np.linalg.lstsq(np.column_stack([x, dummies]), group.abnormal_return)[
            0
        ][0]
        is_collinear = (
            (x - dummies @ np.linalg.lstsq(dummies, x)[0]) ** 2
        ).mean() < 1e-8
        counts = (len(group), group.ticker.nunique(), months.nunique())
        expected = None if is_collinear else pytest.approx(slope, rel=1e-8)
        assert actual[metric_type] == (*counts, expected)


def test_slope_is_null_when_revisions_are_collinear_with_fixed_effects(spark):
    company_months = [(company, month) for company in range(6) for month in range(1, 7)]
    rows = [
        {
            "metric_type": metric_type,
            "ticker": str(company),
            "announcement_date": date(2024, month, 1),
            "window_days": 1,
            "pct_change": 3 * company + month + interaction,
            "abnormal_return": company - month + 2 * interaction,
        }
        for company, month in company_months
        # Build a disconnected panel: two groups of companies with no months in common.
        if (company < 3) == (month < 4)
        for metric_type, interaction in {
            "explained": 0,
            "free": company * month % 4,
        }.items()
    ]
    schema = (
        "metric_type string, ticker string, announcement_date date, window_days int,"
        " pct_change decimal(10,4), abnormal_return decimal(10,6)"
    )
    slopes_df = fit_fixed_effects_slopes(
        frame(spark, schema, [*rows, {**rows[0], "metric_type": "single"}])
    )
    expected = [("explained", None), ("free", pytest.approx(2)), ("single", None)]
    assert values(slopes_df, "metric_type", "slope") == expected


def test_sigma_clipping_keeps_boundary_values_and_runs_to_convergence(spark):
    groups = {
        "fence": ["7.1"] * 17 + ["6.8", "7.4"],
        "onion": ["0"] * 60 + [f"{4**power / 1000}" for power in range(10)],
        "single": ["5"],
    }
    rows = [{"key": key, "x": x} for key in groups for x in groups[key]]
    with broadcast_limit(spark, -1):
        clipped_df = compute_sigma_clipped_means(
            frame(spark, "key string, x decimal(10,6)", rows), "key", "x"
        )
    assert values(clipped_df, "key", "kept", "removed", "passes", "mean", "std") == [
        ("fence", 19, 0, 0, 7.1, pytest.approx(0.1)),
        ("onion", 60, 10, 10, 0, 0),
        ("single", 1, 0, 0, 5, None),
    ]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, folder):
    returns = table("full_dataset", folder).dropna(subset=["sector", "abnormal_return"])
    groups = returns.groupby(["sector", "window_days"]).abnormal_return
    actual = queries.approx_reaction_quantiles(spark, folder).collect()
    assert len(actual) == groups.ngroups
    for sector, window, n, *estimates in actual:
        group = groups.get_group((sector, window))
        assert n == len(group) and estimates == sorted(estimates)
        for level, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            assert (group < estimate).sum() <= (level + 0.002) * n + 1
            assert (group <= estimate).sum() >= (level - 0.002) * n - 1


def test_approx_coverage_is_close_to_exact_counts(spark, folder):
    exact = table("exact_coverage", folder).set_index("month").sort_index()
    actual = (
        approx_distinct_coverage(spark, folder)
        .toPandas()
        .set_index("month")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual, exact, check_exact=False, rtol=0.03)
    assert actual.metrics.equals(exact.metrics)


def test_bootstrap_matches_analytic_standard_error_and_is_deterministic(spark, folder):
    sectors = table("event_day_one", folder).groupby("sector").abnormal_return
    actual = queries.bootstrap_sector_interval(spark, folder).collect()
    assert len(actual) == sectors.ngroups
    for row in actual:
        returns = sectors.get_group(row.sector)
        assert (row.n, row.avg_abnormal) == (
            len(returns),
            pytest.approx(returns.mean()),
        )
        assert returns.min() <= row.ci_low <= row.ci_high <= returns.max()
        if row.n >= 100:
            std_error = returns.std(ddof=0) / row.n**0.5
            assert row.std_error == pytest.approx(std_error, rel=0.15)
            assert 0.5 < (row.avg_abnormal - row.ci_low) / std_error < 3.5
            assert 0.5 < (row.ci_high - row.avg_abnormal) / std_error < 3.5
    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        assert set(queries.bootstrap_sector_interval(spark, folder).collect()) == set(
            actual
        )


def test_bootstrap_produces_all_resamples_for_small_groups(spark):
    rows = [
        {"sector": "one", "x": 5},
        {"sector": "two", "x": 1},
        {"sector": "two", "x": 3},
    ]
    events_df = frame(spark, "id bigint, sector string, x decimal(10,6)", rows)
    result_df = bootstrap_means(events_df, "sector", "id", "x")
    assert values(result_df, "sector", "resamples", "mean", "ci_low", "ci_high") == [
        ("one", 500, 5, 5, 5),
        ("two", 500, 2, 1, 3),
    ]


def test_duplicate_training_examples_add_weight(spark):
    schema = (
        "metric_id bigint, ticker string, announcement_date date, revision_type string,"
        " metric_type string, sector string, market_cap_usd decimal(20,2), source_type string,"
        " pct_change decimal(10,4), window_days int, abnormal_return decimal(10,6)"
    )

    def make_row(day, revision, abnormal_return):
        fields = {
            "announcement_date": day,
            "revision_type": revision,
            "abnormal_return": abnormal_return,
        }
        return {"ticker": "A", "window_days": 1, **fields}

    def predict_after_raise(copies):
        rows = [make_row("2024-01-02", "raised", 1)] * copies + [
            make_row("2024-01-02", "lowered", 1)
        ]
        rows += [
            make_row("2024-01-03", revision, -1) for revision in ("raised", "lowered")
        ]
        rows.append(make_row("2024-08-01", "raised", 1))
        return (
            predict_direction(frame(spark, schema, rows), date(2024, 7, 1))
            .first()
            .probability
        )

    assert predict_after_raise(1) == pytest.approx(0.5, abs=1e-6)
    assert predict_after_raise(9) > 0.5001


def test_raise_forecast_learns_prior_for_any_metric_type(spark):
    schema = (
        "metric_id bigint, company_id bigint, announcement_date date, metric_type string,"
        " revision_type string"
    )
    common_fields = {"metric_type": "cash", "revision_type": "raised"}
    rows = [
        {"company_id": n, "announcement_date": day, **common_fields}
        for n, day in enumerate(["2024-01-02", "2024-01-03", "2024-08-01"])
    ]
    forecast_df = predict_raises(frame(spark, schema, rows), date(2024, 7, 1))
    assert values(forecast_df, "earlier_count", "probability") == [(0, 0.8)]


def test_direction_model_generalizes_to_holdout_set(spark, sample_dir):
    examples = table("full_dataset", sample_dir).query("window_days == 1")
    holdout = examples[examples.announcement_date >= queries.HOLDOUT_START_DATE]
    holdout = holdout.dropna(subset="abnormal_return")
    scored = queries.reaction_direction_model(spark, sample_dir).toPandas()
    assert sorted(scored.metric_id) == sorted(holdout.metric_id)
    scored = scored.merge(holdout)
    assert (scored.went_up == (scored.abnormal_return > 0)).all()
    assert scored.probability.between(0, 1).all()
    baseline_auc = roc_auc(scored["pct_change"].fillna(0), scored.went_up)
    assert roc_auc(scored.probability, scored.went_up) > max(baseline_auc - 0.02, 0.55)
    assert scored.probability.mean() == pytest.approx(scored.went_up.mean(), abs=0.05)


def test_holdout_returns_do_not_leak_into_predictions(spark, awkward):
    # An Observation makes the session non-serializable; scoring must still succeed.
    dataset_df = materialize(
        compute_dataset(awkward).observe(Observation(), F.count("*"))
    )
    flipped_df = dataset_df.withColumn(
        "abnormal_return",
        F.expr(
            "if(announcement_date >= '2024-07-01', -abnormal_return, abnormal_return)"
        ),
    )
    original_probs, flipped_probs = (
        dict(
            values(predict_direction(df, date(2024, 7, 1)), "metric_id", "probability")
        )
        for df in (dataset_df, flipped_df)
    )
    assert (
        original_probs == pytest.approx(flipped_probs)
        and len(set(original_probs.values())) > 1
    )
    assert set(
        values(predict_direction(dataset_df, date(2000, 1, 1)), "probability")
    ) == {0.5}


def test_track_records_count_only_strictly_earlier_days(spark, folder):
    forecast_df = queries.next_revision_model(spark, folder)
    assert_matches_definition(forecast_df.drop("probability"), "track_records", folder)


def test_raise_forecast_is_no_worse_than_laplace_baseline(spark, sample_dir):
    pdf = queries.next_revision_model(spark, sample_dir).toPandas()
    laplace = (pdf.earlier_raised + 1) / (pdf.earlier_count + 2)
    brier, baseline_brier = (
        ((p - pdf.was_raised) ** 2).mean() for p in (pdf.probability, laplace)
    )
    assert pdf.probability.between(0, 1).all() and brier <= baseline_brier + 0.001
    untrained_df = queries.next_revision_model(spark, sample_dir, date(2000, 1, 1))
    assert set(values(untrained_df.where("earlier_count = 0"), "probability")) == {0.5}


def test_clusters_are_a_local_optimum_numbered_by_first_ticker(spark, folder):
    clustered_df = queries.company_reaction_clusters(spark, folder)
    assert_matches_definition(clustered_df.drop("cluster"), "reaction_profiles", folder)
    pdf = clustered_df.toPandas().sort_values("ticker")
    assert list(pdf.cluster.unique()) == [0, 1, 2, 3]
    centroids = pdf.groupby("cluster")[list(PROFILE_FEATURES)].mean().to_numpy()
    distances = (
        (pdf[list(PROFILE_FEATURES)].to_numpy()[:, None] - centroids) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).all()


@pytest.mark.parametrize(
    "levels, clusters",
    [
        ([5, 5], [0, 0]),
        ([9, 1, 9, 4], [0, 1, 0, 2]),
        ([0] * 40 + [9000, 90, 0.9, 0.001], [0] * 40 + [1, 2, 3, 0]),
    ],
)
def test_no_empty_clusters_with_few_profiles_or_outliers(spark, levels, clusters):
    rows = [
        {"ticker": f"{n:02d}", **dict.fromkeys(PROFILE_FEATURES, x)}
        for n, x in enumerate(levels)
    ]
    schema = ", ".join(
        ["ticker string", *(f"{name} double" for name in PROFILE_FEATURES)]
    )
    actual = values(cluster_profiles(frame(spark, schema, rows)), "ticker", "cluster")
    assert [cluster for _, cluster in actual] == clusters


def test_kmeans_runs_to_convergence_and_reseeds_empty_clusters(spark):
    # Evenly spaced profiles converge slowly because cluster boundaries move little per iteration.
    rows = [
        {"ticker": f"{n:04d}", **dict.fromkeys(PROFILE_FEATURES, float(n))}
        for n in range(900)
    ]
    schema = ", ".join(
        ["ticker string", *(f"{name} double" for name in PROFILE_FEATURES)]
    )
    profiles_df = materialize(frame(spark, schema, rows).coalesce(1))
    initial_centroids = [[float(level)] * 4 for level in (0, 1, 2, 3, 4, 5, -1000)]
    with patch.object(clustering, "_nearest", wraps=clustering._nearest) as nearest_spy:
        actual = clustering.run_kmeans_to_convergence(
            profiles_df, initial_centroids, 7
        ).toPandas()
    centroids = actual.groupby("cluster").raise_1.mean().to_numpy()
    assert nearest_spy.call_count > 40 and len(centroids) == 7
    distances = abs(actual.raise_1.to_numpy()[:, None] - centroids)
    assert (distances[actual.index, actual.cluster] == distances.min(axis=1)).all()


def test_company_weight_increases_with_observation_count(spark):
    schema = (
        "metric_id bigint, company_id bigint, ticker string, sector string, metric_type string,"
        " fiscal_quarter int, announcement_date date, prior_value decimal(20,4),"
        " new_value decimal(20,4)"
    )
    rows = [
        {
            "company_id": n,
            "ticker": "T" * n,
            "announcement_date": date(2024, 1, d),
            "new_value": n,
        }
        for n in range(1, 12)
        for d in range(1, n + 1)
    ]
    scored_df = score_metric_outliers(frame(spark, schema, rows))
    weights = sorted(set(values(scored_df, "ticker", "company_weight")))
    assert [weight for _, weight in weights] == [n * n / (n * n + 1) for n in range(11)]


def test_injected_errors_are_flagged_as_outliers(spark, sample_dir):
    metrics_df = materialize(company_figures(SourceFolder(spark, sample_dir)))
    # Inject synthetic errors by shifting the decimal point of 60 metric values.
    candidate_ids = values(
        metrics_df.where("abs(new_value) BETWEEN 1 AND 10000"), "metric_id"
    )
    corrupted_ids = Random(5).sample(candidate_ids, 60)
    factor = F.when(F.col("metric_id").isin(corrupted_ids[:30]), 1000).when(
        F.col("metric_id").isin(corrupted_ids[30:]), 0.01
    )
    new_value = F.coalesce(F.col("new_value") * factor, "new_value").cast(
        "decimal(20,4)"
    )
    scored = score_metric_outliers(
        metrics_df.withColumn("new_value", new_value)
    ).toPandas()

    assert sorted(scored.metric_id) == values(metrics_df, "metric_id")
    assert (scored["rank"] == scored.score.rank(method="min", ascending=False)).all()
    is_corrupted = scored.metric_id.isin(corrupted_ids)
    assert scored.suspect[is_corrupted].mean() >= 0.95
    assert scored.suspect[~is_corrupted].mean() <= 0.01
    assert roc_auc(scored.score, is_corrupted) > 0.99
