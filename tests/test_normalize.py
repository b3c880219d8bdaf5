"""Tests for guidance metric normalization: midpoints, revision types and derived changes."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame
from tickwake.domain import StudyRules
from tickwake.plans.normalize import normalize

MAX_AMOUNT = Decimal("9999999999999999.9999")

# (prior_value, new_value, expected revision_type, expected pct_change)
REVISIONS = [
    (20, 23, "raised", "15"),
    (20, 17, "lowered", "-15"),
    (20, 20, "reaffirmed", "0"),
    (100, "100.5", "reaffirmed", "0.5"),
    (100, "99.5", "reaffirmed", "-0.5"),
    (100, "100.5001", "raised", "0.5001"),
    (100, "99.4999", "lowered", "-0.5001"),
    (-10, -10, "raised", "0"),
    (-10, "-10.05", "lowered", "-0.5"),
    (-8, -2, "raised", "75"),
    (0, 0, "reaffirmed", None),
    (0, 1, "raised", None),
    (200, "200.0001", "reaffirmed", "0.0001"),
    (200, "199.9999", "reaffirmed", "-0.0001"),
    ("200.0001", "200.0002", "reaffirmed", "0"),
    (None, 1, None, None),
    (1, None, None, None),
]


def normalized(spark, *metrics, rules=StudyRules()):
    return (
        normalize(frame(spark, "guidance_metrics", metrics), rules)
        .orderBy("id")
        .collect()
    )


@pytest.fixture(scope="module")
def revisions(spark):
    return normalized(
        spark, *({"prior_value": p, "new_value": n} for p, n, _, _ in REVISIONS)
    )


@pytest.mark.parametrize("case", REVISIONS, ids=str)
def test_derives_revision_type_and_pct_change(revisions, case):
    metric, (_, _, expected_type, expected_pct) = revisions[REVISIONS.index(case)], case
    assert metric.revision_type == expected_type
    assert metric.pct_change == (expected_pct and Decimal(expected_pct))
    assert not metric.overflow


def test_changes_use_unrounded_midpoint(spark):
    (metric,) = normalized(
        spark, {"prior_low": "1.0001", "prior_high": "1.0002", "new_value": 2}
    )
    assert metric.prior_value == Decimal("1.0002")
    assert (metric.abs_change, metric.pct_change) == (
        Decimal("0.9999"),
        Decimal("99.9700"),
    )


def test_midpoint_requires_both_bounds_and_point_value_takes_precedence(spark):
    (metric,) = normalized(
        spark, {"prior_low": 1, "new_value": 5, "new_low": 1, "new_high": 2}
    )
    assert (metric.prior_value, metric.new_value, metric.revision_type) == (
        None,
        5,
        None,
    )


def test_source_values_take_precedence_over_derived_values(spark):
    (metric,) = normalized(
        spark,
        {
            "prior_value": 10,
            "new_value": 12,
            "revision_type": "lowered",
            "abs_change": -7,
        },
    )
    assert (metric.revision_type, metric.pct_change, metric.abs_change) == (
        "lowered",
        20,
        -7,
    )


def test_overflow_is_flagged_only_for_derived_values(spark):
    metrics = normalized(
        spark,
        {"prior_value": 200, "new_value": "2000199.9998"},
        {"prior_value": 200, "new_value": "2000199.9999"},
        {"prior_value": 200, "new_value": "2000199.9999", "pct_change": 1},
        {"prior_value": -MAX_AMOUNT, "new_value": MAX_AMOUNT},
    )
    assert [metric.overflow for metric in metrics] == [False, True, False, True]
    assert [metric.pct_change for metric in metrics] == [
        Decimal("999999.9999"),
        None,
        1,
        200,
    ]
    assert metrics[3].abs_change is None


def test_reaffirm_band_is_configurable(spark):
    wide_band_rules = StudyRules(reaffirm_band=Decimal("0.02"))
    (metric,) = normalized(
        spark, {"prior_value": 100, "new_value": 102}, rules=wide_band_rules
    )
    assert metric.revision_type == "reaffirmed"


amounts = st.one_of(
    st.decimals(-50, 50, places=4), st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=4)
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(amounts.filter(bool), amounts), min_size=20, max_size=40))
def test_pct_change_matches_rational_arithmetic(spark, pairs):
    metrics = normalized(spark, *({"prior_value": p, "new_value": n} for p, n in pairs))
    for metric, pair in zip(metrics, pairs):
        prior, new = map(Fraction, pair)
        unscaled_pct = int(abs((new - prior) / prior) * 10**6 + Fraction(1, 2))
        expected_pct = Fraction(unscaled_pct if new > prior else -unscaled_pct, 10**4)
        assert metric.pct_change == (expected_pct if unscaled_pct < 10**10 else None)
