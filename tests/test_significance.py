"""Tests for two-sample significance tests and their input metrics."""

from collections import Counter
from math import erfc, sqrt

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_records
from tests.units import ARM_SCHEMA, create_units_and_registry
from tidegauge.operators import joins
from tidegauge.operators.buckets import compute_bucket_quantile
from tidegauge.operators.significance import mann_whitney, welch_ttest
from tidegauge.operators.units import with_adjusted_metrics
from tidegauge.plans import experiments

CONTROL = [(1, 10), (4, 20), (3, 10), (2, 10)]
TREATMENT = [(3, 10), (8, 20), (5, 10), (12, 20)]


def run_tests(test_fn, spark, samples):
    """Run ``test_fn`` on each (control values, treatment values) pair and return the results in order."""
    rows = [
        (experiment_id, 0, 1, group, value)
        for experiment_id, sample in enumerate(samples)
        for group, values in enumerate(sample)
        for value in values
    ]
    return collect_records(
        test_fn(
            create_df(spark, rows, f"{ARM_SCHEMA}, x double"), "x", ["experiment_id"]
        ),
        "experiment_id",
    )


def test_statistics_and_adjusted_metrics_match_known_values(spark):
    units_df, registry = create_units_and_registry(spark, CONTROL, TREATMENT)
    (t_test,), (u_test,) = (
        collect_records(test_fn(units_df, "ctr", ["experiment_id"]))
        for test_fn in (welch_ttest, mann_whitney)
    )
    assert [t_test[name] for name in ("t", "df", "p_value")] == pytest.approx(
        [-3.273268, 5.068966, 0.021679], abs=1e-6
    )
    assert [u_test[name] for name in ("u", "z", "p_value")] == pytest.approx(
        [0.5, 2.045220, 0.040833], abs=1e-6
    )
    adjusted_rows = collect_records(
        with_adjusted_metrics(units_df, registry), "user_id"
    )
    assert [row["linearized_likes"] for row in adjusted_rows] == pytest.approx(
        [-1, 0, 1, 0, 1, 4, 3, 8]
    )
    assert [row["smoothed_ctr"] for row in adjusted_rows] == pytest.approx(
        [0.133333, 0.2, 0.266667, 0.2, 0.355556, 0.413333, 0.488889, 0.573333], abs=1e-6
    )


def test_welch_ttest_returns_null_only_when_undefined(spark):
    samples = [
        ([0.1] * 997, [0.7] * 491),
        ([1.0], [1.0, 2.0]),
        ([None], [1.0, 2.0]),
        ([0.1] * 3, [1.0, 2.0]),
    ]
    results = run_tests(welch_ttest, spark, samples)
    assert [row["df"] for row in results] == [None, None, None, 1.0]
    assert [row["effect"] for row in results] == pytest.approx([0.6, 0.5, None, 1.4])


def test_mann_whitney_matches_brute_force_pair_count(spark):
    rng = np.random.default_rng(11)
    samples = [
        (rng.normal(size=150), rng.normal(0.3, size=120)),
        (rng.integers(-3, 4, 200) / 3, rng.integers(-2, 4, 90) / 3),
        (1e9 + rng.random(80), 1e9 + rng.random(80)),
        (np.array([-np.inf, -1e-310, -0.0, 1e300]), np.array([0.0, 5e-324, np.inf])),
    ]
    for (control, treatment), result in zip(
        samples, run_tests(mann_whitney, spark, samples), strict=True
    ):
        u = sum(
            (left > right) + (left == right) / 2
            for left in control
            for right in treatment
        )
        num_pairs = len(control) * len(treatment)
        n = len(control) + len(treatment)
        tie_term = sum(
            count**3 - count for count in Counter([*control, *treatment]).values()
        )
        z = (abs(u - num_pairs / 2) - 0.5) / sqrt(
            num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
        )
        assert (result["u"], result["z"], result["p_value"]) == pytest.approx(
            (u, z, min(1, erfc(z / sqrt(2))))
        )


def test_mann_whitney_handles_degenerate_samples(spark):
    results = run_tests(
        mann_whitney,
        spark,
        [([1.0, 1.0], [1.0]), ([None], [1.0, 2.0]), ([1.0, 2.0], [1.0, 2.0])],
    )
    assert [(row["u"], row["p_value"]) for row in results] == [
        (1.0, None),
        (None, None),
        (2.0, 1.0),
    ]


def test_bucket_quantile_is_not_interpolated(spark):
    units_df, _ = create_units_and_registry(
        spark, [*((likes, 1) for likes in range(1, 11)), (3, 0)], [(1, 0)]
    )
    buckets = collect_records(compute_bucket_quantile(units_df, buckets=1), "exp_group")
    assert [(row["users"], row["bucket_ctr"], row["quantile"]) for row in buckets] == [
        (11, 5.8, 10),
        (1, None, None),
    ]


@pytest.mark.parametrize(
    "query", [experiments.experiment_user_ctr, experiments.experiment_split_balance]
)
def test_daily_preaggregation_before_high_overlap_join_preserves_result(
    spark, awkward_tables, monkeypatch, query
):
    direct_join_rows = collect_records(query(spark, awkward_tables))
    monkeypatch.setattr(joins, "CROWDED_OVERLAP", 0)
    assert_same_rows(query(spark, awkward_tables), direct_join_rows)


def test_shuffle_join_fallback_matches_broadcast_join(
    spark, awkward_tables, monkeypatch
):
    broadcast_rows = collect_records(
        experiments.smoothed_user_ctr(spark, awkward_tables)
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        experiments.smoothed_user_ctr(no_broadcast_session, awkward_tables),
        broadcast_rows,
    )
