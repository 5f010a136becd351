"""Tests that bootstrap and A/A simulations follow the expected distributions and are reproducible."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, collect_records, query_duckdb
from tests.units import WEEK, create_units_and_registry
from tidegauge.jobs.experiments import check_split, compare_arms
from tidegauge.operators import joins
from tidegauge.operators.bootstrap import poisson_bootstrap
from tidegauge.operators.resampling import (
    SamplingPool,
    simulate_aa_pvalues,
    compute_false_positive_rate,
)
from tidegauge.operators.significance import ARMS
from tidegauge.plans import experiments, experiments_sql, resampling
from tidegauge.plans.settings import AA_ARMS, AA_WEEK, AB_ARMS, AB_WEEK
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.snapshots import SnapshotStore


def get_unit_counts(tables, period, group):
    """Return a two-column array of likes and views per user in an experiment arm."""
    rows = query_duckdb(
        tables,
        f"""SELECT count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
        FROM feed_actions WHERE exp_group = {group} AND time >= '{period.start}' AND time < '{period.end}'
        GROUP BY user_id ORDER BY user_id""",
    )
    return pd.DataFrame(rows).values


def get_arm_ctrs(tables, group):
    likes, views = get_unit_counts(tables, AA_WEEK, group).T
    return likes[views > 0] / views[views > 0]


def bootstrap_ctrs_brute_force(counts, seed):
    """Return the pooled CTR for 20,000 bootstrap replicates, each drawing one Poisson weight per unit."""
    likes, views = (
        np.random.default_rng(seed).poisson(1, (20_000, len(counts))) @ counts
    ).T
    return np.where(views > 0, likes / np.maximum(views, 1), np.nan)


def empirical_cdf(values, bounds):
    values = np.sort(values[~np.isnan(values)])
    return np.searchsorted(values, bounds, side="right") / len(values)


def test_bootstrap_replicates_match_brute_force_distribution(spark, tables):
    replicates = pd.DataFrame(
        collect_records(resampling.bootstrap_ctr_replicates(spark, tables), "replicate")
    )
    control, treatment = (
        bootstrap_ctrs_brute_force(get_unit_counts(tables, AB_WEEK, group), group)
        for group in AB_ARMS
    )
    assert list(replicates.replicate) == list(range(1, 2_001))
    for column, expected in {
        "control_ctr": control,
        "treatment_ctr": treatment,
        "difference": treatment - control,
    }.items():
        assert (
            np.abs(
                empirical_cdf(replicates[column].values, expected)
                - empirical_cdf(expected, expected)
            ).max()
            < 0.05
        )


def test_bootstrap_confidence_intervals_for_all_experiments(spark, awkward_tables):
    rows = collect_records(experiments.bootstrap_ctr_difference(spark, awkward_tables))
    intervals = {row["experiment_id"]: row for row in rows}
    assert sorted(intervals) == [1, 2, 3, 7]
    for zero_effect_id in (3, 7):
        assert set(intervals[zero_effect_id].values()) == {zero_effect_id, 0.0}
    control, treatment = (
        bootstrap_ctrs_brute_force(
            get_unit_counts(awkward_tables, AB_WEEK, group), group
        )
        for group in AB_ARMS
    )
    expected = treatment - control
    interval = intervals[1]
    assert abs(interval["mean_effect"] - expected.mean()) < 0.1 * expected.std()
    assert empirical_cdf(
        expected, [interval["ci_low"], interval["ci_high"]]
    ) == pytest.approx([0.025, 0.975], abs=0.015)
    assert interval["share_positive"] == pytest.approx((expected > 0).mean(), abs=0.05)


def test_bootstrap_histograms_have_all_bins_and_match_brute_force(
    spark, awkward_tables, tmp_path
):
    rows = collect_records(
        experiments.bootstrap_ctr_histograms(spark, awkward_tables), "bin"
    )
    histograms = dict(list(pd.DataFrame(rows).groupby(["experiment_id", "series"])))
    assert (
        sorted({experiment_id for experiment_id, _ in histograms}) == [1, 2, 3, 7]
        and len(histograms) == 12
    )
    for (experiment_id, _), histogram in histograms.items():
        assert list(histogram.bin) == list(range(50))
        assert (
            histogram.replicates.sum()
            == histograms[experiment_id, "difference"].replicates.sum()
        )
        assert list(histograms[experiment_id, "control"].bin_low) == list(
            histograms[experiment_id, "treatment"].bin_low
        )
    assert list(histograms[7, "difference"].query("replicates > 0").bin) == [49]
    control, treatment = (
        bootstrap_ctrs_brute_force(
            get_unit_counts(awkward_tables, AB_WEEK, group), group
        )
        for group in AB_ARMS
    )
    for series, expected in {
        "control": control,
        "treatment": treatment,
        "difference": treatment - control,
    }.items():
        histogram = histograms[1, series]
        assert histogram.replicates.sum() == 2_000
        assert histogram.replicates.cumsum().values / 2_000 == pytest.approx(
            empirical_cdf(expected, histogram.bin_high), abs=0.05
        )

    compare_arms(
        spark, Dataset(awkward_tables).feed, AB_WEEK, AB_ARMS, 1, str(tmp_path)
    )
    store = SnapshotStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("bootstrap_histograms"),
        [row for row in rows if row["experiment_id"] == 1],
    )
    buckets_df = experiments.bucket_ctr_table(spark, awkward_tables).where(
        "experiment_id = 1"
    )
    assert_same_rows(store.read("buckets"), buckets_df)


def test_sampling_pool_draws_match_with_and_without_broadcast(spark, monkeypatch):
    pool = SamplingPool.of(
        create_units_and_registry(
            spark, [(likes, 9) for likes in range(40)], [(1, 2), (2, 5)]
        )[0]
    )
    broadcast_draws = collect_records(pool.draw([1, 2], seed=3, replicates=4, size=25))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert len(broadcast_draws) == 200
    assert_same_rows(pool.draw([1, 2], seed=3, replicates=4, size=25), broadcast_draws)


def test_draws_depend_on_seed_and_not_on_row_order(spark):
    units_df, registry = create_units_and_registry(
        spark, [(likes % 7, 9) for likes in range(60)], [(1, 0), (2, 5)]
    )
    shuffled_df = units_df.orderBy("user_id", ascending=False).repartition(5)

    def run_resampling(df, seed):
        draws = collect_records(
            SamplingPool.of(df).draw([1, 2], seed, replicates=3, size=20),
            "sample",
            "replicate",
            "draw",
        )
        return draws, collect_records(
            poisson_bootstrap(df, registry, seed, replicates=50), "replicate"
        )

    baseline = run_resampling(units_df, 1)
    reseeded = run_resampling(units_df, 2)
    assert baseline == run_resampling(shuffled_df, 1)
    assert baseline[0] != reseeded[0] and baseline[1] != reseeded[1]
    assert any(row["treatment_ctr"] is None for row in baseline[1])


def test_resamples_have_exact_size_and_are_uniform(spark, tables):
    draws = pd.DataFrame(collect_records(resampling.arm_resample(spark, tables)))
    assert (
        len(draws.drop_duplicates(["exp_group", "replicate", "draw"]))
        == len(draws)
        == 2 * 100 * 500
    )
    for group, sample in draws.groupby("exp_group"):
        ctrs = get_arm_ctrs(tables, group)
        assert sorted(sample.groupby("user_id").ctr.first()) == sorted(ctrs)
        counts = sample.user_id.value_counts()
        dof = len(ctrs) - 1
        assert abs(
            ((counts - counts.mean()) ** 2 / counts.mean()).sum() - dof
        ) < 4 * np.sqrt(2 * dof)


def test_resampled_means_match_theoretical_sampling_distribution(spark, sample_tables):
    results = pd.DataFrame(
        collect_records(resampling.aa_pvalues(spark, sample_tables), "replicate")
    )
    assert list(results.replicate) == list(range(1, 10_001))
    assert abs(np.corrcoef(results.mean_a, results.mean_b)[0, 1]) < 0.04
    for suffix, group in zip("ab", AA_ARMS):
        ctrs = get_arm_ctrs(sample_tables, group)
        standard_error = ctrs.std() / np.sqrt(500)
        assert results[f"mean_{suffix}"].mean() == pytest.approx(
            ctrs.mean(), abs=0.04 * standard_error
        )
        assert results[f"mean_{suffix}"].std() == pytest.approx(
            standard_error, rel=0.03
        )
        assert results[f"var_{suffix}"].mean() == pytest.approx(ctrs.var(), rel=0.02)


def test_same_arm_comparison_has_uniform_pvalues(spark, awkward_tables):
    bins = collect_records(resampling.aa_pvalue_histogram(spark, awkward_tables))
    assert Counter((row["group_a"], row["group_b"]) for row in bins) == {
        (2, 3): 20,
        (2, 2): 20,
        (3, 3): 20,
    }
    assert sum(row["replicates"] for row in bins) == 30_000
    assert all(
        abs(row["replicates"] - 500) < 100
        for row in bins
        if row["group_a"] == row["group_b"]
    )


def test_identical_arms_have_five_percent_false_positive_rate(spark):
    unit_counts = [(likes % 11, 20) for likes in range(300)]
    units_df, _ = create_units_and_registry(spark, unit_counts, unit_counts)
    (rate,) = collect_records(
        compute_false_positive_rate(
            simulate_aa_pvalues(
                SamplingPool.of(units_df),
                [(1, 2), (1, 9)],
                5,
                replicates=4_000,
                size=100,
            )
        )
    )
    assert rate["significant_pct"] == pytest.approx(5, abs=1.5)


def test_rejection_rates_match_numpy_resampling(spark, sample_tables):
    rates = collect_records(resampling.aa_false_positive_rate(spark, sample_tables))
    rng = np.random.default_rng(12)
    assert len(rates) == 3
    for rate in rates:
        a, b = (
            rng.choice(get_arm_ctrs(sample_tables, rate[f"{arm}_group"]), (10_000, 500))
            for arm in ARMS
        )
        t = (a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(
            (a.var(axis=1) + b.var(axis=1)) / 499
        )
        assert rate["significant_pct"] == pytest.approx(
            100 * np.mean(np.abs(t) >= 1.9624), abs=2
        )


def test_check_split_summary_matches_published_tables(spark, sample_tables, tmp_path):
    (summary,) = collect_records(
        check_split(
            spark,
            Dataset(sample_tables).feed,
            AA_WEEK,
            AA_ARMS,
            3,
            str(tmp_path),
            1_000,
        )
    )
    control, treatment = (get_arm_ctrs(sample_tables, group) for group in AA_ARMS)
    assert (summary["n_control"], summary["n_treatment"]) == (
        len(control),
        len(treatment),
    )
    assert summary["effect"] == pytest.approx(treatment.mean() - control.mean())
    store = SnapshotStore(spark, str(tmp_path))
    assert (
        summary["significant_pct"]
        == store.read("pvalues").where("p_value <= 0.05").count() / 10
    )
    assert (
        sum(
            row["replicates"] for row in collect_records(store.read("pvalue_histogram"))
        )
        == 1_000
    )
    assert sum(
        row["users"] for row in collect_records(store.read("histograms"))
    ) == len(control) + len(treatment)


def test_ab_test_report_matches_sql_and_has_bootstrap_interval(spark, tables):
    report_df = experiments.ab_test_report(spark, tables)
    assert_same_rows(
        report_df.drop("ci_low", "ci_high"),
        query_duckdb(tables, experiments_sql.AB_TEST_STATISTICS),
    )
    (interval,) = collect_records(
        report_df.where("ci_low IS NOT NULL OR ci_high IS NOT NULL")
    )
    assert (
        interval["method"] == "bootstrap"
        and interval["ci_low"] < interval["effect"] < interval["ci_high"]
    )


def test_experiment_report_matches_sql_for_all_experiments(spark, awkward_tables):
    report_df = experiments.experiment_report(spark, awkward_tables).drop(
        "ci_low", "ci_high"
    )
    assert_same_rows(
        report_df, query_duckdb(awkward_tables, experiments_sql.EXPERIMENT_STATISTICS)
    )


def test_empty_arms_return_nulls_without_raising(spark, awkward_tables, tmp_path):
    feed = Dataset(awkward_tables).feed
    (summary,) = collect_records(
        check_split(spark, feed, WEEK, (8, 9), 1, str(tmp_path / "aa"))
    )
    assert list(summary.values()) == [0, 0, None, None, None, None, None]
    report = collect_records(
        compare_arms(spark, feed, WEEK, (8, 9), 1, str(tmp_path / "ab"))
    )
    assert [list(row.values())[1:] for row in report] == [[None] * 5] * 6
