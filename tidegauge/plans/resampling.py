"""Resampling queries: A/A tests of the traffic split and a bootstrap of the recommender A/B test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.experiments import check_split, load_units
from tidegauge.operators import resampling
from tidegauge.operators.bootstrap import poisson_bootstrap
from tidegauge.operators.filters import filter_groups
from tidegauge.operators.units import build_ad_hoc_registry, compute_user_ctr
from tidegauge.plans.settings import AA_ARMS, AA_WEEK, AB_ARMS, AB_WEEK, SEED
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed

_WITH_YARDSTICKS = [AA_ARMS, *((arm, arm) for arm in AA_ARMS)]


def _load_aa_pool(spark: SparkSession, folder: str) -> resampling.SamplingPool:
    units, _ = load_units(spark, Dataset(folder).feed, AA_WEEK, [AA_ARMS])
    return resampling.SamplingPool.of(units)


def aa_split_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an A/A test on two untreated arms and estimate its false positive rate by resampling."""
    return check_split(
        spark,
        Dataset(sf_dir).feed,
        AA_WEEK,
        AA_ARMS,
        SEED,
        new_scratch_path(spark, "aa-test"),
    )


def arm_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw 100 reproducible samples of exactly 500 users from each A/A arm, with replacement."""
    samples = _load_aa_pool(spark, sf_dir).draw(AA_ARMS, SEED, replicates=100)
    return samples.selectExpr(
        "exp_group", "int(replicate) AS replicate", "draw", "user_id", "ctr"
    )


def aa_pvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the p-value, sample means and sample variances for each of 10,000 resampled A/A tests."""
    return resampling.simulate_aa_pvalues(
        _load_aa_pool(spark, sf_dir), [AA_ARMS], SEED
    ).selectExpr(
        "replicate",
        "mean_control AS mean_a",
        "mean_treatment AS mean_b",
        "var_control AS var_a",
        "var_treatment AS var_b",
        "p_value",
    )


def aa_pvalue_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the resampled A/A p-values to check uniformity, testing each arm against itself as a baseline."""
    counts = resampling.pvalue_histogram(
        resampling.simulate_aa_pvalues(
            _load_aa_pool(spark, sf_dir), _WITH_YARDSTICKS, SEED
        )
    )
    return counts.withColumnsRenamed(
        {"control_group": "group_a", "treatment_group": "group_b"}
    )


def aa_false_positive_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the false positive rate of resampled A/A tests, testing each arm against itself as a baseline."""
    return resampling.compute_false_positive_rate(
        resampling.simulate_aa_pvalues(
            _load_aa_pool(spark, sf_dir), _WITH_YARDSTICKS, SEED
        )
    )


def bootstrap_ctr_replicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 2,000 Poisson bootstrap replicates of each arm's pooled CTR in the recommender A/B test."""
    registry = build_ad_hoc_registry(spark, AB_WEEK, [AB_ARMS])
    units = compute_user_ctr(filter_groups(read_feed(spark, sf_dir), AB_ARMS), registry)
    return (
        poisson_bootstrap(units, registry, SEED)
        .where("replicate > 0")
        .drop("experiment_id")
    )
