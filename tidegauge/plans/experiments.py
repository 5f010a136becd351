"""Unit-level metrics and significance tests for all registered experiments and the recommender A/B test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.experiments import compare_arms, compare_linearized
from tidegauge.operators import bootstrap, method_comparison, pre_period
from tidegauge.operators.buckets import compute_bucket_quantile, run_bucket_tests
from tidegauge.operators.experiments import (
    TEST_COLUMNS,
    summarize_arms,
    run_cumulative_daily_tests,
    build_metric_histograms,
    build_metric_scorecard,
    compute_segment_effects,
    compute_min_detectable_effect,
    check_split_balance,
)
from tidegauge.operators.filters import filter_groups
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.segments import SEGMENT_KEY
from tidegauge.operators.significance import mann_whitney, welch_ttest
from tidegauge.operators.units import (
    EXPERIMENT_KEY,
    build_ad_hoc_registry,
    compute_user_ctr,
    with_adjusted_metrics,
)
from tidegauge.plans.settings import AB_ARMS, AB_WEEK, RUN_DATE, SECOND_AB_ARMS, SEED
from tidegauge.session import materialize, new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_logs, read_table

_UNIT_COUNTS = ("experiment_id", "exp_group", "user_id", "likes", "views")


def _load_registry(spark: SparkSession, folder: str) -> PeriodRegistry:
    return PeriodRegistry.measure(read_table(spark, folder, "experiments"))


def _load_units(spark: SparkSession, folder: str) -> tuple[DataFrame, PeriodRegistry]:
    experiments = _load_registry(spark, folder)
    return compute_user_ctr(read_feed(spark, folder), experiments), experiments


def _load_adjusted_units(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, PeriodRegistry]:
    units, experiments = _load_units(spark, folder)
    return with_adjusted_metrics(materialize(units), experiments), experiments


def ab_test_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the new recommender's effect on CTR using six methods."""
    return compare_arms(
        spark,
        Dataset(sf_dir).feed,
        AB_WEEK,
        AB_ARMS,
        SEED,
        new_scratch_path(spark, "ab-test"),
    )


def linearized_ab_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare tests on linearized likes and raw CTR for both new recommenders."""
    output_dir = new_scratch_path(spark, "linearized-test")
    return compare_linearized(
        spark, Dataset(sf_dir).feed, AB_WEEK, [AB_ARMS, SECOND_AB_ARMS], output_dir
    )


def experiment_user_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute likes, views and CTR per experiment, arm and user."""
    units, _ = _load_units(spark, sf_dir)
    return units.select(*_UNIT_COUNTS, "ctr")


def experiment_arm_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize sample size and CTR per experiment and arm."""
    return summarize_arms(*_load_units(spark, sf_dir))


def experiment_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build histograms of raw CTR, smoothed CTR and linearized likes per experiment and arm."""
    return build_metric_histograms(
        *_load_adjusted_units(spark, sf_dir),
        ["ctr", "smoothed_ctr", "linearized_likes"],
    )


def ctr_welch_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Welch's t-test on user CTR for each experiment."""
    units, experiments = _load_units(spark, sf_dir)
    return welch_ttest(experiments.pad(units), "ctr", EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY,
        "n_control",
        "n_treatment",
        "mean_control",
        "mean_treatment",
        "effect",
        "t",
        "df",
        "p_value",
    )


def ctr_mann_whitney_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR per experiment. It can detect shifts that leave the mean unchanged."""
    units, experiments = _load_units(spark, sf_dir)
    return mann_whitney(experiments.pad(units), "ctr", EXPERIMENT_KEY)


def smoothed_user_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shrink each unit's CTR toward its arm's pooled CTR to reduce noise from users with few views."""
    units, _ = _load_adjusted_units(spark, sf_dir)
    return units.select(*_UNIT_COUNTS, "global_ctr", "smoothed_ctr")


def smoothed_ctr_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Welch's t-test on smoothed CTR for each experiment."""
    units, experiments = _load_adjusted_units(spark, sf_dir)
    return welch_ttest(experiments.pad(units), "smoothed_ctr", EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY, *TEST_COLUMNS
    )


def linearized_user_likes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each unit's actual likes minus the likes expected at the control arm's CTR."""
    units, _ = _load_adjusted_units(spark, sf_dir)
    return units.select(*_UNIT_COUNTS, "control_ctr", "linearized_likes")


def experiment_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum detectable effect for raw, smoothed and linearized CTR in each experiment."""
    return compute_min_detectable_effect(*_load_adjusted_units(spark, sf_dir))


def bucket_ctr_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash users into 50 buckets per experiment and arm, and compute each bucket's CTR and p90 user CTR."""
    units, _ = _load_units(spark, sf_dir)
    return compute_bucket_quantile(units).withColumnRenamed("quantile", "ctr9")


def bucket_ctr_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the t-test and Mann-Whitney U test on bucket CTRs for each experiment."""
    return run_bucket_tests(*_load_units(spark, sf_dir)).select(
        *EXPERIMENT_KEY, *TEST_COLUMNS, "u", "u_p_value"
    )


def bootstrap_ctr_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the pooled CTR difference in each experiment with views in both arms."""
    replicates = bootstrap.poisson_bootstrap(*_load_units(spark, sf_dir), SEED)
    return bootstrap.summarize_bootstrap(replicates).where("effect IS NOT NULL")


def bootstrap_ctr_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build histograms of both arms' bootstrapped pooled CTR and their difference for each experiment with views."""
    units, experiments = _load_units(spark, sf_dir)
    replicates = materialize(bootstrap.poisson_bootstrap(units, experiments, SEED))
    return bootstrap.bootstrap_histograms(replicates, experiments)


def pre_period_adjusted_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a CUPED-adjusted CTR test per experiment, using each user's previous week to reduce variance."""
    return pre_period.run_cuped_tests(
        read_feed(spark, sf_dir), read_table(spark, sf_dir, "experiments")
    )


def experiment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare six CTR test methods for each experiment to show where they disagree."""
    units, experiments = _load_adjusted_units(spark, sf_dir)
    units = materialize(units)
    replicates = bootstrap.poisson_bootstrap(units, experiments, SEED)
    return method_comparison.build_experiment_report(units, experiments, replicates)


def experiment_split_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and count users in both arms or neither."""
    return check_split_balance(read_feed(spark, sf_dir), _load_registry(spark, sf_dir))


def experiment_segment_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the new recommender's effect on user CTR within each segment."""
    feed = filter_groups(read_feed(spark, sf_dir), AB_ARMS)
    experiment = build_ad_hoc_registry(spark, AB_WEEK, [AB_ARMS])
    effects = compute_segment_effects(
        feed, experiment, ["gender", "age", "os", "source", "country"]
    )
    return effects.select(*SEGMENT_KEY, *TEST_COLUMNS)


def experiment_daily_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each experiment's CTR effect and p-value on cumulative data through each day."""
    progress = run_cumulative_daily_tests(
        read_feed(spark, sf_dir), _load_registry(spark, sf_dir), RUN_DATE
    )
    return progress.select(*EXPERIMENT_KEY, "through_date", *TEST_COLUMNS)


def experiment_metric_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each experiment on five per-user metrics, including messenger usage."""
    scorecard = build_metric_scorecard(
        *read_logs(spark, sf_dir), _load_registry(spark, sf_dir)
    )
    return scorecard.select(*EXPERIMENT_KEY, "metric", *TEST_COLUMNS)
