"""End-to-end A/A and A/B test analyses, published with their chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.bootstrap import bootstrap_histograms, poisson_bootstrap
from tidegauge.operators.buckets import compute_bucket_quantile
from tidegauge.operators.experiments import (
    TEST_COLUMNS,
    summarize_arms,
    build_metric_histograms,
    run_metric_tests,
)
from tidegauge.operators.filters import filter_groups
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.method_comparison import build_experiment_report
from tidegauge.operators.resampling import (
    SamplingPool,
    simulate_aa_pvalues,
    compute_false_positive_rate,
    pvalue_histogram,
)
from tidegauge.operators.units import (
    build_ad_hoc_registry,
    compute_user_ctr,
    with_adjusted_metrics,
)
from tidegauge.periods import DateRange
from tidegauge.session import materialize, materialize_all
from tidegauge.sources.readers import Source, scan_feed
from tidegauge.sources.snapshots import SnapshotStore

_GROUP_PAIR_COLUMNS = ["control_group", "treatment_group"]


def load_units(
    spark: SparkSession,
    feed: Source,
    period: DateRange,
    pairs: Sequence[tuple[int, int]],
) -> tuple[DataFrame, PeriodRegistry]:
    """Aggregate the log to experiment units for the (control, treatment) pairs and materialize them for reuse."""
    experiments = build_ad_hoc_registry(spark, period, pairs)
    log = filter_groups(
        scan_feed(spark, feed), [group for pair in pairs for group in pair]
    )
    return materialize(compute_user_ctr(log, experiments)), experiments


def check_split(
    spark: SparkSession,
    feed: Source,
    period: DateRange,
    arms: tuple[int, int],
    seed: int,
    output: str,
    replicates: int = 10_000,
    sample_size: int = 500,
) -> DataFrame:
    """Run an A/A test: two untreated arms should have equal CTR, with about 5% false positives across resamples."""
    units, experiments = load_units(spark, feed, period, [arms])
    pvalues = materialize(
        simulate_aa_pvalues(
            SamplingPool.of(units), [arms], seed, replicates, sample_size
        )
    )
    summary = run_metric_tests(units, experiments, ["ctr"]).join(
        compute_false_positive_rate(pvalues), _GROUP_PAIR_COLUMNS, "left"
    )
    tables = {
        "summary": summary.select(*TEST_COLUMNS, "significant_pct"),
        "arms": summarize_arms(units, experiments),
        "histograms": build_metric_histograms(units, experiments, ["ctr"]),
        "pvalues": pvalues,
        "pvalue_histogram": pvalue_histogram(pvalues),
    }
    return SnapshotStore(spark, output).publish(tables)["summary"]


def compare_arms(
    spark: SparkSession,
    feed: Source,
    period: DateRange,
    arms: tuple[int, int],
    seed: int,
    output: str,
    replicates: int = 2_000,
) -> DataFrame:
    """Run an A/B test comparing the CTR of the (control, treatment) arms using six methods.

    Publishes the ``report`` along with its chart data: ``arms``, ``buckets``, ``histograms`` of user CTR and
    ``bootstrap_histograms``.
    """
    units, experiments = load_units(spark, feed, period, [arms])
    adjusted_units, bootstrap_samples = materialize_all(
        with_adjusted_metrics(units, experiments),
        poisson_bootstrap(units, experiments, seed, replicates),
    )
    tables = {
        "report": build_experiment_report(
            adjusted_units, experiments, bootstrap_samples
        ).drop("experiment_id"),
        "arms": summarize_arms(units, experiments),
        "buckets": compute_bucket_quantile(units).withColumnRenamed("quantile", "ctr9"),
        "histograms": build_metric_histograms(
            adjusted_units, experiments, ["ctr", "smoothed_ctr"]
        ),
        "bootstrap_histograms": bootstrap_histograms(bootstrap_samples, experiments),
    }
    return SnapshotStore(spark, output).publish(tables)["report"]


def compare_linearized(
    spark: SparkSession,
    feed: Source,
    period: DateRange,
    pairs: Sequence[tuple[int, int]],
    output: str,
) -> DataFrame:
    """Test both linearized likes and raw CTR for each (control, treatment) pair to compare their sensitivity."""
    units, experiments = load_units(spark, feed, period, pairs)
    units = with_adjusted_metrics(units, experiments)
    metrics = ["ctr", "linearized_likes"]
    tables = {
        "tests": run_metric_tests(units, experiments, metrics).select(
            "experiment_id", *_GROUP_PAIR_COLUMNS, "metric", *TEST_COLUMNS
        ),
        "histograms": build_metric_histograms(units, experiments, metrics),
    }
    return SnapshotStore(spark, output).publish(tables)["tests"].drop("experiment_id")
