"""Side-by-side results of the methods for comparing CTR between two experiment arms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidegauge.operators.bootstrap import summarize_bootstrap
from tidegauge.operators.buckets import bucket_ctr
from tidegauge.operators.frames import union_all
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.series import unpivot_metrics
from tidegauge.operators.significance import mann_whitney, welch_ttest
from tidegauge.operators.units import ARM_KEY, EXPERIMENT_KEY

# Metric-to-method-name mappings for each test. Mann-Whitney is not run on smoothed CTR.
_WELCH_METHOD_SQL = "map('ctr', 'welch', 'smoothed_ctr', 'smoothed_welch', 'bucket_ctr', 'bucket_welch')[metric]"
_MANN_WHITNEY_METHOD_SQL = (
    "map('ctr', 'mann_whitney', 'bucket_ctr', 'bucket_mann_whitney')[metric]"
)


def build_experiment_report(
    units: DataFrame, experiments: PeriodRegistry, replicates: DataFrame
) -> DataFrame:
    """Compare CTR using six methods, returning one row per experiment and ``method`` with its signed effect.

    Disagreement between methods is informative: a change that helps some users and hurts others affects the rank
    tests but not the mean. ``units`` must include the adjusted metrics and is read several times, so materialize it
    first. ``replicates`` holds the Poisson bootstrap replicates of ``units``.
    """
    observations = experiments.pad(
        union_all([units, bucket_ctr(units).withColumnRenamed("ctr", "bucket_ctr")])
    )
    by = [*EXPERIMENT_KEY, "metric"]
    t_tests = welch_ttest(
        unpivot_metrics(observations, ARM_KEY, ["ctr", "smoothed_ctr", "bucket_ctr"]),
        "value",
        by,
    )
    u_tests = mann_whitney(
        unpivot_metrics(observations, ARM_KEY, ["ctr", "bucket_ctr"]), "value", by
    )
    test_results = t_tests.join(
        u_tests.selectExpr(*by, "u", "p_value AS u_p_value"), by, "left"
    ).selectExpr(
        *EXPERIMENT_KEY,
        "effect",
        f"stack(2, {_WELCH_METHOD_SQL}, t, p_value, {_MANN_WHITNEY_METHOD_SQL}, u, u_p_value) AS (method, statistic, p_value)",
    )
    bootstrap_summary = summarize_bootstrap(replicates).withColumn(
        "method", lit("bootstrap")
    )
    report = union_all([test_results.where("method IS NOT NULL"), bootstrap_summary])
    return report.select(
        *EXPERIMENT_KEY, "method", "effect", "statistic", "p_value", "ci_low", "ci_high"
    )
