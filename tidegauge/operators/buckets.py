"""Hash bucketing of experiment units. Pooled bucket CTRs are approximately normal even when user CTRs are skewed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidegauge.functions.hashing import hash_bucket
from tidegauge.functions.ratios import ctr, safe_divide
from tidegauge.operators.frames import sum_by
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.significance import run_welch_and_mann_whitney
from tidegauge.operators.units import ARM_KEY, EXPERIMENT_KEY
from tidegauge.session import materialize


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Aggregate each arm's users into hash buckets, which then serve as units with likes, views and CTR."""
    bucketed_units = units.withColumn("bucket", hash_bucket("user_id", buckets))
    return sum_by(bucketed_units, [*ARM_KEY, "bucket"], ["likes", "views"]).withColumn(
        "ctr", ctr()
    )


def compute_bucket_quantile(
    units: DataFrame, buckets: int = 50, level: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Compute each hash bucket's ``users``, pooled ``bucket_ctr`` and exact ``quantile`` of user CTR.

    The quantile is the value at rank ``floor(level * n) + 1``, without interpolation. It is computed over the
    bucket's distinct CTR values, which have low cardinality because a CTR is a ratio of two small counts.
    """
    bucket_key = [*EXPERIMENT_KEY, "exp_group", "bucket"]
    bucketed_units = units.withColumns(
        {"bucket": hash_bucket("user_id", buckets), "users": lit(1)}
    )
    ctr_window = Window.partitionBy(*bucket_key).orderBy("ctr")
    users_with_ctr = expr("sum(if(ctr IS NULL, 0, users))")
    quantile_rank = f"least({level.numerator} * n DIV {level.denominator} + 1, n)"
    return (
        sum_by(bucketed_units, [*bucket_key, "ctr"], ["users", "likes", "views"])
        .withColumns(
            {
                "reached": users_with_ctr.over(
                    ctr_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "n": users_with_ctr.over(
                    ctr_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .groupBy(*bucket_key)
        .agg(
            F.sum("users").alias("users"),
            safe_divide(F.sum("likes"), F.sum("views")).alias("bucket_ctr"),
            expr(f"min(if(reached >= {quantile_rank}, ctr, NULL)) AS quantile"),
        )
    )


def run_bucket_tests(
    units: DataFrame, experiments: PeriodRegistry, buckets: int = 50
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on each experiment's bucket CTRs."""
    bucket_ctrs = materialize(experiments.pad(bucket_ctr(units, buckets)))
    # An experiment has at most two rows per bucket, so every step of both tests can reuse a single shuffle.
    return run_welch_and_mann_whitney(
        bucket_ctrs.repartition(*EXPERIMENT_KEY), "ctr", EXPERIMENT_KEY
    )
