"""Experiment units and their test metrics.

A unit is a user in one arm of one experiment, with their feed events in that arm during the experiment. Both
registered and ad hoc experiments are represented as a ``PeriodRegistry`` and analysed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidegauge.functions.ratios import ctr, safe_divide
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.frames import sum_by
from tidegauge.operators.joins import PeriodRegistry, join_lookup
from tidegauge.operators.significance import ARMS, arm_value_sql
from tidegauge.periods import DateRange

EXPERIMENT_KEY = ("experiment_id",)
ARM_KEY = (*EXPERIMENT_KEY, "control_group", "treatment_group", "exp_group")
UNIT_KEY = (*ARM_KEY, "user_id")
IN_EITHER_ARM = "exp_group IN (control_group, treatment_group)"


def build_ad_hoc_registry(
    spark: SparkSession, period: DateRange, pairs: Sequence[tuple[int, int]]
) -> PeriodRegistry:
    """Build a registry with one experiment per (control, treatment) pair over ``period``. IDs start at 1."""
    values_sql = ", ".join(
        f"({exp_id}L, {pair[0]:d}, {pair[1]:d})"
        for exp_id, pair in enumerate(pairs, start=1)
    )
    experiments_df = spark.sql(
        f"""SELECT *, DATE '{period.first}' AS start_date, DATE '{period.last}' AS end_date
        FROM VALUES {values_sql} AS pairs (experiment_id, control_group, treatment_group)"""
    )
    return PeriodRegistry(
        experiments_df, size=len(pairs), days=len(pairs) * len(period), ranges=[period]
    )


def match_experiment_events(
    feed: DataFrame, experiments: PeriodRegistry, attributes: Sequence[str] = ()
) -> DataFrame:
    """Join feed counter rows to every experiment active on their date, without filtering by arm."""
    return experiments.match_counters(
        to_feed_events(experiments.narrow(feed)), ["exp_group", "user_id", *attributes]
    )


def aggregate_unit_days(feed: DataFrame, experiments: PeriodRegistry) -> DataFrame:
    """Sum likes and views per unit and active day."""
    daily = sum_by(
        to_feed_events(experiments.narrow(feed)),
        ["event_date", "exp_group", "user_id"],
        ["likes", "views"],
    )
    return experiments.match(daily).where(IN_EITHER_ARM)


def compute_user_ctr(feed: DataFrame, experiments: PeriodRegistry) -> DataFrame:
    """Compute likes, views and CTR per unit."""
    events = match_experiment_events(feed, experiments).where(IN_EITHER_ARM)
    return sum_by(events, UNIT_KEY, ["likes", "views"]).withColumn("ctr", ctr())


def compute_pooled_ctr(units: DataFrame) -> DataFrame:
    """Compute ``control_ctr`` and ``treatment_ctr`` per experiment as ratios of sums, not means of ratios."""
    return units.groupBy(*EXPERIMENT_KEY).agg(
        *(
            expr(
                f"try_divide(sum({arm_value_sql(arm, 'likes')}), sum({arm_value_sql(arm, 'views')})) AS {arm}_ctr"
            )
            for arm in ARMS
        )
    )


def with_adjusted_metrics(
    units: DataFrame, experiments: PeriodRegistry, alpha: float = 5
) -> DataFrame:
    """Add two metrics that are less noisy than raw CTR, along with the pooled CTRs they are derived from.

    ``smoothed_ctr`` adds ``alpha`` pseudo-views at ``global_ctr``, the pooled CTR of the user's arm.
    ``linearized_likes`` is actual likes minus the likes expected at ``control_ctr``, in both arms.
    This reads ``units`` twice, so materialize it first.
    """
    return (
        join_lookup(units, compute_pooled_ctr(units), EXPERIMENT_KEY, experiments.size)
        .withColumn(
            "global_ctr",
            expr("if(exp_group = control_group, control_ctr, treatment_ctr)"),
        )
        .withColumns(
            {
                "smoothed_ctr": safe_divide(
                    col("likes") + alpha * col("global_ctr"), col("views") + alpha
                ),
                "linearized_likes": expr("likes - control_ctr * views"),
            }
        )
    )
