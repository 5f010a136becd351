"""Summaries, health checks and significance tests, computed for all experiments in a registry at once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    inline,
    lead,
    least,
    lit,
    sqrt,
    when,
)

from tidegauge.functions.distributions import chi_square_tail
from tidegauge.functions.ratios import ctr, safe_divide
from tidegauge.operators.events import to_message_events
from tidegauge.operators.filters import filter_complete_days
from tidegauge.operators.frames import sum_by
from tidegauge.operators.histograms import build_histogram
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.segments import SEGMENT_KEY, build_segment_events
from tidegauge.operators.series import unpivot_metrics
from tidegauge.operators.significance import ARMS, arm_value_sql, welch_ttest
from tidegauge.operators.units import (
    ARM_KEY,
    EXPERIMENT_KEY,
    IN_EITHER_ARM,
    UNIT_KEY,
    match_experiment_events,
    aggregate_unit_days,
    with_adjusted_metrics,
)
from tidegauge.periods import ONE_DAY
from tidegauge.session import materialize

TEST_COLUMNS = ("n_control", "n_treatment", "effect", "t", "df", "p_value")
SCORECARD_METRICS = (
    "likes",
    "views",
    "linearized_likes",
    "active_days",
    "messages_sent",
)


def summarize_arms(units: DataFrame, experiments: PeriodRegistry) -> DataFrame:
    """Compute sample size, totals and CTR for both arms of every experiment, including those with no units."""

    def arm_summary_sql(arm: str) -> str:
        likes, views = (
            f"coalesce(sum({arm_value_sql(arm, name)}), 0)"
            for name in ("likes", "views")
        )
        return f"""struct(
            '{arm}' AS arm,
            {arm}_group AS exp_group,
            count({arm_value_sql(arm, "user_id")}) AS users,
            count({arm_value_sql(arm, "ctr")}) AS users_with_ctr,
            {likes} AS likes,
            {views} AS views,
            try_divide({likes}, {views}) AS global_ctr,
            avg({arm_value_sql(arm, "ctr")}) AS mean_ctr
        )"""

    return (
        experiments.pad(units)
        .groupBy(*EXPERIMENT_KEY, "control_group", "treatment_group")
        .agg(array(*(expr(arm_summary_sql(arm)) for arm in ARMS)).alias("arms"))
        .select(*EXPERIMENT_KEY, inline("arms"))
    )


def run_metric_tests(
    units: DataFrame, experiments: PeriodRegistry, metrics: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on the given unit-level metrics, returning one row per experiment and ``metric``."""
    unpivoted = unpivot_metrics(experiments.pad(units), ARM_KEY, metrics)
    return welch_ttest(
        unpivoted,
        "value",
        [*EXPERIMENT_KEY, "control_group", "treatment_group", "metric"],
    )


def compute_min_detectable_effect(
    units: DataFrame,
    experiments: PeriodRegistry,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) for each CTR metric. ``units`` must include the adjusted metrics.

    ``detectable_lift`` is the MDE relative to the control mean, which makes the metrics comparable.
    Linearized likes have a control mean of zero, so their lift uses the control mean of raw likes instead.
    """
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    mean_likes = expr("max(if(metric = 'likes', mean_control, NULL))").over(
        Window.partitionBy(*EXPERIMENT_KEY)
    )
    baseline_mean = when(col("metric") == "linearized_likes", mean_likes).otherwise(
        col("mean_control")
    )
    mde = z_multiplier * sqrt(
        safe_divide("var_control", "n_control")
        + safe_divide("var_treatment", "n_treatment")
    )
    return (
        run_metric_tests(
            units, experiments, ["ctr", "smoothed_ctr", "linearized_likes", "likes"]
        )
        .withColumns(
            {
                "detectable_effect": mde,
                "detectable_lift": safe_divide(mde, baseline_mean),
            }
        )
        .where("metric != 'likes'")
        .select(
            *EXPERIMENT_KEY,
            "metric",
            "n_control",
            "n_treatment",
            "detectable_effect",
            "detectable_lift",
        )
    )


def build_metric_histograms(
    units: DataFrame,
    experiments: PeriodRegistry,
    metrics: Sequence[str],
    bins: int = 50,
) -> DataFrame:
    """Build per-arm histograms of the given unit-level metrics, using the same bins for both arms."""
    unpivoted = unpivot_metrics(units, [*EXPERIMENT_KEY, "exp_group"], metrics)
    counts = build_histogram(
        unpivoted,
        "value",
        [*EXPERIMENT_KEY, "metric"],
        ["exp_group"],
        bins,
        experiments.size * len(metrics),
    )
    return counts.withColumnRenamed("count", "users")


def check_split_balance(feed: DataFrame, experiments: PeriodRegistry) -> DataFrame:
    """Test for sample ratio mismatch against a 50/50 split, and count users in both arms and users with unassigned rows."""
    membership_predicates = {
        "control": "exp_group <=> control_group",
        "treatment": "exp_group <=> treatment_group",
        "unassigned": "exp_group IS NULL",
    }
    users = (
        match_experiment_events(feed, experiments)
        .where(" OR ".join(membership_predicates.values()))
        .groupBy(*EXPERIMENT_KEY, "user_id")
        .agg(
            *(
                expr(f"bool_or({predicate}) AS {name}")
                for name, predicate in membership_predicates.items()
            )
        )
    )
    return (
        experiments.pad(users)
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            expr("count_if(control) AS n_control"),
            expr("count_if(treatment) AS n_treatment"),
            expr("count_if(control AND treatment) AS n_both"),
            expr("count_if(unassigned) AS n_unassigned"),
        )
        .withColumn(
            "chi_square",
            expr(
                "try_divide(pow(n_control - n_treatment, 2), n_control + n_treatment)"
            ),
        )
        .withColumn("p_value", chi_square_tail(col("chi_square")))
    )


def compute_segment_effects(
    feed: DataFrame, experiments: PeriodRegistry, dimensions: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on user CTR computed within each segment. P-values are not adjusted for multiple comparisons."""
    events = match_experiment_events(feed, experiments, dimensions).where(IN_EITHER_ARM)
    units = sum_by(
        build_segment_events(events, dimensions, by=ARM_KEY),
        [*SEGMENT_KEY, *UNIT_KEY],
        ["likes", "views"],
    )
    return welch_ttest(
        units.withColumn("ctr", ctr()), "ctr", [*EXPERIMENT_KEY, *SEGMENT_KEY]
    )


def run_cumulative_daily_tests(
    feed: DataFrame, experiments: PeriodRegistry, run_date: date
) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR through each complete day (``through_date``) of an experiment.

    A unit's cumulative CTR is computed once per active day and forward-filled until its next active day.
    """
    unit_window = Window.partitionBy(*EXPERIMENT_KEY, "exp_group", "user_id").orderBy(
        "event_date"
    )
    ctr_intervals = aggregate_unit_days(
        filter_complete_days(feed, run_date), experiments
    ).select(
        *ARM_KEY,
        safe_divide(
            F.sum("likes").over(unit_window), F.sum("views").over(unit_window)
        ).alias("ctr"),
        col("event_date").alias("start_date"),
        coalesce(date_sub(lead("event_date").over(unit_window), 1), "end_date").alias(
            "end_date"
        ),
    )
    daily_ctr = (
        experiments.pad(ctr_intervals)
        .withColumn("end_date", least("end_date", lit(run_date - ONE_DAY)))
        .where("start_date <= end_date")
        .withColumn(
            "day", expr("explode(sequence(unix_date(start_date), unix_date(end_date)))")
        )
        .withColumn("through_date", date_from_unix_date("day"))
    )
    return welch_ttest(daily_ctr, "ctr", [*EXPERIMENT_KEY, "through_date"])


def build_metric_scorecard(
    feed: DataFrame, messages: DataFrame, experiments: PeriodRegistry
) -> DataFrame:
    """Test five per-user metrics, including messenger usage, to detect side effects of a feed change."""
    unit_days = aggregate_unit_days(feed, experiments).withColumn("active_days", lit(1))
    units = sum_by(unit_days, UNIT_KEY, ["likes", "views", "active_days"])
    message_events = to_message_events(
        experiments.narrow(messages).where("receiver_id IS NOT NULL")
    )
    message_counts = sum_by(
        experiments.match_counters(message_events, ["user_id"]),
        [*EXPERIMENT_KEY, "user_id"],
        ["messages"],
    )
    unit_metrics = (
        with_adjusted_metrics(materialize(units), experiments)
        .join(message_counts, [*EXPERIMENT_KEY, "user_id"], "left")
        .withColumn("messages_sent", expr("coalesce(messages, 0)"))
    )
    return run_metric_tests(unit_metrics, experiments, SCORECARD_METRICS)
