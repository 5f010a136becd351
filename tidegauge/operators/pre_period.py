"""CUPED variance reduction for experiments, using pre-period CTR as the covariate (Deng et al., 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, expr, when

from tidegauge.functions.ratios import ctr
from tidegauge.operators.frames import sum_by
from tidegauge.operators.joins import PeriodRegistry, join_lookup
from tidegauge.operators.significance import (
    ARMS,
    arm_value_sql,
    moment_aggs,
    welch_from_moments,
)
from tidegauge.operators.units import (
    EXPERIMENT_KEY,
    IN_EITHER_ARM,
    UNIT_KEY,
    match_experiment_events,
)
from tidegauge.session import materialize

# If the covariate predicts the values exactly, the residual variance is only floating-point error.
_MIN_STD_ERROR = 1e-9


def build_units_with_pre_period(
    feed: DataFrame, experiments: PeriodRegistry
) -> DataFrame:
    """Return the units that have views, with their ``ctr`` and the user's pre-period CTR as ``earlier_ctr``.

    ``earlier_ctr`` covers events from any arm and is null if the user had no pre-period views. The registry's date
    ranges must include the pre-period, so that a single scan of the feed yields both values.
    """
    events = match_experiment_events(feed, experiments).where(
        f"event_date < start_date OR {IN_EITHER_ARM}"
    )
    tagged_events = events.withColumn(
        "exp_group", expr("if(event_date < start_date, NULL, exp_group)")
    )
    pre_period_ctr = expr("max(if(exp_group IS NULL, ctr, NULL))").over(
        Window.partitionBy(*EXPERIMENT_KEY, "user_id")
    )
    unit_ctrs = (
        sum_by(tagged_events, UNIT_KEY, ["likes", "views"])
        .where("views > 0")
        .withColumn("ctr", ctr())
    )
    return unit_ctrs.withColumn("earlier_ctr", pre_period_ctr).where(
        "exp_group IS NOT NULL"
    )


def run_cuped_tests(
    feed: DataFrame, experiments: DataFrame, pre_period_days: int = 7
) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted CTR: user CTR minus ``theta`` times the mean-centred pre-period CTR.

    ``theta`` is the least-squares slope pooled over both arms, or 0 if pre-period CTR is constant. Units with no
    pre-period CTR are not adjusted. The covariate is independent of the arm, so ``effect`` estimates the same quantity
    as ``raw_effect`` with lower variance. Experiments with fewer than two units in either arm are excluded.
    """
    periods = PeriodRegistry.measure(
        experiments.withColumn("pre_start", date_sub("start_date", pre_period_days)),
        "pre_start",
    )
    units = materialize(build_units_with_pre_period(feed, periods))
    cuped_params = units.groupBy(*EXPERIMENT_KEY).agg(
        avg("earlier_ctr").alias("centre"),
        expr(
            "if(min(earlier_ctr) < max(earlier_ctr), regr_slope(ctr, earlier_ctr), 0) AS theta"
        ),
    )
    adjusted_units = join_lookup(
        units, cuped_params, EXPERIMENT_KEY, periods.size
    ).withColumn("adjusted", expr("ctr - coalesce(theta * (earlier_ctr - centre), 0)"))
    arm_moments = adjusted_units.groupBy(*EXPERIMENT_KEY).agg(
        count("*").alias("units"),
        count("earlier_ctr").alias("units_with_history"),
        F.max("theta").alias("theta"),
        expr(
            f"avg({arm_value_sql('treatment', 'ctr')}) - avg({arm_value_sql('control', 'ctr')}) AS raw_effect"
        ),
        *(
            moment
            for arm in ARMS
            for moment in moment_aggs(arm_value_sql(arm, "adjusted"), f"_{arm}")
        ),
    )
    std_error = expr("sqrt(var_control / n_control + var_treatment / n_treatment)")
    test_columns = {"std_error": std_error, "p_value": col("p_value")}
    return welch_from_moments(
        arm_moments.where("n_control > 1 AND n_treatment > 1")
    ).select(
        *EXPERIMENT_KEY,
        "units",
        "units_with_history",
        "theta",
        "raw_effect",
        "effect",
        *(
            when(std_error >= _MIN_STD_ERROR, column).alias(name)
            for name, column in test_columns.items()
        ),
    )
