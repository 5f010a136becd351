"""Forecast multiple time series in parallel with a damped local trend model.

The model combines a least-squares linear trend, a level with a damped slope, and additive seasonality. Each series is
one row whose ``history`` array has one element per calendar step, so row size is independent of event volume. Fitting
produces one row of parameters per series, and forecasts are computed from it with column expressions. Forecast steps
are 1-based: step 1 is the first step after the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pandas_udf,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tidegauge.functions.arrays import array_sum, array_tail
from tidegauge.functions.clock import bucket_number, bucket_start
from tidegauge.operators.events import union_app_events
from tidegauge.operators.filters import filter_date_range
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.kernels import (
    DAMPING,
    fit_damped_trend,
    compute_posterior_bounds,
)
from tidegauge.periods import SECONDS_PER_HOUR, DateRange, epoch_day

COMPONENTS = ("prediction", "trend", "seasonality", "low", "high")

_Z_90 = NormalDist().inv_cdf(0.95)
_HOURS_PER_WEEK = 7 * 24
_RESIDUALS_SQL = "transform(history, (value, i) -> value - (global_end - global_slope * (points - 1 - i)))"
_STATE_SCHEMA = (
    "level_rate double, slope_rate double, season_rate double, "
    "final_level double, final_slope double, season array<double>, sse double, "
    "phase_variance array<double>, phase_covariance array<double>, slope_variance double"
)


@dataclass(frozen=True)
class ModelSpec:
    """Configuration of a forecast model.

    Attributes:
        season_length: The seasonal period, in steps.
        averaged: Whether to average over the posterior of the smoothing rates instead of using the best fit.
        lead: The number of steps ahead at which forecast error is minimized to select the best fit.
    """

    season_length: int = 7
    averaged: bool = False
    lead: int = 1

    def __post_init__(self) -> None:
        if min(self.season_length, self.lead) < 1:
            raise ValueError("the season and the lead are at least one step long")


MODEL_COLUMNS = tuple(field.name for field in fields(ModelSpec))
WEEKLY_MODEL = ModelSpec(7)


def collect_histories(
    points: DataFrame, by: Sequence[str], step: Column, value_col: str, length: int
) -> DataFrame:
    """Collect each series' values at steps 0 to ``length - 1`` into a ``history`` array, filling gaps with 0."""
    in_range_entry = when(
        step.between(0, length - 1),
        struct(step.cast("int"), col(value_col).cast("double")),
    )
    values_by_step = (
        repartition_across_cores(points, by)
        .groupBy(*by)
        .agg(map_from_entries(collect_list(in_range_entry)).alias("known"))
    )
    return values_by_step.selectExpr(
        *by,
        f"transform(sequence(0, {length - 1:d}), i -> coalesce(known[i], 0D)) AS history",
    )


def collect_dau_histories(
    kpis: DataFrame, by: Sequence[str], period: DateRange
) -> DataFrame:
    """Collect ``dau`` histories from daily KPIs. A series whose rows all fall outside the period is all zeros."""
    return collect_histories(
        kpis, by, datediff("event_date", lit(period.first)), "dau", len(period)
    )


def with_global_trend(series: DataFrame) -> DataFrame:
    """Add the history length (``points``) and the least-squares trend's ``global_slope`` and last value (``global_end``)."""
    cross_product_sum = array_sum(
        expr("transform(history, (value, i) -> value * (i - (points - 1) / 2))")
    )
    step_sum_squares = expr("greatest(pow(points, 3) - points, 1) / 12")
    mean = array_sum("history") / col("points")
    return (
        series.withColumn("points", size("history"))
        .withColumn("global_slope", cross_product_sum / step_sum_squares)
        .withColumn("global_end", mean + expr("global_slope * (points - 1) / 2"))
    )


def with_models(series: DataFrame, models: Sequence[ModelSpec]) -> DataFrame:
    """Explode each series into one row per model, with a column for each ``ModelSpec`` field."""
    model_structs_sql = ", ".join(
        f"struct({model.season_length:d}, {model.averaged}, {model.lead:d})"
        for model in models
    )
    return series.selectExpr(
        "*", f"inline(array({model_structs_sql})) AS ({', '.join(MODEL_COLUMNS)})"
    )


def fit_models(series: DataFrame) -> DataFrame:
    """Fit the model specified on each row, replacing ``history`` with the fitted parameters and final state.

    ``season`` holds the seasonal terms, starting at the first forecast step.
    """

    @pandas_udf(_STATE_SCHEMA)
    def fit_trend_udf(
        residuals: pd.Series,
        season_length: pd.Series,
        averaged: pd.Series,
        lead: pd.Series,
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_damped_trend, residuals, season_length, averaged, lead)
        )

    return (
        with_global_trend(series)
        .withColumn("state", fit_trend_udf(expr(_RESIDUALS_SQL), *MODEL_COLUMNS))
        .selectExpr(
            "*",
            "state.*",
            "state.sse / greatest(points - season_length - 1, 1) AS noise_variance",
        )
        .drop("history", "state")
    )


def fit_forecaster(series: DataFrame, model: ModelSpec = WEEKLY_MODEL) -> DataFrame:
    """Fit a single model specification to every series."""
    return fit_models(with_models(series, [model]))


def _damped_trend_factor_sql(steps: str) -> str:
    """Return SQL for the cumulative level change from a damped unit slope over ``steps`` steps."""
    return f"({DAMPING}D * (1 - pow({DAMPING}D, {steps})) / (1 - {DAMPING}D))"


def _error_variance() -> Column:
    """Return the forecast error variance at ``step``: current noise, propagated noise and trend estimation error.

    For an averaged model, this also includes the variance of the forecasts across smoothing rates.
    """
    level_response = (
        f"level_rate * (1 + slope_rate * {_damped_trend_factor_sql('lag')})"
    )
    season_response = "if(lag % season_length = 0, season_rate * (1 - level_rate), 0)"
    weight = f"if(lag = 0, 1, {level_response} + {season_response})"
    squared_weights = expr(f"transform(sequence(0, step - 1), lag -> pow({weight}, 2))")
    trend_leverage = expr(
        "1 / points + 12 * pow(step + (points - 1) / 2, 2) / greatest(pow(points, 3) - points, 1)"
    )
    phase_index = "[(step - 1) % season_length]"
    trend_factor = _damped_trend_factor_sql("step")
    parameter_variance = f"phase_variance{phase_index} + 2 * {trend_factor} * phase_covariance{phase_index} + pow({trend_factor}, 2) * slope_variance"
    return col("noise_variance") * (array_sum(squared_weights) + trend_leverage) + expr(
        f"greatest({parameter_variance}, 0)"
    )


def forecast(models: DataFrame, horizon: Column | int) -> DataFrame:
    """Return one row per model and ``step`` with ``prediction`` = ``trend`` + ``seasonality`` and 5% and 95% bounds."""
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError("the horizon is at least one step")
    components = {
        "trend": expr(
            f"global_end + global_slope * step + final_level + final_slope * {_damped_trend_factor_sql('step')}"
        ),
        "seasonality": expr("season[(step - 1) % season_length]"),
        "margin": _Z_90 * sqrt(_error_variance()),
    }
    return (
        models.withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumns(components)
        .withColumn("prediction", expr("trend + seasonality"))
        .selectExpr("*", "prediction - margin AS low", "prediction + margin AS high")
        .drop("margin")
    )


def forecast_daily(
    models: DataFrame, train_end_date: Column | date, horizon: int
) -> DataFrame:
    """Run ``forecast`` on daily series and add each step's ``forecast_date``."""
    return forecast(models, horizon).withColumn(
        "forecast_date", date_add(lit(train_end_date), col("step"))
    )


def compute_posterior_forecast_bounds(
    series: DataFrame, horizon: int, season_length: int = 7
) -> DataFrame:
    """Compute exact 5% and 95% bounds per series and ``step``, integrating over smoothing rates and future noise.

    ``parameter_sd`` is the forecast's standard deviation across rates. The linear trend is treated as known.
    """

    @pandas_udf("low array<double>, high array<double>, parameter_sd array<double>")
    def compute_bounds_udf(residuals: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            compute_posterior_bounds(series_residuals, season_length, horizon)
            for series_residuals in residuals
        )

    step_bounds = arrays_zip(
        sequence(lit(1), lit(horizon)).alias("step"), "low", "high", "parameter_sd"
    )
    global_trend = expr("global_end + global_slope * step")
    return (
        with_global_trend(series)
        .withColumn("bounds", compute_bounds_udf(expr(_RESIDUALS_SQL)))
        .select("*", "bounds.*")
        .select(
            *series.drop("history").columns,
            "global_end",
            "global_slope",
            inline(step_bounds),
        )
        .withColumns(
            {"low": global_trend + col("low"), "high": global_trend + col("high")}
        )
        .drop("global_end", "global_slope")
    )


def forecast_hourly_load(
    feed: DataFrame, messages: DataFrame, period: DateRange
) -> DataFrame:
    """Forecast both logs' combined row count per hour (``ts``) for the week after the period, alongside ``last_week``.

    Counts are square-root transformed before fitting, so growth and noise are larger at peak hours than at night.
    The model is tuned for a 24-hour lead; with a 1-hour lead, one busy evening would inflate the whole week.
    """
    first_hour = 24 * epoch_day(period.first)
    num_hours = 24 * len(period)
    events = union_app_events(
        filter_date_range(feed, period), filter_date_range(messages, period)
    )
    hourly_counts = events.groupBy(
        bucket_number("time", SECONDS_PER_HOUR).alias("hour")
    ).count()
    sqrt_series = collect_histories(
        hourly_counts, [], col("hour") - first_hour, "count", num_hours
    ).select(
        transform("history", lambda count: sqrt(count)).alias("history"),
        array_tail("history", _HOURS_PER_WEEK).alias("recent"),
    )

    def to_count(sqrt_sql: str) -> Column:
        return expr(f"pow(greatest({sqrt_sql}, 0), 2)")

    # Correct the back-transform bias: squaring the mean square root underestimates the mean count by the noise variance.
    mean_count = (
        to_count("prediction - sqrt(noise_variance)")
        + to_count("prediction + sqrt(noise_variance)")
    ) / 2
    return forecast(
        fit_forecaster(sqrt_series, ModelSpec(24, lead=24)), _HOURS_PER_WEEK
    ).select(
        bucket_start(
            col("step") + (first_hour + num_hours - 1), SECONDS_PER_HOUR
        ).alias("ts"),
        expr("bigint(recent[step - 1]) AS last_week"),
        mean_count.alias("prediction"),
        to_count("low").alias("low"),
        to_count("high").alias("high"),
    )
