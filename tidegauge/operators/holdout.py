"""Evaluate forecasts on holdout data.

A *split* is a series whose ``history`` ends before its ``cutoff`` and whose ``holdout`` starts at the cutoff.
Errors are reported as RMSSE: RMSE scaled by the in-sample error of a one-step naive forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    datediff,
    explode,
    expr,
    lit,
    rank,
    size,
    sqrt,
    when,
)

from tidegauge.functions.arrays import array_sum, array_tail
from tidegauge.functions.ratios import safe_divide
from tidegauge.operators.forecast import (
    MODEL_COLUMNS,
    WEEKLY_MODEL,
    ModelSpec,
    fit_models,
    forecast,
    with_global_trend,
    with_models,
)
from tidegauge.operators.frames import union_all
from tidegauge.periods import DateRange

CANDIDATE_MODELS = (ModelSpec(7, averaged=True), ModelSpec(24))

# Baseline forecasts that need no model fitting, as SQL expressions for the holdout day at index i.
_BASELINE_EXPRS = {
    "last_value": "history[points - 1]",
    "last_week": "get(history, points - 7 + i % 7)",
    "line": "global_end + global_slope * (i + 1)",
}
# Two models that both predict exactly differ only by floating-point error, which must count as a tie.
_MSE_EPSILON = 1e-18


def split_at_cutoffs(
    series: DataFrame,
    period: DateRange,
    cutoffs: Sequence[date],
    horizon: int | None = None,
) -> DataFrame:
    """Split daily series covering the period at each cutoff, holding out ``horizon`` days or all remaining days."""
    if invalid_cutoffs := [
        cutoff for cutoff in cutoffs if not period.first < cutoff <= period.last
    ]:
        raise ValueError(
            f"the cutoff {invalid_cutoffs[0]} leaves no days to fit or none to hold out in {period}"
        )
    train_days = datediff("cutoff", lit(period.first))
    return series.withColumn("cutoff", explode(lit(list(cutoffs)))).withColumns(
        {
            "history": F.slice("history", 1, train_days),
            "holdout": F.slice("history", train_days + 1, horizon or len(period)),
        }
    )


def _naive_mse() -> Column:
    """Return the mean squared day-over-day change in ``history``, starting at its first non-zero day."""
    first_nonzero_pos = expr(
        "int(array_position(transform(history, value -> value != 0), true))"
    )
    squared_diffs = expr(
        "transform(history, (value, i) -> pow(value - get(history, i - 1), 2))"
    )
    num_diffs = size("history") - first_nonzero_pos
    return safe_divide(
        array_sum(F.slice(squared_diffs, first_nonzero_pos + 1, num_diffs)), num_diffs
    )


def _rmsse() -> Column:
    return sqrt(safe_divide("mse", "naive_mse"))


def predict_holdout(splits: DataFrame, models: Sequence[ModelSpec]) -> DataFrame:
    """Fit each model on a split's history only and return one prediction per holdout day, with the ``actual`` value."""
    return forecast(
        fit_models(with_models(splits, models)), size("holdout")
    ).selectExpr(
        "*", "holdout[step - 1] AS actual", "date_add(cutoff, step - 1) AS event_date"
    )


def compare_models(
    splits: DataFrame, by: Sequence[str], models: Sequence[ModelSpec] = CANDIDATE_MODELS
) -> DataFrame:
    """Return holdout predictions with each model's ``rmsse``, flagging each split's lowest-error model as ``chosen``.

    Ties go to the shorter season. Leading zeros are excluded so that they do not reduce the RMSSE scale.
    """
    mse = avg(expr("pow(actual - prediction, 2)")).over(
        Window.partitionBy(*by, "cutoff", *MODEL_COLUMNS)
    )
    rank_window = Window.partitionBy(*by, "cutoff").orderBy("mse", *MODEL_COLUMNS)
    return (
        predict_holdout(splits.withColumn("naive_mse", _naive_mse()), models)
        .repartition(*by, "cutoff")
        .withColumn("mse", when(mse > _MSE_EPSILON, mse).otherwise(0))
        .withColumns({"rmsse": _rmsse(), "chosen": rank().over(rank_window) == 1})
    )


def refit_best_models(
    series: DataFrame, comparison: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Refit the best model from a single-cutoff comparison on each full series, keeping its ``holdout_rmsse``."""
    best_models = comparison.where("chosen AND step = 1").selectExpr(
        *by, *MODEL_COLUMNS, "rmsse AS holdout_rmsse"
    )
    # Union and aggregate to merge each series with its model; this also works for a single series with no join key.
    combined = union_all([series, best_models])
    agg_exprs = (
        any_value(name, ignoreNulls=True).alias(name)
        for name in combined.columns
        if name not in by
    )
    return fit_models(combined.groupBy(*by).agg(*agg_exprs))


def backtest(splits: DataFrame, model: ModelSpec = WEEKLY_MODEL) -> DataFrame:
    """Return holdout predictions with ``last_season``, the latest training value at the same seasonal phase."""
    with_recent = splits.withColumn(
        "recent", array_tail("history", model.season_length)
    )
    last_season = expr("recent[(step - 1) % season_length]")
    return predict_holdout(with_recent, [model]).withColumn("last_season", last_season)


def score_baselines(splits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute benchmark ``rmse`` and ``rmsse`` for the three baseline forecasts, identified by ``model``."""
    mse_exprs = {
        name: array_sum(
            expr(
                f"transform(holdout, (actual, i) -> pow(actual - ({prediction_sql}), 2))"
            )
        )
        / size("holdout")
        for name, prediction_sql in _BASELINE_EXPRS.items()
    }
    return (
        with_global_trend(splits)
        .withColumns({"naive_mse": _naive_mse(), **mse_exprs})
        .unpivot([*by, "naive_mse"], list(mse_exprs), "model", "mse")
        .select(*by, "model", sqrt("mse").alias("rmse"), _rmsse().alias("rmsse"))
    )
