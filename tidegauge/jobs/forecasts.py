"""Audience forecasts for capacity planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegauge.operators import forecast, holdout
from tidegauge.operators.events import union_app_events, to_feed_events
from tidegauge.operators.filters import filter_date_range
from tidegauge.operators.kpis import daily_kpis
from tidegauge.operators.segments import with_labels
from tidegauge.periods import ONE_DAY, DateRange
from tidegauge.session import materialize
from tidegauge.sources.readers import Source, scan_feed, scan_logs
from tidegauge.sources.snapshots import SnapshotStore


def forecast_audience(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    first_day: date,
    run_date: date,
    cutoff: date,
    output: str,
    horizon: int = 30,
) -> DataFrame:
    """Forecast app DAU with the candidate model that scores best on the holdout period starting at ``cutoff``.

    Publishes both candidates' ``holdout`` predictions and scores, and the refitted best model's ``forecast``.
    The run date is excluded from the series because its data is incomplete.
    """
    period = DateRange(first_day, run_date - ONE_DAY)
    logs = (filter_date_range(log, period) for log in scan_logs(spark, feed, messages))
    series = materialize(
        forecast.collect_dau_histories(daily_kpis(union_app_events(*logs)), [], period)
    )
    split = holdout.split_at_cutoffs(series, period, [cutoff])
    comparison = materialize(holdout.compare_models(split, []))
    predictions = forecast.forecast_daily(
        holdout.refit_best_models(series, comparison, []), period.last, horizon
    )
    tables = {
        "holdout": comparison.select(
            "season_length",
            "averaged",
            "event_date",
            "actual",
            *forecast.COMPONENTS,
            "rmsse",
            "chosen",
        ),
        "forecast": predictions.select(
            "forecast_date", "season_length", "holdout_rmsse", *forecast.COMPONENTS
        ),
    }
    return SnapshotStore(spark, output).publish(tables)["forecast"]


def fit_audience_models(
    spark: SparkSession,
    feed: Source,
    period: DateRange,
    target: str,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Fit a model with weekly seasonality to each group's feed DAU and publish the ``models`` table."""
    kpis = daily_kpis(with_labels(to_feed_events(scan_feed(spark, feed)), by), by)
    series = forecast.collect_dau_histories(kpis, by, period)
    models = forecast.fit_forecaster(series).withColumn("last_fitted", lit(period.last))
    return SnapshotStore(spark, target).replace("models", models)


def forecast_from_models(
    spark: SparkSession,
    models: str,
    horizon: int = 30,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Forecast from the models published by ``fit_audience_models``, without scanning the logs."""
    predictions = forecast.forecast_daily(
        SnapshotStore(spark, models).read("models"), col("last_fitted"), horizon
    )
    return predictions.select(*by, "forecast_date", *forecast.COMPONENTS)
