"""DAU and load forecasts, and evaluation of their accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tidegauge.jobs.forecasts import (
    fit_audience_models,
    forecast_audience,
    forecast_from_models,
)
from tidegauge.operators import forecast, holdout
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.kpis import daily_kpis, compute_segment_kpis
from tidegauge.operators.segments import AUDIENCE_DIMENSIONS, SEGMENT_KEY, with_labels
from tidegauge.plans.settings import FORECAST_CUTOFF, FORECAST_DAYS, HISTORY, RUN_DATE
from tidegauge.session import materialize, new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_logs


def _load_histories(spark: SparkSession, folder: str, attribute: str) -> DataFrame:
    events = with_labels(to_feed_events(read_feed(spark, folder)), [attribute])
    return forecast.collect_dau_histories(
        daily_kpis(events, [attribute]), [attribute], HISTORY
    )


def dau_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast 30 days of app DAU, with trend and seasonality, using the model with the best holdout score."""
    logs = Dataset(sf_dir).logs
    output_path = new_scratch_path(spark, "forecast")
    return forecast_audience(
        spark,
        *logs,
        HISTORY.first,
        RUN_DATE,
        FORECAST_CUTOFF,
        output_path,
        FORECAST_DAYS,
    )


def forecast_model_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a weekly seasonal model per country and return its stored parameters and final state."""
    models = fit_audience_models(
        spark, Dataset(sf_dir).feed, HISTORY, new_scratch_path(spark, "models")
    )
    rate_cols = ("level_rate", "slope_rate", "season_rate")
    return models.select(
        "country",
        "global_slope",
        "global_end",
        *rate_cols,
        "final_level",
        "final_slope",
        "sse",
    )


def stored_model_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and store a model per country, then compute forecasts and their components from the model table alone."""
    models_path = new_scratch_path(spark, "models")
    fit_audience_models(spark, Dataset(sf_dir).feed, HISTORY, models_path)
    return forecast_from_models(spark, models_path, FORECAST_DAYS)


def forecast_posterior_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast DAU per country, averaging over the posterior of the smoothing parameters."""
    models = forecast.fit_forecaster(
        _load_histories(spark, sf_dir, "country"), forecast.ModelSpec(7, averaged=True)
    )
    predictions = forecast.forecast_daily(models, HISTORY.last, FORECAST_DAYS)
    return predictions.select("country", "forecast_date", "prediction")


def forecast_posterior_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-country prediction intervals that include smoothing parameter uncertainty, and its contribution."""
    bounds = forecast.compute_posterior_forecast_bounds(
        _load_histories(spark, sf_dir, "country"), FORECAST_DAYS
    )
    forecast_date = date_add(lit(HISTORY.last), col("step")).alias("forecast_date")
    return bounds.select("country", forecast_date, "low", "high", "parameter_sd")


def forecast_baseline_rmsse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the holdout error of three baseline forecasts per city, as a benchmark for fitted models."""
    splits = holdout.split_at_cutoffs(
        _load_histories(spark, sf_dir, "city"), HISTORY, [FORECAST_CUTOFF]
    )
    return holdout.score_baselines(splits, ["city"])


def forecast_holdout_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions and scores for two season lengths per country, flagging the better model."""
    splits = holdout.split_at_cutoffs(
        _load_histories(spark, sf_dir, "country"), HISTORY, [FORECAST_CUTOFF]
    )
    return holdout.compare_models(
        splits, ["country"], [forecast.ModelSpec(7), forecast.ModelSpec(24)]
    ).selectExpr(
        "country",
        "season_length",
        "event_date",
        "bigint(actual) AS actual",
        "prediction",
        "rmsse",
        "chosen",
    )


def select_and_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each country's best model by holdout score, refit it on the full history and forecast DAU."""
    series = materialize(_load_histories(spark, sf_dir, "country"))
    comparison = holdout.compare_models(
        holdout.split_at_cutoffs(series, HISTORY, [FORECAST_CUTOFF]), ["country"]
    )
    predictions = forecast.forecast_daily(
        holdout.refit_best_models(series, comparison, ["country"]),
        HISTORY.last,
        FORECAST_DAYS,
    )
    return predictions.select(
        "country",
        "forecast_date",
        "season_length",
        "holdout_rmsse",
        *forecast.COMPONENTS,
    )


def segment_dau_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast 30 days of DAU for each OS, source, country and city, with bounds, trend and seasonality."""
    kpis = compute_segment_kpis(
        to_feed_events(read_feed(spark, sf_dir)), AUDIENCE_DIMENSIONS
    )
    models = forecast.fit_forecaster(
        forecast.collect_dau_histories(kpis, SEGMENT_KEY, HISTORY)
    )
    predictions = forecast.forecast_daily(models, HISTORY.last, FORECAST_DAYS)
    return predictions.select(*SEGMENT_KEY, "forecast_date", *forecast.COMPONENTS)


def forecast_rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest one-week forecasts per country at four weekly cutoffs, with the previous week as a baseline."""
    cutoffs = [FORECAST_CUTOFF + timedelta(weeks=week) for week in range(4)]
    splits = holdout.split_at_cutoffs(
        _load_histories(spark, sf_dir, "country"), HISTORY, cutoffs, horizon=7
    )
    return holdout.backtest(splits).selectExpr(
        "country",
        "cutoff",
        "event_date",
        "bigint(actual) AS actual",
        "bigint(last_season) AS last_week",
        "prediction",
    )


def hourly_load_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast next week's hourly feed and message event counts for peak capacity planning."""
    return forecast.forecast_hourly_load(*read_logs(spark, sf_dir), HISTORY)
