"""Tests for forecasting against a reference implementation, synthetic signals and holdout data."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, collect_records, query_duckdb
from tidegauge.jobs.forecasts import (
    fit_audience_models,
    forecast_audience,
    forecast_from_models,
)
from tidegauge.operators import forecast, holdout
from tidegauge.plans import forecasts, reporting_sql
from tidegauge.plans.settings import FORECAST_CUTOFF, HISTORY, RUN_DATE
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.snapshots import SnapshotStore

HISTORY_STEPS = np.arange(57)
FORECAST_STEPS = np.arange(57, 87)
WEEKLY_SEASONALITY = np.array([30, 25, -10, -20, -15, -10, 0])


def predict_linear_trend(values, steps):
    return np.polyval(np.polyfit(np.arange(len(values)), values, 1), steps)


def run_model(values, alpha, beta, gamma):
    """Return the weekly model's one-step SSE and 30-day forecast, vectorized over the smoothing parameters."""
    residuals = values - predict_linear_trend(values, HISTORY_STEPS)
    season = [residuals[day::7].mean() + 0 * alpha for day in range(7)]
    level = slope = sse = 0 * alpha
    for step, residual in enumerate(residuals):
        error = residual - level - 0.8 * slope - season[step % 7]
        level, slope, sse = (
            level + 0.8 * slope + alpha * error,
            0.8 * slope + alpha * beta * error,
            sse + error**2,
        )
        season[step % 7] = season[step % 7] + gamma * (1 - alpha) * error
    damping_sums = np.cumsum(0.8 ** np.arange(1, 31))
    predictions = [
        predict_linear_trend(values, step)
        + level
        + damping_sum * slope
        + season[step % 7]
        for step, damping_sum in zip(FORECAST_STEPS, damping_sums)
    ]
    return sse, np.array(predictions)


def get_daily_audiences(tables, dimension="country"):
    """Return the DAU series for each value of a dimension, covering complete days only."""
    metrics = pd.DataFrame(query_duckdb(tables, reporting_sql.SEGMENT_METRIC_SERIES))
    dau = metrics[
        (metrics.dimension == dimension) & (metrics.metric == "dau")
    ].set_index("event_date")
    grouped = dau.groupby("dimension_value").value
    return {
        name: series.reindex(list(HISTORY), fill_value=0).values
        for name, series in grouped
    }


def create_series_df(spark, **series):
    rows = [(name, list(map(float, values))) for name, values in series.items()]
    return create_df(spark, rows, "name string, history array<double>")


def table(df, *sort_cols):
    return pd.DataFrame(collect_records(df, *sort_cols))


def test_stored_models_minimize_sse_and_forecast_without_logs(spark, tables, tmp_path):
    dau_by_country = get_daily_audiences(tables)
    models = collect_records(
        fit_audience_models(spark, Dataset(tables).feed, HISTORY, str(tmp_path))
    )
    predictions = (
        table(forecast_from_models(spark, str(tmp_path)), "forecast_date")
        .groupby("country")
        .prediction
    )
    grid = np.array(list(product(np.linspace(0, 1, 11), repeat=3))).T
    assert {model["country"] for model in models} == set(dau_by_country)
    for model in models:
        values = dau_by_country[model["country"]]
        sse, expected = run_model(
            values, model["level_rate"], model["slope_rate"], model["season_rate"]
        )
        assert model["sse"] == pytest.approx(sse) == run_model(values, *grid)[0].min()
        assert model["global_end"] == pytest.approx(
            predict_linear_trend(values, 56), abs=1e-9
        )
        assert predictions.get_group(model["country"]).values == pytest.approx(
            expected, abs=1e-8
        )


def test_posterior_average_matches_finer_grid_integration(spark, tables):
    predictions = table(
        forecasts.forecast_posterior_average(spark, tables), "forecast_date"
    )
    # The posterior density is steepest near the parameter bounds, so the grid is finest there.
    angles = np.array(list(product((np.arange(40) + 0.5) * np.pi / 40, repeat=3))).T
    grid = (1 - np.cos(angles)) / 2
    cell_volumes = np.sin(angles).prod(axis=0)
    for country, values in get_daily_audiences(tables).items():
        sse, grid_predictions = run_model(values, *grid)
        weights = (
            cell_volumes * (sse / sse.min()) ** -28.5 if values.any() else cell_volumes
        )
        predicted = predictions[predictions.country == country].prediction.values
        assert predicted == pytest.approx(
            grid_predictions @ weights / weights.sum(), abs=0.02 * values.std()
        )


def test_selects_season_length_and_extrapolates_synthetic_signals(spark):
    noise = np.random.default_rng(8).normal(0, 2, 87)
    steps = np.arange(87)
    weekly = 500 + 4 * steps + WEEKLY_SEASONALITY[steps % 7] + noise
    signals = {"weekly": weekly, "straight": 10 + steps / 3, "silent": 0 * steps}
    series_df = create_series_df(
        spark, **{name: values[:57] for name, values in signals.items()}
    )
    comparison_df = holdout.compare_models(
        holdout.split_at_cutoffs(series_df, HISTORY, [FORECAST_CUTOFF]), ["name"]
    )
    predictions = table(
        forecast.forecast(
            holdout.refit_best_models(series_df, comparison_df, ["name"]), 30
        ),
        "step",
    )
    assert set(predictions.season_length) == {7}
    for name, tolerance in {"weekly": 12, "straight": 1e-9, "silent": 0}.items():
        assert predictions[predictions.name == name].prediction.values == pytest.approx(
            signals[name][57:], abs=tolerance
        )


def test_prediction_intervals_cover_about_90_percent_of_holdout(spark):
    steps = np.arange(71)
    paths = (
        500
        + 2 * steps
        + WEEKLY_SEASONALITY[steps % 7]
        + np.random.default_rng(9).normal(0, 10, (100, 71))
    )
    series_df = create_series_df(
        spark, **{f"{series_id:03}": path[:57] for series_id, path in enumerate(paths)}
    )
    predictions = table(
        forecast.forecast(forecast.fit_forecaster(series_df), 14), "name", "step"
    )
    actual = paths[:, 57:].ravel()
    assert (
        0.85
        < ((predictions.low <= actual) & (actual <= predictions.high)).mean()
        < 0.95
    )


def test_forecasts_series_shorter_than_one_season(spark):
    models_df = forecast.fit_forecaster(create_series_df(spark, one=[4], two=[1, 3]))
    predictions = table(forecast.forecast(models_df, 2), "name", "step")
    assert list(predictions.prediction) == [4, 4, 5, 7]


def test_long_series_fit_is_robust_to_unstable_smoothing_parameters(spark):
    series_df = create_series_df(
        spark, eight_years=np.random.default_rng(13).normal(100, 1, 8 * 365 * 24)
    )
    (prediction,) = collect_records(
        forecast.forecast(
            forecast.fit_forecaster(series_df, forecast.ModelSpec(24, lead=24)), 1
        )
    )
    assert (prediction["low"], prediction["high"]) == pytest.approx(
        (100 - 1.645, 100 + 1.645), abs=0.1
    )


def test_rejects_cutoff_without_training_data(spark):
    with pytest.raises(ValueError, match="no days to fit"):
        holdout.split_at_cutoffs(
            create_series_df(spark, flat=[1] * 57), HISTORY, [HISTORY.first]
        )


def test_holdout_data_does_not_leak_into_predictions(spark):
    values = np.random.default_rng(10).poisson(40, 57)
    series_df = create_series_df(spark, a=values, b=values + 99 * (HISTORY_STEPS >= 27))
    splits_df = holdout.split_at_cutoffs(series_df, HISTORY, [FORECAST_CUTOFF])
    results = table(
        holdout.predict_holdout(splits_df, holdout.CANDIDATE_MODELS),
        "season_length",
        "step",
    )
    assert list(results[results.name == "a"].prediction) == list(
        results[results.name == "b"].prediction
    )


def test_selected_models_are_competitive_with_linear_baseline(spark, tables):
    results = table(forecasts.forecast_holdout_comparison(spark, tables), "event_date")
    dau_by_country = get_daily_audiences(tables)
    results["square"] = (results.actual - results.prediction) ** 2
    for country, values in dau_by_country.items():
        by_model = results[results.country == country].groupby("season_length")
        assert [list(actual) for _, actual in by_model.actual] == [
            list(values[27:])
        ] * 2
        assert by_model.chosen.sum().to_dict() == {
            7: 0,
            24: 0,
            by_model.square.sum().idxmin(): 30,
        }
        diffs = np.diff(np.trim_zeros(values[:27], "f"))
        scale = np.mean(diffs**2) if diffs.any() else np.nan
        assert by_model.rmsse.first().values == pytest.approx(
            np.sqrt(by_model.square.mean().values / scale), nan_ok=True
        )
    linear_sse = sum(
        (
            (values[27:] - predict_linear_trend(values[:27], HISTORY_STEPS[27:])) ** 2
        ).sum()
        for values in dau_by_country.values()
    )
    assert results[results.chosen].square.sum() < 1.5 * linear_sse


def test_refits_one_model_per_country(spark, awkward_tables):
    selected_df = forecasts.select_and_forecast(spark, awkward_tables)
    selected = table(selected_df, "country", "forecast_date")
    averaged = table(
        forecasts.forecast_posterior_average(spark, awkward_tables),
        "country",
        "forecast_date",
    )
    assert selected[["country", "forecast_date"]].equals(
        averaged[["country", "forecast_date"]]
    )
    is_weekly = selected.season_length == 7
    assert is_weekly.any() and list(selected[is_weekly].prediction) == pytest.approx(
        list(averaged[is_weekly].prediction)
    )


def test_backtest_outperforms_seasonal_naive_baseline(spark, sample_tables):
    results = table(forecasts.forecast_rolling_backtest(spark, sample_tables))
    dau_by_country = get_daily_audiences(sample_tables)
    assert len(results) == len(dau_by_country) * 4 * 7
    for row in results.itertuples():
        step = (row.event_date - HISTORY.first).days
        assert (row.actual, row.last_week) == (
            dau_by_country[row.country][step],
            dau_by_country[row.country][step - 7],
        )
    assert ((results.actual - results.prediction) ** 2).sum() < (
        (results.actual - results.last_week) ** 2
    ).sum()


def test_segment_forecasts_decompose_and_track_linear_trend(spark, tables):
    results = table(
        forecasts.segment_dau_forecast(spark, tables),
        "dimension",
        "dimension_value",
        "forecast_date",
    )
    assert results.prediction.values == pytest.approx(
        (results.trend + results.seasonality).values
    )
    assert (
        (results.low <= results.prediction) & (results.prediction <= results.high)
    ).all()
    seasonality = results.seasonality.values.reshape(-1, 30)
    assert (seasonality[:, 7:] == seasonality[:, :-7]).all()
    city_means = (
        results[results.dimension == "city"]
        .groupby("dimension_value")
        .prediction.mean()
    )
    within_tolerance = [
        abs(city_means[city] - predict_linear_trend(values, FORECAST_STEPS).mean())
        <= np.abs(values - predict_linear_trend(values, HISTORY_STEPS)).max()
        for city, values in get_daily_audiences(tables, "city").items()
    ]
    assert (
        len(within_tolerance) == len(city_means) and np.mean(within_tolerance) >= 0.95
    )


def test_capacity_forecast_uses_best_holdout_model(spark, sample_tables, tmp_path):
    logs = Dataset(sample_tables).logs
    published_df = forecast_audience(
        spark, *logs, HISTORY.first, RUN_DATE, FORECAST_CUTOFF, str(tmp_path)
    )
    predictions = table(published_df, "forecast_date")
    holdout_results = table(
        SnapshotStore(spark, str(tmp_path)).read("holdout"),
        "season_length",
        "event_date",
    )
    values = np.array(
        [
            row["dau"]
            for row in query_duckdb(
                sample_tables, f"{reporting_sql.COMBINED_DAU} ORDER BY 1"
            )
        ]
    )
    scores = holdout_results.groupby("season_length").rmsse.first()
    assert list(holdout_results.actual) == list(values[27:]) * 2
    assert list(predictions.forecast_date) == [
        RUN_DATE + timedelta(days=day) for day in range(30)
    ]
    assert set(zip(predictions.season_length, predictions.holdout_rmsse)) == {
        (scores.idxmin(), scores.min())
    }
    assert scores.min() < np.sqrt(
        np.mean((values[27:] - values[26]) ** 2) / np.mean(np.diff(values[:27]) ** 2)
    )
    assert (
        abs(
            predictions.prediction.mean()
            - predict_linear_trend(values, FORECAST_STEPS).mean()
        )
        < np.abs(values - predict_linear_trend(values, HISTORY_STEPS)).max()
    )


def test_load_forecast_preserves_daily_seasonality(spark, tables):
    union_sql = "(FROM feed_actions UNION ALL BY NAME FROM message_actions)"
    epoch_seconds = [
        row["seconds"]
        for row in query_duckdb(
            tables, f"SELECT epoch(time) AS seconds FROM {union_sql}"
        )
    ]
    hourly_counts, _ = np.histogram(
        epoch_seconds, HISTORY.start.timestamp() - 0.5 + 3_600 * np.arange(57 * 24 + 1)
    )
    predictions = table(forecasts.hourly_load_forecast(spark, tables), "ts")
    assert list(predictions.ts) == [
        HISTORY.end + timedelta(hours=hour) for hour in range(168)
    ]
    assert list(predictions.last_week) == list(hourly_counts[-168:])
    assert (
        (0 <= predictions.low)
        & (predictions.low <= predictions.prediction)
        & (predictions.prediction <= predictions.high)
    ).all()
    assert 0.5 < predictions.prediction.sum() / predictions.last_week.sum() < 2
    assert (
        np.corrcoef(
            predictions.prediction.values.reshape(-1, 24).mean(0),
            hourly_counts.reshape(-1, 24).mean(0),
        )[0, 1]
        > 0.8
    )


def sample_posterior(values, rng, num_draws=8000):
    """Draw posterior smoothing parameters by importance resampling; return them with their SSEs and mean forecasts."""
    sqrt_params = rng.random((3, 150_000))
    sse, predictions = run_model(values, *sqrt_params**2)
    weights = sqrt_params.prod(axis=0) * ((sse.min() + 1e-300) / (sse + 1e-300)) ** 28.5
    indices = rng.choice(len(sse), num_draws, p=weights / weights.sum())
    return sqrt_params[:, indices] ** 2, sse[indices], predictions[:, indices]


def test_posterior_bounds_match_simulated_quantiles(spark, tables):
    rng = np.random.default_rng(1)
    bounds = table(forecasts.forecast_posterior_bounds(spark, tables), "forecast_date")
    for country, values in get_daily_audiences(tables).items():
        country_bounds, ((alpha, beta, gamma), sse, means) = bounds[
            bounds.country == country
        ], sample_posterior(values, rng)
        level = 0
        slope = 0
        season = [0] * 7
        simulated = []
        for step, mean in enumerate(means):
            error = rng.normal(0, np.sqrt(sse / 57))
            simulated.append(mean + level + 0.8 * slope + season[step % 7] + error)
            level = level + 0.8 * slope + alpha * error
            slope = 0.8 * slope + alpha * beta * error
            season[step % 7] = season[step % 7] + gamma * (1 - alpha) * error
        assert country_bounds.parameter_sd.values == pytest.approx(
            means.std(axis=1), rel=0.15, abs=0.001
        )
        if sse.max() > 1e-9:
            for bound, quantile in (
                (country_bounds.low, 0.05),
                (country_bounds.high, 0.95),
            ):
                assert np.mean(
                    simulated < bound.values[:, None], axis=1
                ) == pytest.approx(quantile, abs=0.015)


def test_averaged_model_bounds_include_parameter_uncertainty(spark):
    series_df = create_series_df(
        spark, walk=500 + np.random.default_rng(2).normal(0, 9, 57).cumsum()
    )
    models_df = forecast.fit_forecaster(series_df, forecast.ModelSpec(7, averaged=True))
    zero_variances = {
        "phase_variance": lit([0.0] * 7),
        "phase_covariance": lit([0.0] * 7),
        "slope_variance": lit(0.0),
    }
    widened, baseline = (
        table(forecast.forecast(df, 30), "step")
        for df in (models_df, models_df.withColumns(zero_variances))
    )
    added_variance = (
        (widened.high - widened.prediction) ** 2
        - (baseline.high - baseline.prediction) ** 2
    ) / 1.644854**2
    parameter_sd = table(
        forecast.compute_posterior_forecast_bounds(series_df, 30), "step"
    ).parameter_sd
    assert parameter_sd.min() > 1 and np.sqrt(added_variance.values) == pytest.approx(
        parameter_sd.values, rel=1e-4
    )
