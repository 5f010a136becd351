"""NumPy kernels that run inside Spark tasks on pre-aggregated rows.

The two model fits are sequential in time, so they are vectorized across candidate parameters instead.
"""

from __future__ import annotations

import sys
import warnings
from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark import cloudpickle

# Serialize these functions by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.8
_TINY = np.finfo(float).tiny

# Ratios of level variance to noise variance: 0, then 40 steps per decade up to 1000.
_VARIANCE_RATIOS = np.concatenate(([0.0], np.geomspace(1e-6, 1e3, 361)))

# Smoothing rates (level, slope, season): multiples of 0.1 for grid search, Gauss-Legendre nodes for integration.
_SEARCH_RATES = np.array(list(product(np.arange(11) / 10, repeat=3))).T.copy()
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(14)
_QUADRATURE_RATES = np.array(list(product((_NODES + 1) / 2, repeat=3))).T.copy()
_QUADRATURE_WEIGHTS = np.array(list(product(_NODE_WEIGHTS, repeat=3))).prod(axis=1)

# Lookup table for interpolating the standard normal CDF.
_Z_SCORES = np.linspace(-6, 6, 1201)
_NORMAL_CDF = np.array([NormalDist().cdf(z) for z in _Z_SCORES])


def fit_local_level(values: np.ndarray) -> dict[str, float]:
    """Fit a local level model by maximum likelihood, running one Kalman filter per candidate variance ratio."""
    level = np.full_like(_VARIANCE_RATIOS, values[0])
    gain = np.ones_like(level)
    weighted_sse = np.zeros_like(level)
    log_variance_sum = np.zeros_like(level)
    for value in values[1:]:
        innovation_variance = gain + _VARIANCE_RATIOS + 1
        gain = 1 - 1 / innovation_variance
        error = value - level
        level += gain * error
        weighted_sse += error**2 / innovation_variance
        log_variance_sum += np.log(innovation_variance)
    num_steps = len(values) - 1
    noise_variance = weighted_sse / num_steps
    log_likelihood = (
        -(num_steps * np.log(np.maximum(noise_variance, _TINY)) + log_variance_sum) / 2
    )
    best_idx = log_likelihood.argmax()
    return {
        "q": _VARIANCE_RATIOS[best_idx],
        "final_level": level[best_idx],
        "level_variance": gain[best_idx] * noise_variance[best_idx],
        "noise_variance": noise_variance[best_idx],
        "score": log_likelihood[best_idx],
    }


def _run_damped_smoothing(
    residuals: np.ndarray, season_length: int, rates: np.ndarray, lead: int
) -> dict[str, np.ndarray]:
    """Run the damped-trend recursion for each column of ``rates``. The last axis of each result indexes the candidates."""
    level_rate, slope_rate, season_rate = rates
    slope_gain = level_rate * slope_rate
    season_gain = season_rate * (1 - level_rate)
    phases = np.arange(len(residuals)) % season_length
    phase_means = np.bincount(phases, residuals, season_length) / np.bincount(
        phases, None, season_length
    ).clip(1)
    season = np.outer(phase_means, np.ones_like(level_rate))
    level, slope, sse, lead_sse = np.zeros((4, len(level_rate)))
    trend_factor = sum(DAMPING**step for step in range(1, lead + 1))
    for target_idx, (phase, residual) in enumerate(
        zip(phases, residuals), start=lead - 1
    ):
        if lead > 1 and target_idx < len(residuals):
            lead_sse += (
                residuals[target_idx]
                - level
                - trend_factor * slope
                - season[phases[target_idx]]
            ) ** 2
        slope *= DAMPING
        level += slope
        error = residual - level - season[phase]
        level += level_rate * error
        slope += slope_gain * error
        season[phase] += season_gain * error
        sse += error**2
    return {
        "level_rate": level_rate,
        "slope_rate": slope_rate,
        "season_rate": season_rate,
        "final_level": level,
        "final_slope": slope,
        "season": np.roll(season, -len(residuals), axis=0),
        "sse": sse,
        "lead_sse": lead_sse if lead > 1 else sse,
    }


def _compute_posterior(
    residuals: np.ndarray, season_length: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the fits at the quadrature nodes and their posterior weights under a flat prior on the rates."""
    # Some rates are unstable and overflow on long series. They are dropped along with all others of negligible weight.
    with np.errstate(over="ignore", invalid="ignore"):
        fits = _run_damped_smoothing(
            residuals, season_length, _QUADRATURE_RATES, lead=1
        )
    sse = np.nan_to_num(fits.pop("lead_sse"), nan=np.inf, posinf=np.inf) + _TINY
    weights = _QUADRATURE_WEIGHTS * (sse.min() / sse) ** (len(residuals) / 2)
    keep_mask = weights > 1e-12 * weights.sum()
    return {name: values[..., keep_mask] for name, values in fits.items()}, weights[
        keep_mask
    ] / weights[keep_mask].sum()


def fit_damped_trend(
    residuals: np.ndarray, season_length: int, averaged: bool, lead: int
) -> dict[str, np.ndarray]:
    """Smooth the residuals of a global trend with a level, a damped slope and additive seasonality.

    Returns the final state for the rates with the lowest error ``lead`` steps ahead or, if ``averaged``, the posterior
    mean state under a flat prior. Forecasts are linear in the state, so the mean state gives the mean forecast, and the
    posterior moments give its variance: ``phase_variance`` (of the level plus each seasonal term), ``slope_variance``,
    and ``phase_covariance`` between the two. All three are 0 unless ``averaged`` is set.
    """
    if averaged:
        fits, weights = _compute_posterior(residuals, season_length)
    else:
        with np.errstate(over="ignore", invalid="ignore"):
            fits = _run_damped_smoothing(residuals, season_length, _SEARCH_RATES, lead)
        best_idx = np.nanargmin(fits.pop("lead_sse"))
        fits, weights = {
            name: values[..., [best_idx]] for name, values in fits.items()
        }, np.ones(1)
    means = {name: values @ weights for name, values in fits.items()}
    phase_deviation = (
        fits["final_level"]
        + fits["season"]
        - (means["final_level"] + means["season"])[:, None]
    )
    slope_deviation = fits["final_slope"] - means["final_slope"]
    moment_terms = {
        "phase_variance": phase_deviation**2,
        "phase_covariance": phase_deviation * slope_deviation,
        "slope_variance": slope_deviation**2,
    }
    return means | {name: values @ weights for name, values in moment_terms.items()}


def compute_posterior_bounds(
    residuals: np.ndarray, season_length: int, horizon: int
) -> dict[str, np.ndarray]:
    """Compute the residual's 5th and 95th percentiles per forecast step, integrating over the rates and future noise.

    Each step is normal conditional on the rates, so its predictive distribution is a Gaussian mixture, whose
    percentiles are found by bisection. ``parameter_sd`` is the standard deviation of the component means.
    """
    fits, weights = _compute_posterior(residuals, season_length)
    steps = np.arange(1, horizon + 1)
    trend_factor = np.cumsum(DAMPING**steps)[:, None]
    means = (
        fits["final_level"]
        + trend_factor * fits["final_slope"]
        + fits["season"][(steps - 1) % season_length]
    )
    impulse_responses = fits["level_rate"] * (1 + fits["slope_rate"] * trend_factor)
    impulse_responses[steps % season_length == 0] += fits["season_rate"] * (
        1 - fits["level_rate"]
    )
    std_devs = np.sqrt(
        fits["sse"]
        / len(residuals)
        * (1 + np.cumsum(impulse_responses**2, axis=0) - impulse_responses**2)
        + _TINY
    )

    def find_quantile(probability: float) -> np.ndarray:
        low = (means - 2 * std_devs).min(axis=1)
        high = (means + 2 * std_devs).max(axis=1)
        for _ in range(24):
            midpoint = (low + high) / 2
            too_low = (
                np.interp(
                    (midpoint[:, None] - means) / std_devs, _Z_SCORES, _NORMAL_CDF
                )
                @ weights
                < probability
            )
            low = np.where(too_low, midpoint, low)
            high = np.where(too_low, high, midpoint)
        return (low + high) / 2

    parameter_sd = np.sqrt((means - (means @ weights)[:, None]) ** 2 @ weights)
    return {
        "low": find_quantile(0.05),
        "high": find_quantile(0.95),
        "parameter_sd": parameter_sd,
    }


def compute_baseline_bands(
    buckets: np.ndarray,
    values: np.ndarray,
    buckets_per_day: int,
    lag_days: int,
    days: int,
    min_days: int,
    lookback_days: int,
    iqr_multiplier: float,
) -> np.ndarray:
    """Return five rows: each point's lower and upper bounds, its trailing one-day mean, and that mean's two bounds.

    Days are processed in order: a day's bands determine whether it is anomalous, and they are computed from earlier
    non-anomalous days.
    """
    offsets = buckets - buckets.min() // buckets_per_day * buckets_per_day
    points = np.full((offsets.max() // buckets_per_day + 1, buckets_per_day), np.nan)
    points.flat[offsets] = values
    lower, upper, day_mean, day_lower, day_upper = bands = np.full(
        (5, *points.shape), np.nan
    )
    normal_days: list[int] = []
    with warnings.catch_warnings(action="ignore", category=RuntimeWarning):
        day_mean.flat[buckets_per_day - 1 :] = np.nanmean(
            np.lib.stride_tricks.sliding_window_view(points.ravel(), buckets_per_day), 1
        )
        day_mean.flat[: offsets.min() + buckets_per_day - 1] = np.nan
        for day in range(len(points)):
            baseline_days = [
                prior_day
                for prior_day in normal_days[-lookback_days:]
                if lag_days <= day - prior_day <= lookback_days
            ][-days:]
            if len(baseline_days) >= min_days:
                q25, q75 = np.nanpercentile(points[baseline_days], [25, 75], axis=0)
                # An IQR estimated from a few days is noisy, so smooth it over one hour on either side.
                iqr = np.nanmean(
                    [np.roll(q75 - q25, shift) for shift in range(-4, 5)], axis=0
                )
                iqr = np.maximum(iqr, np.nanmean(iqr) / 2)
                lower[day], upper[day] = (
                    q25 - iqr_multiplier * iqr,
                    q75 + iqr_multiplier * iqr,
                )
                q25, q75 = np.nanpercentile(day_mean[baseline_days], [25, 75], axis=0)
                iqr = max(
                    np.nanmean(q75 - q25), np.nanmean(iqr) / np.sqrt(buckets_per_day)
                )
                day_lower[day], day_upper[day] = (
                    q25 - iqr_multiplier * iqr,
                    q75 + iqr_multiplier * iqr,
                )
            alerts = (points[day] < lower[day] - 1e-9) | (
                points[day] > upper[day] + 1e-9
            )
            alerts |= (day_mean[day] < day_lower[day] - 1e-9) | (
                day_mean[day] > day_upper[day] + 1e-9
            )
            if alerts.mean() < 0.25:
                normal_days.append(day)
    return bands.reshape(5, -1)[:, offsets]


def compute_poisson_weighted_sums(
    counts: np.ndarray, means: np.ndarray, seeds: np.ndarray, replicates: int
) -> np.ndarray:
    """Return the column sums of ``counts`` per replicate, weighting each row by a Poisson draw with its own mean and seed.

    Replicate 0 uses the means themselves as weights.
    """
    sums = np.zeros((counts.shape[1], replicates), dtype=np.int64)
    for row, mean, seed in zip(counts, means, seeds.astype(np.uint64)):
        sums += row[:, None] * np.random.default_rng(seed).poisson(mean, replicates)
    return np.vstack([means @ counts, sums.T])
