"""Estimate a campaign's impact on daily metrics against a counterfactual, for multiple series in parallel.

The baseline is a local level model (a random walk plus observation noise), fitted by maximum likelihood.
Input rows have ``event_date``, ``value`` and their period boundaries. Rows through ``pre_end`` are fitted as
consecutive steps, and rows from ``start_date`` onward are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, pandas_udf, size

from tidegauge.functions.distributions import normal_tail
from tidegauge.functions.text import format_decimal, format_message
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.kernels import fit_local_level
from tidegauge.periods import DateRange

MIN_BASELINE_POINTS = 7
IN_BASELINE = "event_date <= pre_end"
IN_CAMPAIGN = "event_date >= start_date"
POINTWISE_COLUMNS = ("actual", "expected", "low", "high", "effect")
CUMULATIVE_COLUMNS = (
    "actual_total",
    "expected_total",
    *(
        f"{scale}_{stat}"
        for scale in ("cumulative", "relative")
        for stat in ("effect", "low", "high")
    ),
)

_Z_95 = NormalDist().inv_cdf(0.975)


def with_periods(
    series: DataFrame, baseline: DateRange, campaign: DateRange
) -> DataFrame:
    """Apply the same baseline and campaign periods to all series. Raises ``ValueError`` unless the baseline precedes the campaign."""
    if baseline.last >= campaign.first:
        raise ValueError(
            f"the baseline {baseline} must end before the campaign {campaign} begins"
        )
    return series.where(
        col("event_date").between(baseline.first, campaign.last)
    ).withColumns({"pre_end": lit(baseline.last), "start_date": lit(campaign.first)})


def build_campaign_registry(campaigns: DataFrame) -> PeriodRegistry:
    """Build a registry of campaign periods, each starting on the first day of its baseline."""
    return PeriodRegistry.measure(campaigns, start="pre_start")


def with_campaign_periods(series: DataFrame, campaigns: PeriodRegistry) -> DataFrame:
    """Range-join the series to each campaign from ``build_campaign_registry``, adding its period boundaries."""
    return campaigns.match(series).withColumn("pre_end", date_sub("start_date", 1))


def _collect_sorted_points(condition: str) -> Column:
    """Collect a series' matching points in date order. The array has one element per day, regardless of event volume."""
    return expr(
        f"sort_array(collect_list(if({condition}, struct(event_date, value), NULL)))"
    )


def _with_level_fit(baselines: DataFrame) -> DataFrame:
    @pandas_udf(
        "q double, final_level double, level_variance double, noise_variance double, score double"
    )
    def fit_level_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_local_level, series))

    valid_baselines = baselines.where(size("baseline") >= MIN_BASELINE_POINTS)
    return valid_baselines.withColumn("fit", fit_level_udf("baseline")).select(
        *baselines.columns, "fit.*"
    )


def fit_levels(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a local level model to all ``n`` points of each non-constant series. ``q`` is the level-to-noise variance ratio."""
    baselines = (
        repartition_across_cores(series, by)
        .groupBy(*by)
        .agg(_collect_sorted_points("true")["value"].alias("baseline"))
    )
    return _with_level_fit(
        baselines.where("array_min(baseline) < array_max(baseline)")
    ).selectExpr(
        *by, "size(baseline) AS n", "q", "final_level", "noise_variance", "score"
    )


def fit_baselines(
    points: DataFrame, by: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series with its fitted baseline model and its campaign points (``judged``).

    Series with too few baseline points or no campaign points are dropped. ``level_variance`` includes the drift over
    any gap between the two periods. ``passthrough_cols`` lists extra columns that are constant within a series.
    """
    grouped = repartition_across_cores(points, by).groupBy(*by)
    periods = grouped.agg(
        _collect_sorted_points(IN_BASELINE)["value"].alias("baseline"),
        _collect_sorted_points(IN_CAMPAIGN).alias("judged"),
        expr("max(datediff(start_date, pre_end) - 1) AS days_between"),
        *(F.max(name).alias(name) for name in passthrough_cols),
    )
    return _with_level_fit(periods.where("size(judged) > 0")).selectExpr(
        *by,
        *passthrough_cols,
        "judged",
        "final_level",
        "noise_variance",
        "q * noise_variance AS drift_variance",
        "level_variance + days_between * q * noise_variance AS level_variance",
    )


def _mean_variance(days: str) -> str:
    """Return SQL for the error variance of the mean forecast over the first ``days`` campaign days.

    The daily errors are correlated through the shared level and drift.
    """
    return f"(level_variance + (drift_variance * ({days} + 1) * (2 * {days} + 1) / 6 + noise_variance) / {days})"


def estimate_counterfactual(fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return daily pointwise and cumulative effects with 95% bounds (``POINTWISE_COLUMNS``, ``CUMULATIVE_COLUMNS``).

    The relative effect is the cumulative effect divided by the expected total, or null if that total is not positive.
    """
    margin = f"{_Z_95}D * sqrt(level_variance + (step + 1) * drift_variance + noise_variance)"
    total_margin = f"{_Z_95}D * (step + 1) * sqrt({_mean_variance('(step + 1)')})"
    running_sum_template = (
        "aggregate(slice(judged, 1, step + 1), 0D, (sum, day) -> sum + ({}))"
    )
    daily_effects = fitted.selectExpr(
        "*", "posexplode(judged) AS (step, point)"
    ).selectExpr(
        *by,
        "point.event_date",
        "point.value AS actual",
        "final_level AS expected",
        f"final_level - {margin} AS low",
        f"final_level + {margin} AS high",
        "point.value - final_level AS effect",
        f"{running_sum_template.format('day.value')} AS actual_total",
        "(step + 1) * final_level AS expected_total",
        f"{running_sum_template.format('day.value - final_level')} AS cumulative_effect",
        f"cumulative_effect - {total_margin} AS cumulative_low",
        f"cumulative_effect + {total_margin} AS cumulative_high",
    )
    relative_template = (
        "if(expected_total > 0, cumulative_{0} / expected_total, NULL) AS relative_{0}"
    )
    return daily_effects.selectExpr(
        "*", *map(relative_template.format, ("effect", "low", "high"))
    )


def compute_period_means(fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the actual and expected means over the campaign period, and the forecast error ``variance``."""
    return fitted.withColumns(
        {"days": size("judged"), "actual": col("judged.value")}
    ).selectExpr(
        *by,
        "days",
        "actual[0] + aggregate(actual, 0D, (sum, value) -> sum + (value - actual[0])) / days AS actual_mean",
        "final_level AS expected_mean",
        f"{_mean_variance('days')} AS variance",
    )


def with_verdict(means: DataFrame) -> DataFrame:
    """Add the daily, total and relative effects with 95% bounds, a ``p_value`` and a ``significant`` flag.

    ``means`` has the schema returned by ``compute_period_means``.
    """
    bounds = ("low", "high")
    z_score = expr(
        "if(effect = 0, 0, coalesce(try_divide(abs(effect), sqrt(variance)), double('inf')))"
    )
    return (
        means.withColumn("effect", expr("actual_mean - expected_mean"))
        .withColumns(
            {
                "total_effect": expr("effect * days"),
                "relative_effect": expr("try_divide(effect, expected_mean)"),
                "effect_low": expr(f"effect - {_Z_95}D * sqrt(variance)"),
                "effect_high": expr(f"effect + {_Z_95}D * sqrt(variance)"),
                "p_value": normal_tail(z_score),
            }
        )
        .selectExpr(
            "*",
            *(f"effect_{bound} * days AS total_{bound}" for bound in bounds),
            *(
                f"if(expected_mean > 0, effect_{bound} / expected_mean, NULL) AS relative_{bound}"
                for bound in bounds
            ),
            "effect_low > 0 OR effect_high < 0 AS significant",
        )
        .drop("variance")
    )


def summarize_impact(fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the mean daily effect with its 95% interval, one-sided ``p_value`` and significance flag.

    The counterfactual is flat, so organic growth can be mistaken for an effect; ``controls`` can adjust for it.
    """
    return with_verdict(compute_period_means(fitted, by))


def with_summary_text(summary: DataFrame) -> DataFrame:
    """Add a ``summary`` sentence stating the metric, the direction of the effect and its significance."""
    sentence = format_message(
        "%s %s by %s a day against an expected %s; the effect is %s.",
        col("metric"),
        expr(
            "CASE WHEN effect > 0 THEN 'increased' WHEN effect < 0 THEN 'decreased' ELSE 'changed' END"
        ),
        format_decimal(F.abs("effect"), 4),
        format_decimal("expected_mean", 4),
        expr("if(significant, 'significant', 'not significant')"),
    )
    return summary.withColumn("summary", sentence)
