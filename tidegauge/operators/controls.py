"""Regional campaign impact, estimated with untreated regions as controls.

Growth, weekly seasonality and app-wide events affect all regions. A region's metric is therefore regressed on the same
metric of the untreated regions during the baseline, and the baseline model from ``impact`` is fitted to the residuals.
Inputs are daily KPIs per region, with the period columns added by ``impact``.

Treated regions must be known in advance. Selecting outlier regions and then testing them on the same days
introduces selection bias and produces false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lit,
    lower,
    trim,
    when,
)

from tidegauge.functions.text import UNKNOWN
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.impact import (
    IN_BASELINE,
    IN_CAMPAIGN,
    fit_baselines,
    compute_period_means,
    with_verdict,
)
from tidegauge.operators.kpis import unpivot_kpis
from tidegauge.operators.series import unpivot_metrics
from tidegauge.session import materialize

# Additive measures from which the five daily metrics are derived.
_COUNT_EXPRS = {
    "dau": "dau",
    "likes": "likes",
    "views": "views",
    "actions": "rint(actions_per_user * dau)",
}
# Controls with a statistically significant shift from baseline of more than this fraction were probably treated too.
MAX_CONTROL_SHIFT = 0.5


def _with_control_values(
    kpis: DataFrame, region_column: str, by: Sequence[str]
) -> DataFrame:
    """Unpivot each metric into ``value`` and add ``control``, the same metric over the other untreated regions.

    Subtracting the region's own contribution from the untreated total avoids a self-join across regions.
    """
    day_window = Window.partitionBy(*by, "event_date")
    contributions = {
        name: expr(f"if(treated IS FALSE, {sql}, 0D)")
        for name, sql in _COUNT_EXPRS.items()
    }
    return (
        kpis.withColumns(
            {
                f"control_{name}": F.sum(value).over(day_window) - value
                for name, value in contributions.items()
            }
        )
        .where("control_dau > 0")
        .selectExpr(
            *by,
            region_column,
            "event_date",
            "pre_end",
            "start_date",
            """stack(5,
                'dau', double(dau), control_dau,
                'likes', double(likes), control_likes,
                'views', double(views), control_views,
                'ctr', ctr, try_divide(control_likes, control_views),
                'actions_per_user', actions_per_user, control_actions / control_dau
            ) AS (metric, value, control)""",
        )
        .dropna(subset=["value", "control"])
    )


def _regress_on_controls(
    observations: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Regress ``value`` on ``control`` over the baseline and subtract the explained component from each value.

    ``explained`` is that component's mean during the campaign. ``doubt`` is the variance of this estimate, which grows
    as the control's campaign mean moves away from its baseline mean.
    """
    regression_args = f"if({IN_BASELINE}, value, NULL), control"
    stat_exprs = {
        "control_weight": f"regr_slope({regression_args})",
        "control_r2": f"regr_r2({regression_args})",
        "points": f"regr_count({regression_args})",
        "control_squares": f"regr_sxx({regression_args})",
        "value_squares": f"regr_syy({regression_args})",
        "control_before": f"regr_avgx({regression_args})",
        "control_during": f"avg(if({IN_CAMPAIGN}, control, NULL))",
    }
    slope_variance = "try_divide(value_squares * greatest(1 - control_r2, 0), (points - 2) * control_squares)"
    return (
        observations.withColumns(
            {
                name: expr(sql).over(Window.partitionBy(*series_key))
                for name, sql in stat_exprs.items()
            }
        )
        .fillna(0, ["control_weight", "control_r2"])
        .withColumns(
            {
                "value": expr("value - control_weight * control"),
                "explained": expr("control_weight * control_during"),
                "doubt": expr(
                    f"coalesce({slope_variance}, 0) * pow(control_during - control_before, 2)"
                ),
            }
        )
    )


def with_treatment(
    kpis: DataFrame, treated_regions: DataFrame, region_column: str, by: Sequence[str]
) -> DataFrame:
    """Add a ``treated`` flag by matching each campaign's regions, ignoring case and surrounding spaces.

    The flag is null for the ``unknown`` region and for all regions of a campaign missing from ``treated_regions``.
    """

    def normalize(column: str) -> Column:
        return lower(trim(column))

    region_sets = treated_regions.groupBy(*by).agg(
        collect_set(normalize(region_column)).alias("listed")
    )
    is_treated = when(
        col(region_column) != UNKNOWN,
        array_contains("listed", normalize(region_column)),
    )
    return (
        kpis.join(region_sets, list(by), "left")
        .withColumn("treated", is_treated)
        .drop("listed")
    )


def _classify_designs(kpis: DataFrame, by: Sequence[str]) -> DataFrame:
    """Classify each campaign's ``design`` from its treatment flags and its controls' shift from their own baseline."""
    day_key = [*by, "event_date", "pre_end", "start_date"]
    sum_exprs = (expr(f"sum({sql}) AS {name}") for name, sql in _COUNT_EXPRS.items())
    controls = unpivot_metrics(
        kpis.where("NOT treated").groupBy(*day_key).agg(*sum_exprs),
        day_key,
        list(_COUNT_EXPRS),
    )
    shifts = with_verdict(
        compute_period_means(fit_baselines(controls, [*by, "metric"]), by)
    )
    shift_flags = shifts.selectExpr(
        *by, f"significant AND abs(relative_effect) > {MAX_CONTROL_SHIFT} AS moved"
    )
    design_sql = """CASE
        WHEN bool_or(treated) IS NOT TRUE THEN 'regions_unknown'
        WHEN bool_and(treated) THEN 'app_wide'
        WHEN bool_or(moved) THEN 'no_valid_control'
        ELSE 'regional' END AS design"""
    return (
        kpis.select(*by, "treated")
        .unionByName(shift_flags, allowMissingColumns=True)
        .groupBy(*by)
        .agg(expr(design_sql))
    )


def estimate_regional_impact(
    kpis: DataFrame, region_column: str, by: Sequence[str]
) -> DataFrame:
    """Estimate the impact per campaign, region and metric from KPIs with a ``treated`` flag.

    Effects are estimated only where the campaign's ``design`` is ``regional`` and the baseline is long enough. They
    are null for ``app_wide``, ``regions_unknown`` and ``no_valid_control`` (the untreated regions also shifted).
    Untreated regions are reported too, as a placebo check: they should show no effect. Regions with a null flag
    are excluded from the controls. ``control_r2`` measures how well the controls explain the baseline.
    """
    kpis = materialize(kpis)
    series_key = [*by, region_column, "metric"]
    regression_columns = ["control_weight", "control_r2", "explained", "doubt"]
    residuals = _regress_on_controls(
        repartition_across_cores(
            _with_control_values(kpis, region_column, by), series_key
        ),
        series_key,
    )
    means = compute_period_means(
        fit_baselines(residuals, series_key, regression_columns),
        [*series_key, *regression_columns],
    ).withColumns(
        {
            "actual_mean": expr("actual_mean + explained"),
            "expected_mean": expr("expected_mean + explained"),
            "variance": expr("variance + doubt"),
        }
    )
    effects = with_verdict(means.drop("explained", "doubt")).withColumn(
        "design", lit("regional")
    )
    campaign_series = (
        unpivot_kpis(kpis.where(IN_CAMPAIGN), [*by, region_column, "treated"])
        .select(*series_key, "treated")
        .distinct()
    )
    return campaign_series.join(_classify_designs(kpis, by), list(by)).join(
        effects, [*series_key, "design"], "left"
    )
