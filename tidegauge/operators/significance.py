"""Two-sample significance tests that evaluate any number of comparisons at once.

Input rows need ``exp_group`` and the ``control_group`` and ``treatment_group`` of their comparison. Null values
are ignored. Effects are treatment minus control; test statistics put control first, so a lift has a negative t.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tidegauge.functions.distributions import normal_tail, student_t_two_sided_p_value

ARMS = ("control", "treatment")


def arm_value_sql(arm: str, value: str) -> str:
    """Return SQL that evaluates to ``value`` for rows in ``arm`` (``control`` or ``treatment``) and null otherwise."""
    return f"if(exp_group = {arm}_group, {value}, NULL)"


def moment_aggs(value: str, suffix: str = "") -> list[Column]:
    """Return aggregates for ``n``, ``mean`` and sample ``var``. Constant values give a variance of exactly 0."""
    return [
        expr(f"count({value}) AS n{suffix}"),
        expr(f"avg({value}) AS mean{suffix}"),
        expr(f"var_samp({value}) * int(min({value}) < max({value})) AS var{suffix}"),
    ]


def welch_from_moments(arm_moments: DataFrame) -> DataFrame:
    """Add ``effect``, ``t``, ``df`` and two-sided ``p_value`` to rows that contain both arms' moments.

    The test results are null if either arm has fewer than two values or both arms have zero variance.
    """
    control_se_sq, treatment_se_sq = (f"(var_{arm} / n_{arm})" for arm in ARMS)
    testable_sql = (
        "n_control > 1 AND n_treatment > 1 AND var_control + var_treatment > 0"
    )
    t_statistic = (
        f"(mean_control - mean_treatment) / sqrt({control_se_sq} + {treatment_se_sq})"
    )
    degrees_of_freedom = f"""pow({control_se_sq} + {treatment_se_sq}, 2)
        / (pow({control_se_sq}, 2) / (n_control - 1) + pow({treatment_se_sq}, 2) / (n_treatment - 1))"""
    return arm_moments.selectExpr(
        "*",
        "mean_treatment - mean_control AS effect",
        f"if({testable_sql}, {t_statistic}, NULL) AS t",
        f"if({testable_sql}, {degrees_of_freedom}, NULL) AS df",
    ).withColumn("p_value", student_t_two_sided_p_value(col("t"), col("df")))


def welch_ttest(units: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Run Welch's unequal-variance t-test on ``value`` in a single aggregation."""
    arm_aggs = (
        moment
        for arm in ARMS
        for moment in moment_aggs(arm_value_sql(arm, value), f"_{arm}")
    )
    return welch_from_moments(units.groupBy(*by).agg(*arm_aggs))


def weighted_welch_ttest(
    frequencies: DataFrame, value: str, weight: str, by: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on a frequency table, where each row represents ``weight`` units with the same value."""
    weighted_means, arm_aggs = {}, []
    for arm in ARMS:
        arm_value = arm_value_sql(arm, value)
        count_sql = f"sum(if({arm_value} IS NULL, 0, {weight}))"
        weighted_sum, total_weight = (
            expr(sql).over(Window.partitionBy(*by))
            for sql in (f"sum({weight} * {arm_value})", count_sql)
        )
        weighted_means[f"centre_{arm}"] = try_divide(weighted_sum, total_weight)
        sum_squares_sql = f"sum({weight} * pow({arm_value} - centre_{arm}, 2)) * int(min({arm_value}) < max({arm_value}))"
        arm_aggs += [f"{count_sql} AS n_{arm}", f"max(centre_{arm}) AS mean_{arm}"]
        arm_aggs += [f"try_divide({sum_squares_sql}, {count_sql} - 1) AS var_{arm}"]
    return welch_from_moments(
        frequencies.withColumns(weighted_means).groupBy(*by).agg(*map(expr, arm_aggs))
    )


def _merge_ranges(ranges: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Merge partial U statistics of disjoint value ranges. Control values outrank treatment values in lower ranges."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("beaten", F.sum("n_treatment").over(preceding_window))
        .groupBy(*by)
        .agg(
            expr("sum(n_control) AS n_control"),
            expr("sum(n_treatment) AS n_treatment"),
            expr("sum(wins + double(n_control) * coalesce(beaten, 0)) AS wins"),
            expr("sum(tie_term) AS tie_term"),
            expr("sum(distinct_values) AS distinct_values"),
        )
    )


def mann_whitney(units: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the Mann-Whitney ``u``, ``z`` and two-sided ``p_value``, with tie and continuity corrections.

    ``u`` counts the pairs in which control is greater, with ties counting as half. To avoid ranking a whole comparison
    in one task, units are aggregated by distinct value, then within log-scale bins about 0.4% wide, then across bins.
    """
    value_bin = "int(signum(value) * floor(256 * (log2(least(greatest(abs(value), 1e-300), 1e300)) + 1000)))"
    value_counts = (
        units.groupBy(*by, col(value).alias("value"))
        .agg(*(expr(f"count({arm_value_sql(arm, value)}) AS n_{arm}") for arm in ARMS))
        .selectExpr(
            "*",
            f"{value_bin} AS bin",
            "n_control / 2 * n_treatment AS wins",
            "pow(n_control + n_treatment, 3) - (n_control + n_treatment) AS tie_term",
            "int(n_control + n_treatment > 0) AS distinct_values",
        )
    )
    n_pairs = "(double(n_control) * n_treatment)"
    n_total = "double(n_control + n_treatment)"
    variance = (
        f"{n_pairs} / 12 * ({n_total} + 1 - tie_term / ({n_total} * ({n_total} - 1)))"
    )
    return (
        _merge_ranges(_merge_ranges(value_counts, [*by, "bin"], "value"), by, "bin")
        .selectExpr(
            *by,
            "n_control",
            "n_treatment",
            f"if({n_pairs} > 0, wins, NULL) AS u",
            f"if({n_pairs} > 0 AND distinct_values > 1, (abs(wins - {n_pairs} / 2) - 0.5) / sqrt({variance}), NULL) AS z",
        )
        .withColumn("p_value", 2 * normal_tail(expr("if(z < 0, 0, z)")))
    )


def run_welch_and_mann_whitney(
    units: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test and join the Mann-Whitney results as ``u`` and ``u_p_value``. Reads ``units`` twice."""
    u_tests = mann_whitney(units, value, by).selectExpr(
        *by, "u", "p_value AS u_p_value"
    )
    return welch_ttest(units, value, by).join(u_tests, list(by), "left")
