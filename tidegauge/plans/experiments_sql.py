"""DuckDB SQL equivalents of the queries in ``experiments``."""

from tidegauge.plans.common_sql import (
    CTR,
    LIKES_VIEWS_CTR,
    LOG_CTES,
    normal_pvalue_sql,
    segments_sql,
    student_pvalue_sql,
)

_TEST = "n_control, n_treatment, effect, t, df, p_value"
_IS_CONTROL = "FILTER (exp_group = control_group)"
_IS_TREATMENT = "FILTER (exp_group = treatment_group)"

# The five primes of the XXH64 hash.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_P1, _P2, _P3, _P4, _P5, _WORD = (f"{number}::UHUGEINT" for number in (*_PRIMES, 2**64))


def _recommender_registry_sql(*pairs: tuple[int, int]) -> str:
    rows = ", ".join(
        f"({control}, {control}, {treatment})" for control, treatment in pairs
    )
    return f"""(
        SELECT *, DATE '2023-06-30' AS start_date, DATE '2023-07-06' AS end_date
        FROM (VALUES {rows}) pairs (experiment_id, control_group, treatment_group)
    )"""


def _unit_ctes(registry: str = "experiments") -> str:
    """Build the CTEs ``units`` (per-user metrics) and ``padded``, which adds a row for each experiment with no units."""
    return f"""{LOG_CTES}, registry AS (FROM {registry}), units AS (
        SELECT *,
               sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS global_ctr,
               sum(likes) {_IS_CONTROL} OVER experiment
                   / nullif(sum(views) {_IS_CONTROL} OVER experiment, 0) AS control_ctr,
               (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr,
               likes - control_ctr * views AS linearized_likes
        FROM (
            SELECT experiment_id, control_group, treatment_group, exp_group, user_id, {LIKES_VIEWS_CTR},
                   count(DISTINCT event_date) AS active_days
            FROM registry JOIN feed
              ON exp_group IN (control_group, treatment_group) AND event_date BETWEEN start_date AND end_date
            GROUP BY ALL
        )
        WINDOW arm AS (PARTITION BY experiment_id, exp_group), experiment AS (PARTITION BY experiment_id)
    ), padded AS (FROM registry LEFT JOIN units USING (experiment_id, control_group, treatment_group))"""


_BUCKETS = f"""hashed AS (
    SELECT *,
           ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT * {_P2} % {_WORD} AS lane,
           xor({_P5} + 8::UHUGEINT, (((lane << 31) % {_WORD}) | (lane >> 33)) * {_P1} % {_WORD}) AS merged,
           ((((merged << 27) % {_WORD}) | (merged >> 37)) * {_P1} + {_P4}) % {_WORD} AS mix1,
           xor(mix1, mix1 >> 33) * {_P2} % {_WORD} AS mix2,
           xor(mix2, mix2 >> 29) * {_P3} % {_WORD} AS mix3,
           (xor(mix3, mix3 >> 32) % 50::UHUGEINT)::INT AS bucket
    FROM units
), buckets AS (
    SELECT experiment_id, exp_group, bucket, count(*) AS users, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
           list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr9
    FROM hashed GROUP BY ALL
), padded_buckets AS (FROM registry LEFT JOIN buckets USING (experiment_id))"""


def _welch_sql(relation: str, value: str, by: str = "experiment_id") -> str:
    return f"""(
    SELECT *, {student_pvalue_sql("t", "df")} AS p_value
    FROM (
        SELECT *, mean_treatment - mean_control AS effect,
               if(testable, -effect / sqrt(error_control + error_treatment), NULL) AS t,
               pow(error_control, 2) / (n_control - 1) + pow(error_treatment, 2) / (n_treatment - 1) AS unsteadiness,
               if(testable, pow(error_control + error_treatment, 2) / unsteadiness, NULL) AS df
        FROM (
            SELECT {by},
                   count({value}) {_IS_CONTROL} AS n_control, count({value}) {_IS_TREATMENT} AS n_treatment,
                   avg({value}) {_IS_CONTROL} AS mean_control, avg({value}) {_IS_TREATMENT} AS mean_treatment,
                   var_samp({value}) {_IS_CONTROL} / n_control AS error_control,
                   var_samp({value}) {_IS_TREATMENT} / n_treatment AS error_treatment,
                   count(DISTINCT {value}) {_IS_CONTROL} > 1 OR count(DISTINCT {value}) {_IS_TREATMENT} > 1 AS varies,
                   n_control > 1 AND n_treatment > 1 AND varies AS testable
            FROM {relation} GROUP BY {by}
        )
    ))"""


def _mann_whitney_sql(relation: str, value: str) -> str:
    return f"""(
    SELECT experiment_id, a AS n_control, b AS n_treatment, u, z, {normal_pvalue_sql("z")} AS p_value
    FROM (
        SELECT experiment_id, count(value) FILTER (is_control) AS a, count(value) FILTER (NOT is_control) AS b,
               if(a * b > 0, sum(mid_rank) FILTER (is_control AND value IS NOT NULL) - a * (a + 1) / 2, NULL) AS u,
               sum(tied * tied - 1) FILTER (value IS NOT NULL) / ((a + b) * (a + b - 1)) AS correction,
               CASE WHEN count(DISTINCT value) > 1
                    THEN (abs(u - a * b / 2) - 0.5) / sqrt(a * b / 12 * (a + b + 1 - correction)) END AS z
        FROM (
            SELECT *, count(*) OVER (PARTITION BY experiment_id, value) AS tied,
                   rank() OVER (PARTITION BY experiment_id ORDER BY value NULLS LAST) + (tied - 1) / 2 AS mid_rank
            FROM (
                SELECT experiment_id, true AS is_control, if(exp_group = control_group, {value}, NULL) AS value
                FROM {relation}
                UNION ALL
                SELECT experiment_id, false, if(exp_group = treatment_group, {value}, NULL) FROM {relation}
            )
        )
        GROUP BY experiment_id
    ))"""


EXPERIMENT_USER_CTR = f"WITH {_unit_ctes()} SELECT experiment_id, exp_group, user_id, likes, views, ctr FROM units"

SMOOTHED_USER_CTR = f"""
WITH {_unit_ctes()} SELECT experiment_id, exp_group, user_id, likes, views, global_ctr, smoothed_ctr FROM units
"""

LINEARIZED_USER_LIKES = f"""
WITH {_unit_ctes()} SELECT experiment_id, exp_group, user_id, likes, views, control_ctr, linearized_likes FROM units
"""

EXPERIMENT_ARM_SUMMARY = f"""
WITH {_unit_ctes()}
SELECT experiment_id, arm, exp_group, count(user_id) AS users, count(ctr) AS users_with_ctr,
       coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
       any_value(global_ctr) AS global_ctr, avg(ctr) AS mean_ctr
FROM (
    SELECT experiment_id, 'control' AS arm, control_group AS exp_group FROM registry
    UNION ALL
    SELECT experiment_id, 'treatment', treatment_group FROM registry
) LEFT JOIN units USING (experiment_id, exp_group)
GROUP BY experiment_id, arm, exp_group
"""

EXPERIMENT_HISTOGRAMS = f"""
WITH {_unit_ctes()}, binned AS (
    SELECT *, min(value) OVER both_arms AS lo, max(value) OVER both_arms AS hi,
           if(hi = lo, 0, least(floor(50 * (value - lo) / (hi - lo) + 1e-9), 49))::INT AS bin
    FROM units UNPIVOT (value FOR metric IN (ctr, smoothed_ctr, linearized_likes))
    WINDOW both_arms AS (PARTITION BY experiment_id, metric)
)
SELECT experiment_id, metric, exp_group, bin,
       lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high, count(*) AS users
FROM binned GROUP BY ALL
"""

CTR_WELCH_TESTS = f"""
WITH {_unit_ctes()}
SELECT experiment_id, n_control, n_treatment, mean_control, mean_treatment, effect, t, df, p_value
FROM {_welch_sql("padded", "ctr")}
"""

CTR_TESTS_OF_STARTED_EXPERIMENTS = f"WITH {_unit_ctes()} SELECT experiment_id, {_TEST} FROM {_welch_sql('units', 'ctr')}"

CTR_MANN_WHITNEY_TESTS = (
    f"WITH {_unit_ctes()} SELECT * FROM {_mann_whitney_sql('padded', 'ctr')}"
)

SMOOTHED_CTR_TESTS = f"WITH {_unit_ctes()} SELECT experiment_id, {_TEST} FROM {_welch_sql('padded', 'smoothed_ctr')}"

# An effect of 2.8016 standard errors gives 80% power in a two-sided test at the 5% significance level.
EXPERIMENT_SENSITIVITY = f"""
WITH {_unit_ctes()}
SELECT experiment_id, metric, count(value) {_IS_CONTROL} AS n_control, count(value) {_IS_TREATMENT} AS n_treatment,
       2.801585218113 * sqrt(
           var_samp(value) {_IS_CONTROL} / n_control + var_samp(value) {_IS_TREATMENT} / n_treatment
       ) AS detectable_effect,
       detectable_effect
           / nullif(avg(if(metric = 'linearized_likes', likes, value)) {_IS_CONTROL}, 0) AS detectable_lift
FROM padded UNPIVOT INCLUDE NULLS (value FOR metric IN (ctr, smoothed_ctr, linearized_likes))
GROUP BY experiment_id, metric
"""

BUCKET_CTR_TABLE = f"WITH {_unit_ctes()}, {_BUCKETS} SELECT * FROM buckets"

BUCKET_CTR_TESTS = f"""
WITH {_unit_ctes()}, {_BUCKETS}
SELECT experiment_id, {_TEST}, u, u_p_value
FROM {_welch_sql("padded_buckets", "bucket_ctr")}
JOIN (
    SELECT experiment_id, u, p_value AS u_p_value FROM {_mann_whitney_sql("padded_buckets", "bucket_ctr")}
) USING (experiment_id)
"""


def _method_comparison_sql(registry: str) -> str:
    return f"""
    WITH {_unit_ctes(registry)}, {_BUCKETS},
    user_test AS {_welch_sql("padded", "ctr")}, bucket_test AS {_welch_sql("padded_buckets", "bucket_ctr")}
    SELECT experiment_id, 'welch' AS method, effect, t AS statistic, p_value FROM user_test
    UNION ALL
    SELECT experiment_id, 'mann_whitney', effect, u, ranks.p_value
    FROM {_mann_whitney_sql("padded", "ctr")} ranks JOIN user_test USING (experiment_id)
    UNION ALL
    SELECT experiment_id, 'smoothed_welch', effect, t, p_value FROM {_welch_sql("padded", "smoothed_ctr")}
    UNION ALL
    SELECT experiment_id, 'bucket_welch', effect, t, p_value FROM bucket_test
    UNION ALL
    SELECT experiment_id, 'bucket_mann_whitney', effect, u, ranks.p_value
    FROM {_mann_whitney_sql("padded_buckets", "bucket_ctr")} ranks JOIN bucket_test USING (experiment_id)
    UNION ALL
    SELECT experiment_id, 'bootstrap', max(global_ctr) {_IS_TREATMENT} - max(global_ctr) {_IS_CONTROL}, NULL, NULL
    FROM padded GROUP BY experiment_id"""


# The parts of ``experiment_report`` and ``ab_test_report`` that do not depend on random sampling.
EXPERIMENT_STATISTICS = _method_comparison_sql("experiments")
AB_TEST_STATISTICS = f"SELECT * EXCLUDE (experiment_id) FROM ({_method_comparison_sql(_recommender_registry_sql((1, 2)))})"

LINEARIZED_AB_TEST = f"""
WITH {_unit_ctes(_recommender_registry_sql((1, 2), (0, 3)))}, metrics AS (
    FROM padded UNPIVOT INCLUDE NULLS (value FOR metric IN (ctr, linearized_likes))
)
SELECT control_group, treatment_group, metric, {_TEST}
FROM {_welch_sql("metrics", "value", "control_group, treatment_group, metric")}
"""

EXPERIMENT_SPLIT_BALANCE = f"""
WITH {LOG_CTES}
SELECT *, {normal_pvalue_sql("sqrt(chi_square)")} AS p_value
FROM (
    SELECT experiment_id,
           count(DISTINCT user_id) {_IS_CONTROL} AS n_control,
           count(DISTINCT user_id) {_IS_TREATMENT} AS n_treatment,
           n_control + n_treatment
               - count(DISTINCT user_id) FILTER (exp_group IN (control_group, treatment_group)) AS n_both,
           count(DISTINCT user_id) FILTER (exp_group IS NULL) AS n_unassigned,
           pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi_square
    FROM experiments LEFT JOIN feed ON event_date BETWEEN start_date AND end_date
    GROUP BY experiment_id
)
"""

EXPERIMENT_SEGMENT_EFFECTS = f"""
WITH {LOG_CTES}, units AS (
    SELECT dimension, dimension_value, 1 AS control_group, 2 AS treatment_group, exp_group, user_id, {CTR} AS ctr
    FROM ({segments_sql("feed", "gender", "age", "os", "source", "country")})
    WHERE exp_group IN (1, 2) AND event_date BETWEEN '2023-06-30' AND '2023-07-06'
    GROUP BY ALL
)
SELECT dimension, dimension_value, {_TEST} FROM {_welch_sql("units", "ctr", "dimension, dimension_value")}
"""

EXPERIMENT_DAILY_PROGRESS = f"""
WITH {LOG_CTES}, days AS (
    SELECT *, unnest(generate_series(start_date, least(end_date, '2023-07-29'), INTERVAL 1 DAY))::DATE AS through_date
    FROM experiments
), units AS (
    SELECT experiment_id, through_date, control_group, treatment_group, exp_group, user_id, {CTR} AS ctr
    FROM days LEFT JOIN feed ON event_date BETWEEN start_date AND through_date
    GROUP BY ALL
)
SELECT experiment_id, through_date, {_TEST} FROM {_welch_sql("units", "ctr", "experiment_id, through_date")}
"""

EXPERIMENT_METRIC_SCORECARD = f"""
WITH {_unit_ctes()}, scored AS (
    SELECT *, CASE WHEN user_id IS NOT NULL THEN (
        SELECT count(receiver_id) FROM messages
        WHERE messages.user_id = padded.user_id AND event_date BETWEEN start_date AND end_date
    ) END AS messages_sent
    FROM padded
), metrics AS (
    FROM scored UNPIVOT INCLUDE NULLS (value FOR metric IN (likes, views, linearized_likes, active_days, messages_sent))
)
SELECT experiment_id, metric, {_TEST} FROM {_welch_sql("metrics", "value", "experiment_id, metric")}
"""

PRE_PERIOD_ADJUSTED_TESTS = f"""
WITH {_unit_ctes()}, history AS (
    SELECT experiment_id, user_id, {CTR} AS x
    FROM registry JOIN feed ON event_date BETWEEN start_date - 7 AND start_date - 1 GROUP BY ALL
), adjusted AS (
    SELECT *, if(min(x) OVER own < max(x) OVER own, regr_slope(ctr, x) OVER own, 0) AS theta,
           ctr - coalesce(theta * (x - avg(x) OVER own), 0) AS value
    FROM units LEFT JOIN history USING (experiment_id, user_id) WHERE views > 0
    WINDOW own AS (PARTITION BY experiment_id)
), sizes AS (
    SELECT experiment_id, count(*) AS units, count(x) AS units_with_history, max(theta) AS theta,
           avg(ctr) {_IS_TREATMENT} - avg(ctr) {_IS_CONTROL} AS raw_effect,
           sqrt(var_samp(value) {_IS_CONTROL} / count(*) {_IS_CONTROL}
                + var_samp(value) {_IS_TREATMENT} / count(*) {_IS_TREATMENT}) AS error
    FROM adjusted GROUP BY ALL
)
SELECT experiment_id, units, units_with_history, theta, raw_effect, effect,
       if(error >= 1e-9, error, NULL) AS std_error, if(error >= 1e-9, p_value, NULL) AS p_value
FROM sizes JOIN {_welch_sql("adjusted", "value")} USING (experiment_id) WHERE n_control > 1 AND n_treatment > 1
"""
