"""DuckDB reference SQL for the ``audience`` queries."""

from tidegauge.plans.common_sql import LOG_CTES, alert_bands_sql, segments_sql

_AUDIENCES = """
count(DISTINCT user_id) FILTER (event_date = '2023-07-21') AS baseline_users,
count(DISTINCT user_id) FILTER (event_date = '2023-07-22') AS day_users,
day_users - baseline_users AS change, change / nullif(baseline_users, 0) AS relative_change"""

_TWO_DAYS = "two_days AS (FROM feed WHERE event_date IN ('2023-07-21', '2023-07-22'))"


def _retention_ctes(period: str, period_days: int, cutoff: str) -> str:
    """Build the retention CTEs, including ``users`` and ``chances``.

    ``chances`` has one row per user and period from their cohort period onward, with ``came`` as the activity flag.
    """
    return f"""{LOG_CTES}, visits AS (
        SELECT *, {period} AS period FROM feed WHERE event_date < '{cutoff}'
    ), users AS (
        SELECT user_id, min(period) AS cohort,
               coalesce(first(source ORDER BY time, source NULLS LAST), 'unknown') AS source
        FROM visits GROUP BY user_id
    ), chances AS (
        SELECT source, cohort, ((period - cohort) // {period_days})::INT AS age, came IS NOT NULL AS came
        FROM (
            SELECT *, unnest(range(cohort, DATE '{cutoff}', INTERVAL {period_days} DAYS))::DATE AS period FROM users
        ) LEFT JOIN (SELECT DISTINCT user_id, period, true AS came FROM visits) USING (user_id, period)
    )"""


_DAILY_CHANCES = _retention_ctes("event_date", 1, "2023-07-30")
_RETENTION = "count(*) AS cohort_size, count(*) FILTER (came) AS active_users, avg(came::INT) AS retention"

RETENTION_BY_SOURCE = f"""
WITH {_DAILY_CHANCES}
SELECT source, cohort AS cohort_date, age AS day_offset, {_RETENTION} FROM chances GROUP BY ALL
"""

RECENT_COHORT_RETENTION = (
    f"FROM ({RETENTION_BY_SOURCE}) WHERE cohort_date >= '2023-06-30'"
)

WEEKLY_COHORT_RETENTION = f"""
WITH {_retention_ctes("date_trunc('week', event_date)::DATE", 7, "2023-07-24")}
SELECT source, cohort AS cohort_week, age AS week_offset, {_RETENTION} FROM chances GROUP BY ALL
"""

RETENTION_GAP = f"""
WITH {_DAILY_CHANCES}
SELECT age AS day_offset,
       count(*) FILTER (source = 'organic') AS organic_users, count(*) FILTER (source = 'ads') AS ads_users,
       avg(came::INT) FILTER (source = 'organic') AS organic_retention,
       avg(came::INT) FILTER (source = 'ads') AS ads_retention,
       organic_retention - ads_retention AS gap
FROM chances WHERE source IN ('organic', 'ads') GROUP BY age
"""

AD_SPIKE_FOLLOWUP = f"""
WITH {_DAILY_CHANCES}
SELECT age AS day_offset,
       count(*) FILTER (cohort = '2023-07-13') AS cohort_size,
       count(*) FILTER (cohort = '2023-07-13' AND came) AS active_users,
       1 - active_users / cohort_size AS churn_share,
       1 - avg(came::INT) FILTER (cohort != '2023-07-13') AS other_churn_share
FROM chances WHERE source = 'ads' GROUP BY age HAVING cohort_size > 0
"""

NEW_USER_SPIKES = f"""
WITH {_DAILY_CHANCES}, series AS (
    SELECT source, cohort AS event_date, count(user_id) AS value
    FROM (
        SELECT source, unnest(generate_series(DATE '2023-06-03', DATE '2023-07-29', INTERVAL 1 DAY))::DATE AS cohort
        FROM (SELECT DISTINCT source FROM users)
    ) LEFT JOIN users USING (source, cohort)
    GROUP BY ALL
)
SELECT source, event_date, value AS new_users, low, up, is_alert FROM ({alert_bands_sql("series", "source", "event_date")})
"""

RETURNING_USERS_DAILY = f"""
WITH {LOG_CTES}, visits AS (SELECT DISTINCT user_id, event_date FROM feed WHERE event_date < '2023-07-30')
SELECT event_date, count(*) AS dau,
       count(*) FILTER (days_away IS NULL) AS new_users,
       count(*) FILTER (days_away = 0) AS continuing_users,
       count(*) FILTER (days_away > 0) AS returning_users,
       avg(days_away) FILTER (days_away > 0) AS mean_days_away
FROM (
    SELECT visits.event_date, visits.event_date - earlier.event_date - 1 AS days_away
    FROM visits ASOF LEFT JOIN visits earlier
      ON visits.user_id = earlier.user_id AND visits.event_date > earlier.event_date
)
GROUP BY event_date
"""

DAU_CHANGE = f"""
WITH {LOG_CTES}, days AS (
    SELECT event_date, count(DISTINCT user_id) AS dau
    FROM (SELECT unnest(generate_series(DATE '2023-06-03', DATE '2023-07-29', INTERVAL 1 DAY))::DATE AS event_date)
    LEFT JOIN feed USING (event_date)
    GROUP BY event_date
)
SELECT *, if(change < 0, row_number() OVER (ORDER BY relative_change NULLS LAST, event_date), NULL)::INT AS drop_rank
FROM (
    SELECT *, lag(dau) OVER (ORDER BY event_date) AS previous_dau, dau - previous_dau AS change,
           change / nullif(previous_dau, 0) AS relative_change
    FROM days
)
"""

AUDIENCE_LOSS_DIAGNOSIS = f"""
WITH {LOG_CTES}, {_TWO_DAYS}, labelled AS (SELECT *, 'all' AS total FROM two_days)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY change, dimension_value))::INT AS loss_rank
FROM (
    SELECT dimension, dimension_value, {_AUDIENCES}
    FROM ({segments_sql("labelled", "os", "country", "city", "total")})
    GROUP BY dimension, dimension_value
)
"""

HOURLY_AUDIENCE_COMPARISON = f"""
WITH {LOG_CTES}, {_TWO_DAYS}
SELECT hour_of_day::INT AS hour_of_day, {_AUDIENCES}
FROM range(24) hours (hour_of_day) LEFT JOIN two_days ON hour(time) = hour_of_day
GROUP BY hour_of_day
"""

LOST_USERS = f"""
WITH {LOG_CTES}
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS baseline_rows, time AS last_time, os, country, city, source,
       (
           SELECT min(later.event_date) FROM feed later
           WHERE later.user_id = feed.user_id AND later.event_date > '2023-07-22'
       ) AS returned_on
FROM feed
WHERE event_date = '2023-07-21' AND user_id NOT IN (SELECT user_id FROM feed WHERE event_date = '2023-07-22')
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY time DESC, os DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, source DESC NULLS LAST
) = 1
"""

LOST_USER_TRAITS = f"""
WITH {LOG_CTES}, visits AS (
    SELECT user_id, coalesce(os, 'unknown') AS os, coalesce(country, 'unknown') AS country,
           coalesce(city, 'unknown') AS city, coalesce(source, 'unknown') AS source,
           user_id NOT IN (SELECT user_id FROM feed WHERE event_date = '2023-07-22') AS lost
    FROM feed WHERE event_date = '2023-07-21'
)
SELECT os, country, city, source,
       count(DISTINCT user_id) AS baseline_users, count(DISTINCT user_id) FILTER (lost) AS lost_users,
       lost_users / baseline_users AS loss_share,
       baseline_users * (
           SELECT count(DISTINCT user_id) FILTER (lost) / count(DISTINCT user_id) FROM visits
       ) AS expected_lost
FROM visits
GROUP BY CUBE (os, country, city, source) HAVING coalesce(os, country, city, source) IS NOT NULL
"""

DAILY_LOSS_SCAN = f"""
WITH {LOG_CTES}, audiences AS (
    SELECT dimension, dimension_value, event_date, count(DISTINCT user_id) AS users
    FROM ({segments_sql("feed", "os", "country", "city")}) GROUP BY ALL
), losses AS (
    SELECT event_date, dimension, dimension_value, baseline_users, coalesce(users, 0) AS day_users,
           baseline_users - day_users AS loss
    FROM (SELECT dimension, dimension_value, event_date + 1 AS event_date, users AS baseline_users FROM audiences)
    LEFT JOIN audiences USING (dimension, dimension_value, event_date)
)
SELECT event_date, dimension,
       (row_number() OVER (PARTITION BY event_date, dimension ORDER BY loss DESC, dimension_value))::INT AS loss_rank,
       dimension_value, baseline_users, day_users, loss
FROM losses WHERE loss > 0 AND event_date BETWEEN '2023-06-04' AND '2023-07-29'
QUALIFY loss_rank <= 5
"""
