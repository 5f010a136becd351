"""DuckDB SQL equivalents of the queries in ``reporting``."""

from tidegauge.plans.common_sql import (
    CTR,
    LIKES,
    LIKES_VIEWS_CTR,
    LOG_CTES,
    VIEWS,
    segments_sql,
)

_FIVE_METRICS = f"count(DISTINCT user_id) AS dau, {LIKES_VIEWS_CTR}, count(action) / dau AS actions_per_user"

DAILY_KPIS = (
    f"WITH {LOG_CTES} SELECT event_date, {_FIVE_METRICS} FROM feed GROUP BY event_date"
)

WEEKLY_KPI_REPORT = f"""
SELECT * EXCLUDE (actions_per_user) FROM ({DAILY_KPIS}) WHERE event_date BETWEEN '2023-07-23' AND '2023-07-29'
"""

DAILY_DIGEST = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
       round_even({CTR} * 1000, 0) / 1000 AS ctr,
       concat_ws(chr(10), 'Feed yesterday', 'DAU: ' || dau, 'Likes: ' || likes, 'Views: ' || views,
                 'CTR: ' || coalesce(printf('%.3f', ctr), 'n/a')) AS message
FROM feed WHERE event_date = '2023-07-29' GROUP BY event_date
"""

SQL_TEMPLATE_REPORT = f"""
WITH {LOG_CTES}
SELECT exp_group, is_writer, count(DISTINCT user_id) AS users, {LIKES_VIEWS_CTR}
FROM (
    SELECT *, user_id IN (
        SELECT user_id FROM messages WHERE event_date BETWEEN '2023-06-30' AND '2023-07-06'
    ) AS is_writer
    FROM feed
)
WHERE event_date BETWEEN '2023-06-30' AND '2023-07-06' AND exp_group IS NOT NULL
GROUP BY exp_group, is_writer
"""

SEGMENT_METRIC_SERIES = f"""
WITH {LOG_CTES}, days AS (
    SELECT dimension, dimension_value, event_date, {_FIVE_METRICS}
    FROM ({segments_sql("feed", "os", "source", "country", "city")})
    GROUP BY dimension, dimension_value, event_date
)
SELECT dimension, dimension_value, metric, event_date, value
FROM days UNPIVOT (value FOR metric IN (dau, likes, views, ctr, actions_per_user))
"""

SERIES_HEAD_AND_LATEST = f"""
WITH {LOG_CTES}, points AS (
    SELECT coalesce(country, 'unknown') AS country, coalesce(city, 'unknown') AS city, event_date,
           count(DISTINCT user_id) AS dau
    FROM feed WHERE event_date < '2023-07-30' GROUP BY 1, 2, 3
)
SELECT country, city, event_date,
       (row_number() OVER (PARTITION BY country, city ORDER BY event_date))::INT AS point_number,
       dau, event_date = max(event_date) OVER (PARTITION BY country, city) AS is_latest
FROM points QUALIFY point_number <= 5 OR is_latest
"""

COMBINED_DAU = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (in_feed) AS feed_dau,
       count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger_dau
FROM (SELECT true AS in_feed, * FROM feed UNION ALL BY NAME SELECT false AS in_feed, * FROM messages)
WHERE event_date < '2023-07-30' GROUP BY event_date
"""

FEED_OVERVIEW = f"""
WITH {LOG_CTES}
SELECT 'all_time' AS scope, count(DISTINCT user_id) AS users, {LIKES_VIEWS_CTR}
FROM feed WHERE time < '2023-07-30 18:07:00'
UNION ALL
SELECT 'last_day', count(DISTINCT user_id), {LIKES_VIEWS_CTR}
FROM feed WHERE time >= '2023-07-30' AND time < '2023-07-30 18:07:00'
"""

AUDIENCE_OVERLAP = f"""
WITH {LOG_CTES}
SELECT event_date,
       count(*) FILTER (writes IS NULL) AS feed_only, count(*) FILTER (reads IS NULL) AS messenger_only,
       count(*) FILTER (reads AND writes) AS both_products, count(*) AS total_users
FROM (SELECT DISTINCT event_date, user_id, true AS reads FROM feed)
FULL JOIN (SELECT DISTINCT event_date, user_id, true AS writes FROM messages) USING (event_date, user_id)
GROUP BY event_date
"""

# Exact reference values for the two approximate queries.
EXACT_ACTIVE_USERS = f"""
WITH {LOG_CTES}, visits AS (SELECT DISTINCT coalesce(country, 'unknown') AS country, event_date AS day, user_id FROM feed)
SELECT country, event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT country, day AS event_date FROM visits) JOIN visits USING (country)
WHERE day BETWEEN event_date - 29 AND event_date
GROUP BY ALL
"""

DAILY_USER_CTRS = f"""
WITH {LOG_CTES}
SELECT event_date, exp_group, list(ctr ORDER BY ctr) AS ctrs
FROM (SELECT event_date, exp_group, user_id, {CTR} AS ctr FROM feed GROUP BY ALL)
WHERE exp_group IS NOT NULL AND ctr IS NOT NULL
GROUP BY ALL
"""
