"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from tidegauge.plans.common_sql import (
    CTR,
    LIKES,
    LOG_CTES,
    VIEWS,
    alert_bands_sql,
    segments_sql,
)

QUARTER = "time_bucket(INTERVAL 15 MINUTES, time)"


def quarter_hour_spine_sql(first: str, last: str) -> str:
    """Build a time spine subquery with one ``ts`` every 15 minutes from ``first`` to ``last``, inclusive."""
    return (
        f"(SELECT unnest(generate_series({first}, {last}, INTERVAL 15 MINUTES)) AS ts)"
    )


def quarter_hour_metric_ctes(
    spine: str, feed: str = "feed", messages: str = "messages"
) -> str:
    """Build the CTEs ``metrics`` (wide) and ``series`` (long) with the six monitored metrics per ``spine`` bucket."""
    return f"""metrics AS (
        SELECT ts, coalesce(feed_users, 0) AS feed_users, coalesce(messenger_users, 0) AS messenger_users,
               coalesce(likes, 0) AS likes, coalesce(views, 0) AS views, coalesce(sent, 0) AS messages, ctr
        FROM {spine}
        LEFT JOIN (
            SELECT {QUARTER} AS ts, count(DISTINCT user_id) AS feed_users, {LIKES} AS likes, {VIEWS} AS views,
                   round_even({CTR} * 1000, 0) / 1000 AS ctr
            FROM {feed} GROUP BY ts
        ) USING (ts)
        LEFT JOIN (
            SELECT {QUARTER} AS ts, count(DISTINCT user_id) AS messenger_users, count(*) AS sent
            FROM {messages} GROUP BY ts
        ) USING (ts)
    ), series AS (
        FROM metrics
        UNPIVOT INCLUDE NULLS (value FOR metric IN (feed_users, messenger_users, likes, views, messages, ctr))
    )"""


_LAST_CLOSED = "TIMESTAMP '2023-07-30 17:45:00'"
_ALL_QUARTERS = quarter_hour_spine_sql("TIMESTAMP '2023-06-03'", _LAST_CLOSED)
_RECENT_QUARTERS = quarter_hour_spine_sql("TIMESTAMP '2023-07-29'", _LAST_CLOSED)
_SHARED_QUARTERS = f"""(
    FROM {_RECENT_QUARTERS} INTERSECT SELECT {QUARTER} FROM feed INTERSECT SELECT {QUARTER} FROM messages
)"""
_VERDICTS = f"SELECT metric, ts, value, low, up, is_alert, change FROM ({alert_bands_sql('series', 'metric', 'ts')})"

INTRADAY_ALERT_RUN = f"""
WITH {LOG_CTES}, {quarter_hour_metric_ctes(_RECENT_QUARTERS)}
SELECT *, CASE WHEN is_alert = 1 THEN
    'Alert: ' || metric || ' is at ' || if(value = floor(value), printf('%.0f', value), printf('%.3f', value))
    || ', a relative change of ' || coalesce(printf('%.2f', change), 'n/a') || ' from the previous value'
END AS message
FROM ({_VERDICTS}) WHERE ts = {_LAST_CLOSED}
"""

INTRADAY_ALERT_RUN_AS_CODED = f"""
WITH {LOG_CTES}, {quarter_hour_metric_ctes(_SHARED_QUARTERS)}
{_VERDICTS} WHERE ts = (SELECT max(ts) FROM metrics)
"""

INTRADAY_METRICS = f"""
WITH {LOG_CTES}, {quarter_hour_metric_ctes(_ALL_QUARTERS)}
SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, * EXCLUDE (ts) FROM metrics
"""

INTRADAY_BANDS = f"""
WITH {LOG_CTES}, {quarter_hour_metric_ctes(_RECENT_QUARTERS)}
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr, low, up FROM ({alert_bands_sql("series", "metric", "ts", look_ahead=2)})
"""

ANOMALY_HISTORY = (
    f"WITH {LOG_CTES}, {quarter_hour_metric_ctes(_ALL_QUARTERS)} {_VERDICTS}"
)

ALERT_INCIDENTS = f"""
SELECT metric, direction, min(ts) AS first_alert, max(ts) AS last_alert, count(*) AS alerts,
       if(direction = 'drop', min(value), max(value)) AS extreme_value
FROM (
    SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY metric, direction ORDER BY ts) AS run
    FROM (SELECT *, if(value < low, 'drop', 'spike') AS direction FROM ({ANOMALY_HISTORY}) WHERE is_alert = 1)
)
GROUP BY metric, direction, run
"""

SEGMENT_ANOMALIES = f"""
WITH {LOG_CTES}, observed AS (
    SELECT dimension, dimension_value, {QUARTER} AS ts,
           count(DISTINCT user_id) AS feed_users, {LIKES} AS likes, {VIEWS} AS views
    FROM ({segments_sql("feed", "os", "country", "city")}) GROUP BY ALL
), metrics AS (
    SELECT dimension, dimension_value, ts,
           coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2023-06-03', {_LAST_CLOSED}, INTERVAL 15 MINUTES)) AS ts
        FROM (SELECT DISTINCT dimension, dimension_value FROM observed)
    ) LEFT JOIN observed USING (dimension, dimension_value, ts)
), series AS (FROM metrics UNPIVOT (value FOR metric IN (feed_users, likes, views)))
SELECT dimension, dimension_value, metric, ts, value, low, up, if(value < low, 'drop', 'spike') AS direction
FROM ({alert_bands_sql("series", "dimension, dimension_value, metric", "ts")}) WHERE is_alert = 1
"""


def _threshold_sweep_sql(history: int) -> str:
    return f"""
    SELECT metric, width, {history} AS history, value,
           avg(q25 - width * (q75 - q25)) OVER recent AS low, avg(q75 + width * (q75 - q25)) OVER recent AS up
    FROM (
        SELECT *, unnest([2, 3, 4, 5]) AS width
        FROM (
            SELECT *,
                   if(count(value) OVER earlier = {history}, quantile_cont(value, 0.25) OVER earlier, NULL) AS q25,
                   quantile_cont(value, 0.75) OVER earlier AS q75
            FROM series
            WINDOW earlier AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN {history} PRECEDING AND 1 PRECEDING)
        )
    )
    WINDOW recent AS (PARTITION BY metric, width ORDER BY ts ROWS {history // 2} PRECEDING)"""


ALERT_THRESHOLD_SWEEP = f"""
WITH {LOG_CTES}, {quarter_hour_metric_ctes(_ALL_QUARTERS)}
SELECT metric, width, history, count(value + low) AS judged,
       count(*) FILTER (value < low - 1e-9) AS drops, count(*) FILTER (value > up + 1e-9) AS spikes
FROM ({" UNION ALL ".join(f"({_threshold_sweep_sql(history)})" for history in (4, 5, 8, 12))})
GROUP BY ALL
"""
