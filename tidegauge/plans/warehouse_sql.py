"""DuckDB SQL equivalents of the ``warehouse`` plans."""

from tidegauge.plans.common_sql import LIKES, LOG_CTES, VIEWS, segments_sql

_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

_MESSAGE_ACTIVITY = """
sent AS (
    SELECT event_date, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM messages GROUP BY ALL
), received AS (
    SELECT event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id
), message_activity AS (
    SELECT event_date, user_id,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM sent FULL JOIN received USING (event_date, user_id)
)"""

_ACTIVITY = f"""{_MESSAGE_ACTIVITY}, profiles AS (
    SELECT event_date, user_id, gender, age, os
    FROM (FROM feed UNION ALL BY NAME FROM messages)
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id
        ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST
    ) = 1
), activity AS (
    SELECT event_date, user_id, gender, age, os, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM (SELECT event_date, user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL)
    FULL JOIN message_activity USING (event_date, user_id)
    LEFT JOIN profiles USING (event_date, user_id)
)"""

_SLICES = f"""slices AS (
    SELECT event_date, dimension, dimension_value, {", ".join(f"sum({name})::BIGINT AS {name}" for name in _MEASURES)}
    FROM ({segments_sql("activity", "gender", "os", "age")})
    GROUP BY ALL
)"""

ALL_DAILY_SLICES = f"WITH {LOG_CTES}, {_ACTIVITY}, {_SLICES} SELECT * FROM slices"

DAILY_SLICES_ETL = f"{ALL_DAILY_SLICES} WHERE event_date = '2023-07-29'"

DAILY_SLICES_BACKFILL = f"{ALL_DAILY_SLICES} WHERE event_date < '2023-07-30'"

DAILY_SLICES_MERGE = f"""
{ALL_DAILY_SLICES} WHERE event_date IN ('2023-07-28', '2023-07-29')
UNION ALL BY NAME
SELECT * FROM slice_history
WHERE event_date NOT IN ('2023-07-28', '2023-07-29')
QUALIFY row_number() OVER (
    PARTITION BY event_date, dimension, dimension_value ORDER BY {", ".join(f"{name} DESC" for name in _MEASURES)}
) = 1
"""

_ALL_LEGACY_SLICES = f"""
WITH {LOG_CTES}, feed_groups AS (
    SELECT event_date, user_id, gender, os, age, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL
), sent_groups AS (
    SELECT event_date, user_id, gender, os, age,
           count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM messages GROUP BY ALL
), received_groups AS (
    SELECT event_date AS received_on, receiver_id, count(*) AS received, count(DISTINCT user_id) AS senders
    FROM messages GROUP BY event_date, receiver_id, gender, os, age
), activity AS (
    SELECT *, coalesce(received, 0) AS messages_received, coalesce(senders, 0) AS users_received
    FROM sent_groups
    JOIN feed_groups USING (event_date, user_id, gender, os, age)
    LEFT JOIN received_groups ON user_id = receiver_id AND event_date = received_on
), {_SLICES}
SELECT * FROM slices
"""

DAILY_SLICES_ETL_AS_CODED = f"{_ALL_LEGACY_SLICES} WHERE event_date = '2023-07-29'"

SLICE_RECONCILIATION = f"""
SELECT event_date, dimension, dimension_value, measure, coalesce(new_total, 0) AS current_value,
       coalesce(old_total, 0) AS legacy_value, current_value - legacy_value AS difference
FROM (FROM ({ALL_DAILY_SLICES}) UNPIVOT (new_total FOR measure IN ({", ".join(_MEASURES)})))
FULL JOIN (FROM ({_ALL_LEGACY_SLICES}) UNPIVOT (old_total FOR measure IN ({", ".join(_MEASURES)})))
USING (event_date, dimension, dimension_value, measure)
WHERE event_date < '2023-07-30'
"""

LOG_ARRIVAL_DELAYS = f"""
WITH {LOG_CTES}, arrivals AS (
    SELECT log_name, epoch(loaded_at - time) AS delay, unnest([60, 900, 3600, 39600, 86400, 345600]) AS wait_seconds
    FROM (SELECT 'feed' AS log_name, * FROM feed UNION ALL BY NAME SELECT 'messages' AS log_name, * FROM messages)
)
SELECT log_name, wait_seconds, count(*) FILTER (delay > wait_seconds) AS missed_rows, count(*) AS row_count,
       missed_rows / row_count AS missed_share
FROM arrivals GROUP BY log_name, wait_seconds
"""

EVENT_LOG_LANDING = f"""
WITH {LOG_CTES}
SELECT log_name, event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'feed' AS log_name, * FROM feed UNION ALL BY NAME SELECT 'messages' AS log_name, * FROM messages)
GROUP BY ALL
"""

FEED_EXPORT_INGEST = r"""
WITH split AS (
    SELECT line_id, raw_line, list_transform(string_split(raw_line, chr(9)), lambda field: nullif(field, '\N')) AS f
    FROM feed_export
), judged AS (
    SELECT line_id, f, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'empty'
        WHEN len(f) != 11 THEN 'field_count'
        WHEN f[1] = 'user_id' THEN 'header'
        WHEN f[1] IS NULL OR f[4] IS NULL THEN 'missing_key'
        WHEN len(list_filter([f[1], f[2]], lambda number: number IS NOT NULL
                AND (NOT regexp_full_match(number, '-?[0-9]+') OR try_cast(number AS BIGINT) IS NULL))) > 0
          OR len(list_filter([f[5], f[6], f[8]], lambda number: number IS NOT NULL
                AND (NOT regexp_full_match(number, '-?[0-9]+') OR try_cast(number AS INT) IS NULL))) > 0
            THEN 'bad_number'
        WHEN length(f[4]) != 19 OR f[4] < '1970'
          OR strftime(try_strptime(f[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[4]
            THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, v[1]::BIGINT AS user_id, v[2]::BIGINT AS post_id, v[3] AS action, v[4]::TIMESTAMP AS time,
       v[5]::INT AS gender, v[6]::INT AS age, v[7] AS os, v[8]::INT AS exp_group, v[9] AS source,
       v[10] AS country, v[11] AS city
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM judged)
"""


def _audit_sql(log_name: str, invalid_condition: str) -> str:
    return f"""
    SELECT '{log_name}' AS log_name, event_date, row_count, row_count - distinct_rows AS repeated_rows,
           late_rows, unusable_rows, incomplete_rows, conflicting_users
    FROM (
        SELECT event_date, count(*) AS row_count,
               count(*) FILTER (loaded_at > time + INTERVAL 1 HOUR) AS late_rows,
               count(*) FILTER ({invalid_condition}) AS unusable_rows,
               count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS incomplete_rows
        FROM {log_name} GROUP BY ALL
    ) JOIN (
        SELECT event_date, count(*) AS distinct_rows
        FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {log_name}) GROUP BY ALL
    ) USING (event_date) JOIN (
        SELECT event_date, count(*) FILTER (profiles > 1) AS conflicting_users
        FROM (SELECT event_date, user_id, count(DISTINCT row(gender, age, os)) AS profiles FROM {log_name} GROUP BY ALL)
        GROUP BY ALL
    ) USING (event_date)"""


EVENT_LOG_AUDIT = f"""
WITH {LOG_CTES}
{_audit_sql("feed", "action IS NULL OR action NOT IN ('view', 'like')")}
UNION ALL
{_audit_sql("messages", "receiver_id IS NULL")}
"""

LATE_ROWS_RESTATEMENT = f"""
WITH {LOG_CTES}
SELECT event_date,
       count(*) FILTER (NOT reported) AS late_rows,
       count(DISTINCT user_id) FILTER (reported) AS reported_dau,
       count(*) FILTER (reported AND action = 'like') AS reported_likes,
       count(*) FILTER (reported AND action = 'view') AS reported_views,
       count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
       dau != reported_dau OR likes != reported_likes OR views != reported_views AS restated
FROM (SELECT *, loaded_at < event_date + INTERVAL 35 HOURS AS reported FROM feed)
WHERE event_date < '2023-07-30'
GROUP BY event_date
"""

USER_FEED_ACTIVITY = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, gender, os, age, {LIKES} AS likes, {VIEWS} AS views FROM feed GROUP BY ALL
"""

USER_MESSAGE_ACTIVITY = (
    f"WITH {LOG_CTES}, {_MESSAGE_ACTIVITY} SELECT * FROM message_activity"
)

USER_DAILY_ACTIVITY = f"WITH {LOG_CTES}, {_ACTIVITY} SELECT * FROM activity"

USER_FIRST_SEEN_UPSERT = f"""
WITH {LOG_CTES}
SELECT user_id, min(time) AS first_time, max(time) AS last_time,
       first(source ORDER BY time, source NULLS LAST) AS source, count(*) AS row_count
FROM feed GROUP BY user_id
"""

WAREHOUSE_SQL_EXPORT = f"""
WITH {LOG_CTES}, slices AS (
    FROM slice_history WHERE event_date NOT IN ('2023-07-28', '2023-07-29')
    UNION ALL BY NAME FROM ({DAILY_SLICES_ETL})
), stored AS (
    SELECT event_date, dimension, sum(views)::BIGINT AS stored_views, sum(likes)::BIGINT AS stored_likes,
           sum(messages_sent)::BIGINT AS stored_messages,
           count(DISTINCT dimension_value) FILTER (copies > 1) AS repeats
    FROM (SELECT *, count(*) OVER (PARTITION BY event_date, dimension, dimension_value) AS copies FROM slices)
    GROUP BY ALL
), days AS (
    SELECT event_date FROM feed UNION SELECT event_date FROM messages UNION SELECT event_date FROM slices
)
SELECT event_date, dimension, stored_views, stored_likes, stored_messages, coalesce(repeats, 0) AS repeated_keys,
       coalesce(views, 0) AS log_views, coalesce(likes, 0) AS log_likes, coalesce(sent, 0) AS log_messages,
       coalesce(stored_views = log_views AND stored_likes = log_likes AND stored_messages = log_messages, false)
           AS agrees
FROM (SELECT event_date, unnest(['gender', 'os', 'age']) AS dimension FROM days WHERE event_date < '2023-07-30')
LEFT JOIN stored USING (event_date, dimension)
LEFT JOIN (SELECT event_date, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL) USING (event_date)
LEFT JOIN (SELECT event_date, count(receiver_id) AS sent FROM messages GROUP BY ALL) USING (event_date)
"""
