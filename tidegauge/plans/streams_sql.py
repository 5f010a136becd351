"""DuckDB SQL equivalents of the final output tables of ``streams``."""

from tidegauge.plans.common_sql import LOG_CTES, alert_bands_sql
from tidegauge.plans.experiments_sql import CTR_TESTS_OF_STARTED_EXPERIMENTS
from tidegauge.plans.monitoring_sql import (
    QUARTER,
    quarter_hour_metric_ctes,
    quarter_hour_spine_sql,
)
from tidegauge.plans.reporting_sql import DAILY_KPIS
from tidegauge.plans.warehouse_sql import ALL_DAILY_SLICES, USER_FIRST_SEEN_UPSERT

_CLOSED = f"""{LOG_CTES},
timely_feed AS (FROM feed WHERE loaded_at BETWEEN time AND time + INTERVAL 1 HOUR),
timely_messages AS (FROM messages WHERE loaded_at BETWEEN time AND time + INTERVAL 1 HOUR),
times AS (SELECT time FROM timely_feed UNION ALL SELECT time FROM timely_messages),
closed AS (
    SELECT DISTINCT {QUARTER} AS ts FROM times
    WHERE ts + INTERVAL 75 MINUTES <= (SELECT max(time) FROM times)
)"""

_FIRST_TO_LAST_CLOSED = quarter_hour_spine_sql(
    "(SELECT min(ts) FROM closed)", "(SELECT max(ts) FROM closed)"
)

STREAM_INTRADAY_METRICS = f"""
WITH {_CLOSED}, {quarter_hour_metric_ctes("closed", "timely_feed", "timely_messages")} SELECT * FROM metrics
"""

STREAM_ALERTS = f"""
WITH {_CLOSED}, {quarter_hour_metric_ctes(_FIRST_TO_LAST_CLOSED, "timely_feed", "timely_messages")}
SELECT metric, ts, value, low, up, change FROM ({alert_bands_sql("series", "metric", "ts")}) WHERE is_alert = 1
"""

STREAM_DAILY_KPIS = f"SELECT * EXCLUDE (actions_per_user) FROM ({DAILY_KPIS})"

STREAM_DAILY_SLICES = ALL_DAILY_SLICES

STREAM_NEW_USERS = f"""
SELECT first_time::DATE AS cohort_date, coalesce(source, 'unknown') AS source, count(*) AS new_users
FROM ({USER_FIRST_SEEN_UPSERT}) GROUP BY 1, 2
"""

STREAM_EXPERIMENT_MONITOR = CTR_TESTS_OF_STARTED_EXPERIMENTS
