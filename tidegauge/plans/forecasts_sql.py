"""DuckDB SQL equivalents of the queries in ``forecasts`` that need no fitted model."""

from tidegauge.plans.common_sql import LOG_CTES

FORECAST_BASELINE_RMSSE = f"""
WITH {LOG_CTES}, visits AS (
    SELECT coalesce(city, 'unknown') AS city, event_date - DATE '2023-06-03' AS day, user_id FROM feed
), series AS (
    SELECT city, day, count(DISTINCT user_id) AS dau
    FROM (SELECT city, unnest(range(57)) AS day FROM (SELECT DISTINCT city FROM visits))
    LEFT JOIN visits USING (city, day)
    GROUP BY ALL
), training AS (
    SELECT city, list(dau ORDER BY day) AS history, regr_slope(dau, day) AS slope,
           regr_intercept(dau, day) AS intercept, avg(pow(step, 2)) FILTER (seen_before > 0) AS naive_mse
    FROM (
        SELECT *, dau - lag(dau) OVER by_day AS step, sum(dau) OVER by_day - dau AS seen_before
        FROM series WHERE day < 27 WINDOW by_day AS (PARTITION BY city ORDER BY day)
    )
    GROUP BY city
), predictions AS (
    SELECT city, dau, naive_mse,
           unnest(['last_value', 'last_week', 'line']) AS model,
           unnest([history[27], history[21 + (day - 27) % 7], intercept + slope * day]) AS prediction
    FROM series JOIN training USING (city) WHERE day >= 27
)
SELECT city, model, sqrt(avg(pow(dau - prediction, 2))) AS rmse, rmse / sqrt(nullif(naive_mse, 0)) AS rmsse
FROM predictions GROUP BY city, model, naive_mse
"""
