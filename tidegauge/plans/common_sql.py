"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is exposed as a view of the same name."""

# Feed and message logs with timezone-naive UTC timestamps and a derived event_date.
LOG_CTES = """
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date
    FROM feed_actions
), messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date
    FROM message_actions
)"""

LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
LIKES_VIEWS_CTR = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"


def segments_sql(table: str, *dimensions: str) -> str:
    """Build SQL that repeats each row once per dimension, adding ``dimension`` and ``dimension_value``."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS dimension, coalesce({column}::VARCHAR, 'unknown') AS dimension_value, * FROM {table}"
        for column in dimensions
    )


def alert_bands_sql(table: str, by: str, order_by: str, look_ahead: int = 0) -> str:
    """Build SQL that adds rolling quartiles, IQR bounds, an alert flag and relative change to a time series."""
    return f"""
    SELECT *,
           avg(q25 - 4 * (q75 - q25)) OVER near AS low,
           avg(q75 + 4 * (q75 - q25)) OVER near AS up,
           coalesce(value < low - 1e-9 OR value > up + 1e-9, false)::INT AS is_alert
    FROM (
        SELECT *, if(len(earlier) = 5, earlier[2], NULL) AS q25, if(len(earlier) = 5, earlier[4], NULL) AS q75
        FROM (
            SELECT *,
                   list_sort(list(value) FILTER (value IS NOT NULL) OVER (
                       PARTITION BY {by} ORDER BY {order_by} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
                   )) AS earlier,
                   abs(1 - value / nullif(lag(value) OVER (PARTITION BY {by} ORDER BY {order_by}), 0)) AS change
            FROM {table}
        )
    )
    WINDOW near AS (PARTITION BY {by} ORDER BY {order_by} ROWS BETWEEN 2 PRECEDING AND {look_ahead} FOLLOWING)"""


def _tail_integral_sql(lower_bound: str, log_density: str) -> str:
    """Build SQL that integrates a density in ``x`` above ``lower_bound``, using the trapezoid rule on a log scale."""
    offsets = "list_transform(range(-400, 401), lambda i: exp(i / 10))"
    integrand = f"gap * exp({log_density.format(x=f'({lower_bound} + gap)')})"
    return f"list_sum(list_transform({offsets}, lambda gap: {integrand})) / 10"


def normal_pvalue_sql(z: str) -> str:
    """Build SQL for twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return f"if({z} <= 0, 1, 2 * {_tail_integral_sql(z, '-pow({x}, 2) / 2 - ln(2 * pi()) / 2')})"


def student_pvalue_sql(t: str, df: str) -> str:
    """Build SQL for the two-sided p-value of Student's t with ``df`` degrees of freedom."""
    log_normalizer = f"lgamma(({df} + 1) / 2) - lgamma({df} / 2) - ln({df} * pi()) / 2"
    log_density = f"{log_normalizer} - ({df} + 1) / 2 * ln(1 + pow({{x}}, 2) / {df})"
    return f"2 * {_tail_integral_sql(f'abs({t})', log_density)}"
