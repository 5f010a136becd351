"""Rolling IQR anomaly detection: flag points outside a band around the quartiles of the preceding points.

Input series must be in long format, with one ``value`` per point and no gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tidegauge.functions.clock import bucket_number, bucket_start
from tidegauge.functions.ratios import relative_change
from tidegauge.functions.text import format_decimal, format_message
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import filter_closed_buckets
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.segments import SEGMENT_KEY, aggregate_segment_totals
from tidegauge.operators.series import fill_gaps, unpivot_metrics
from tidegauge.periods import TimeBuckets

# The tolerance stops floating-point error from flagging a value that lies exactly on the band boundary.
_IS_DROP = "value < low - 1e-9"
_IS_SPIKE = "value > up + 1e-9"
_DIRECTION = f"CASE WHEN {_IS_DROP} THEN 'drop' WHEN {_IS_SPIKE} THEN 'spike' END"


@dataclass(frozen=True)
class BandRule:
    """A band that extends ``width`` interquartile ranges beyond the quartiles of the preceding ``history`` points."""

    width: float = 4
    history: int = 5

    def __post_init__(self) -> None:
        if self.history < 2 or self.width < 0:
            raise ValueError(
                "a band needs a history of at least two points and a width that is not negative"
            )

    @property
    def smoothing(self) -> int:
        """The number of neighbouring points per side used to smooth the band."""
        return self.history // 2

    @property
    def reach(self) -> int:
        """The total lookback: the number of preceding points needed to evaluate a point."""
        return self.history + self.smoothing


DEFAULT_RULE = BandRule()


def _sorted_preceding_values(window: WindowSpec, history: int) -> Column:
    """Return the preceding ``history`` values in ascending order, so any missing value appears as a leading null."""
    return sort_array(
        array(*(lag("value", offset).over(window) for offset in range(1, history + 1)))
    )


def _quantile(sorted_col: str, history: int, level: float) -> Column:
    lower_index, fraction = divmod(level * (history - 1), 1)
    lower = f"{sorted_col}[{lower_index:.0f}]"
    upper = f"{sorted_col}[{lower_index + 1:.0f}]"
    return expr(
        f"if({sorted_col}[0] IS NULL, NULL, {lower} + {fraction}D * ({upper} - {lower}))"
    )


def with_rolling_quartiles(
    series: DataFrame, window: WindowSpec, history: int
) -> DataFrame:
    """Add ``q25``, ``q75`` and ``iqr`` of the preceding values; null if any of those values is null or missing."""
    return (
        series.withColumn("_earlier", _sorted_preceding_values(window, history))
        .withColumns(
            {
                "q25": _quantile("_earlier", history, 0.25),
                "q75": _quantile("_earlier", history, 0.75),
            }
        )
        .withColumn("iqr", expr("q75 - q25"))
        .drop("_earlier")
    )


def _with_iqr_band(
    series: DataFrame, window: WindowSpec, rule: BandRule, look_ahead: int
) -> DataFrame:
    smoothing_window = window.rowsBetween(-rule.smoothing, look_ahead)
    margin = col("iqr") * rule.width
    return with_rolling_quartiles(series, window, rule.history).withColumns(
        {
            "low": avg(col("q25") - margin).over(smoothing_window),
            "up": avg(col("q75") + margin).over(smoothing_window),
        }
    )


def compute_smoothed_bands(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    order_col: str = "ts",
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Add quartiles and a ``low`` to ``up`` band with centred smoothing. Meant for charts, as it uses future points."""
    return _with_iqr_band(
        series,
        Window.partitionBy(*by).orderBy(order_col),
        rule,
        look_ahead=rule.smoothing,
    )


def detect_anomalies(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    order_col: str = "ts",
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate each point without look-ahead, returning its ``low``, ``up``, ``is_alert`` and ``change``."""
    window = Window.partitionBy(*by).orderBy(order_col)
    return _with_iqr_band(series, window, rule, look_ahead=0).select(
        *by,
        order_col,
        "value",
        "low",
        "up",
        expr(f"if({_IS_DROP} OR {_IS_SPIKE}, 1, 0) AS is_alert"),
        relative_change("value", lag("value").over(window)).alias("change"),
    )


def with_alert_message(detections: DataFrame) -> DataFrame:
    """Add a ``message`` with the metric name, value and relative change; null for points that are not alerts."""
    formatted_value = when(
        expr("value = rint(value)"), format_decimal("value", 0)
    ).otherwise(format_decimal("value", 3))
    message = format_message(
        "Alert: %s is at %s, a relative change of %s from the previous value",
        col("metric"),
        formatted_value,
        format_decimal("change", 2),
    )
    return detections.withColumn("message", when(col("is_alert") == 1, message))


def group_alerts_into_incidents(
    detections: DataFrame, by: Sequence[str] = ("metric",), order_col: str = "ts"
) -> DataFrame:
    """Merge consecutive alerts with the same ``direction`` into incidents, with alert count and most extreme value."""
    window = Window.partitionBy(*by).orderBy(order_col)
    direction_changed = ~col("direction").eqNullSafe(lag("direction").over(window))
    return (
        detections.withColumn("direction", expr(_DIRECTION))
        .withColumn("first_alert", when(direction_changed, col(order_col)))
        .withColumn("first_alert", F.max("first_alert").over(window))
        .where("is_alert = 1")
        .groupBy(*by, "direction", "first_alert")
        .agg(
            F.max(order_col).alias("last_alert"),
            count("*").alias("alerts"),
            expr("if(direction = 'drop', min(value), max(value)) AS extreme_value"),
        )
    )


def sweep_thresholds(
    series: DataFrame,
    widths: Sequence[float],
    histories: Sequence[int],
    by: Sequence[str] = ("metric",),
    order_col: str = "ts",
) -> DataFrame:
    """Count evaluated points, drops and spikes for each combination of band width and history length.

    A smoothed band is linear in the smoothed quartiles, so these are computed once per history for all widths.
    """
    window = Window.partitionBy(*by).orderBy(order_col)

    def build_quartile_sums(history: int) -> Column:
        smoothing_window = window.rowsBetween(-BandRule(history=history).smoothing, 0)
        q25, q75 = (
            _quantile(f"earlier_{history}", history, level) for level in (0.25, 0.75)
        )
        return struct(
            lit(history).alias("history"),
            F.sum(q25).over(smoothing_window).alias("q25_sum"),
            F.sum(q75).over(smoothing_window).alias("q75_sum"),
            count(q25).over(smoothing_window).alias("bands"),
        )

    return (
        series.withColumns(
            {
                f"earlier_{history}": _sorted_preceding_values(window, history)
                for history in histories
            }
        )
        .select(
            *by, "value", array(*map(build_quartile_sums, histories)).alias("histories")
        )
        .select(*by, "value", inline("histories"))
        .withColumn("width", explode(lit(list(widths))))
        .selectExpr(
            "*",
            "try_divide(q25_sum - width * (q75_sum - q25_sum), bands) AS low",
            "try_divide(q75_sum + width * (q75_sum - q25_sum), bands) AS up",
        )
        .groupBy(*by, "width", "history")
        .agg(
            expr("count(value, low) AS judged"),
            expr(f"count_if({_IS_DROP}) AS drops"),
            expr(f"count_if({_IS_SPIKE}) AS spikes"),
        )
    )


def detect_segment_anomalies(
    feed: DataFrame,
    dimensions: Sequence[str],
    buckets: TimeBuckets,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return alerts on each segment's users, likes and views, with their ``direction`` (drop or spike).

    Most segment series are sparse. Within a long gap both the value and the band are zero, so gaps are zero-filled
    only as far as the rule's lookback. The cost then scales with the data volume rather than the time range.
    """
    events = to_feed_events(filter_closed_buckets(feed, buckets))
    bucketed_events = events.withColumn(
        "bucket", bucket_number("time", buckets.seconds)
    )
    point_key = [*SEGMENT_KEY, "bucket"]
    series_key = [*SEGMENT_KEY, "metric"]
    metrics = aggregate_segment_totals(bucketed_events, dimensions, ["bucket"])
    observed_df = unpivot_metrics(
        metrics, point_key, ["feed_users", "likes", "views"]
    ).where("value > 0")
    filled_df = fill_gaps(
        repartition_across_cores(observed_df, series_key),
        series_key,
        "bucket",
        "value",
        buckets.first,
        buckets.last,
        rule.reach,
    )
    return (
        detect_anomalies(filled_df, series_key, "bucket", rule)
        .where("is_alert = 1")
        .select(
            *series_key,
            bucket_start(col("bucket"), buckets.seconds).alias("ts"),
            col("value").cast("long"),
            "low",
            "up",
            expr(_DIRECTION).alias("direction"),
        )
    )
