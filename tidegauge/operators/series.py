"""Operators for long-format time series, with one row per series and point.

Series length depends on the time range rather than event volume, so per-series window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tidegauge.functions.clock import bucket_start
from tidegauge.periods import TimeBuckets, DateRange, epoch_day


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value``, casting the values to double."""
    doubles_df = df.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in metrics)
    )
    return doubles_df.unpivot(list(keys), list(metrics), "metric", "value")


def build_date_spine(spark: SparkSession, period: DateRange) -> DataFrame:
    """Return one row per ``event_date`` in the period."""
    epoch_days = spark.range(
        epoch_day(period.first), epoch_day(period.last) + 1, numPartitions=1
    )
    return epoch_days.selectExpr("date_from_unix_date(int(id)) AS event_date")


def build_bucket_spine(spark: SparkSession, buckets: TimeBuckets) -> DataFrame:
    """Return one row per time bucket, with its start timestamp as ``ts``."""
    bucket_numbers = spark.range(buckets.first, buckets.last + 1, numPartitions=1)
    return bucket_numbers.select(bucket_start(col("id"), buckets.seconds).alias("ts"))


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    step: str,
    value: str,
    first: Column | int,
    last: Column | int,
    fill_limit: int | None = None,
) -> DataFrame:
    """Zero-fill each series at every missing integer ``step`` from ``first`` to ``last``, inclusive.

    Points outside the range are dropped, but their series is kept. ``fill_limit`` caps the number of zeros added
    per gap, which is sufficient for a rule with a lookback window of that many points.
    """
    series_window = Window.partitionBy(*by).orderBy(step)
    current_step = col(step)
    fill_start = lit(first)
    fill_end = least(lead(step).over(series_window) - 1, lit(last))
    if fill_limit is not None:
        fill_start = current_step - fill_limit
        fill_end = least(fill_end, current_step + fill_limit)
    fill_start = greatest(
        when(lag(step).over(series_window).isNull(), fill_start).otherwise(
            current_step
        ),
        lit(first),
    )
    return (
        series.select(
            *by,
            current_step.alias("_seen"),
            value,
            fill_start.alias("_from"),
            fill_end.alias("_to"),
        )
        .where("_from <= _to")
        .withColumn(step, explode(sequence("_from", "_to")))
        .selectExpr(*by, step, f"if({step} = _seen, {value}, 0) AS {value}")
    )


def fill_missing_days(
    series: DataFrame, by: Sequence[str], value: str, period: DateRange
) -> DataFrame:
    """Zero-fill each daily series at every missing ``event_date`` in the period."""
    epoch_day_series = series.withColumn("event_date", unix_date("event_date"))
    filled = fill_gaps(
        epoch_day_series,
        by,
        "event_date",
        value,
        epoch_day(period.first),
        epoch_day(period.last),
    )
    return filled.withColumn("event_date", date_from_unix_date("event_date"))


def get_latest_point(series: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return the latest row of each series."""
    is_latest = lead(order_by).over(Window.partitionBy(*by).orderBy(order_by)).isNull()
    return (
        series.withColumn("_is_latest", is_latest)
        .where("_is_latest")
        .drop("_is_latest")
    )


def preview_series(
    series: DataFrame, by: Sequence[str], order_by: str, points: int = 5
) -> DataFrame:
    """Return the first ``points`` rows and the latest row of each series, with ``point_number`` and ``is_latest``."""
    series_window = Window.partitionBy(*by).orderBy(order_by)
    return series.withColumns(
        {
            "point_number": row_number().over(series_window),
            "is_latest": lead(order_by).over(series_window).isNull(),
        }
    ).where(f"point_number <= {points:d} OR is_latest")
