"""Streaming metrics and alerts over 15-minute windows. A watermark finalizes each window and evicts its state.

Both logs share one watermark, so an idle source does not block the other. The trade-off is that they must be
ingested in sync: do not limit the files per trigger on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.clock import bucket_number, load_delay
from tidegauge.jobs.alerts import AlertOutbox
from tidegauge.operators.anomalies import (
    DEFAULT_RULE,
    BandRule,
    detect_anomalies,
    with_alert_message,
)
from tidegauge.operators.events import union_app_events, aggregate_totals
from tidegauge.operators.frames import sum_by, union_all, with_zero_measures
from tidegauge.operators.intraday import (
    MONITORED_COUNTS,
    MONITORED_METRICS,
    derive_monitored_metrics,
)
from tidegauge.operators.series import build_bucket_spine, unpivot_metrics
from tidegauge.periods import TimeBuckets
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.readers import Source, scan_stream
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.streaming.runner import build_stream_writer

_WINDOW_SECONDS = 900


def aggregate_window_metrics(
    feed: DataFrame, messages: DataFrame, lateness_seconds: int = 3_600
) -> DataFrame:
    """Compute the six monitored metrics for each non-empty 15-minute window, emitted once when it closes.

    Events delayed by more than ``lateness_seconds`` are filtered by their ingestion delay rather than by the
    watermark, which makes the result independent of micro-batch boundaries.
    """
    events = union_app_events(feed, messages).where(
        load_delay().between(0, lateness_seconds)
    )
    windowed_events = events.withWatermark(
        "time", f"{lateness_seconds:d} seconds"
    ).withColumn("window", window("time", f"{_WINDOW_SECONDS} seconds"))
    metrics = derive_monitored_metrics(aggregate_totals(windowed_events, ["window"]))
    return metrics.select(col("window.start").alias("ts"), *MONITORED_METRICS)


def _stream_window_metrics(
    spark: SparkSession, feed: Source, messages: Source, lateness_seconds: int
) -> DataFrame:
    logs = scan_stream(spark, feed, schemas.FEED), scan_stream(
        spark, messages, schemas.MESSAGES
    )
    return aggregate_window_metrics(*logs, lateness_seconds)


def follow_metrics(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int = 3_600,
) -> StreamingQuery:
    """Append the metrics for each closed 15-minute window to a Parquet table, exactly once."""
    window_metrics = _stream_window_metrics(spark, feed, messages, lateness_seconds)
    return (
        build_stream_writer(window_metrics, progress, every)
        .format("parquet")
        .start(target)
    )


def _fill_missing_windows(window_metrics: DataFrame, buckets: TimeBuckets) -> DataFrame:
    """Return the metrics for every bucket in long format, filling missing windows with zero counts."""
    zero_counts = with_zero_measures(
        build_bucket_spine(window_metrics.sparkSession, buckets), MONITORED_COUNTS
    )
    filled_counts = sum_by(
        union_all([window_metrics, zero_counts]), ["ts"], MONITORED_COUNTS
    )
    return unpivot_metrics(
        derive_monitored_metrics(filled_counts), ["ts"], MONITORED_METRICS
    )


def follow_alerts(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    outbox: str,
    dashboard_link: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int = 3_600,
    rule: BandRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Detect anomalies as each 15-minute window closes and write each one to ``outbox/alerts`` exactly once.

    An empty window is evaluated when a later one closes. No window closes while both logs are idle, so a total
    outage is first detected by the scheduled ``check_metrics`` job, which uses wall-clock time.
    """
    alert_table = AlertOutbox(spark, outbox)
    # The most recently evaluated data points, labelled with the bucket number of their latest window.
    history = SnapshotStore(spark, f"{progress}/history")

    def evaluate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        window_metrics = materialize(batch_df)
        bucket_col = bucket_number("ts", _WINDOW_SECONDS)
        first_bucket, last_bucket = window_metrics.agg(
            F.min(bucket_col), F.max(bucket_col)
        ).first()
        last_evaluated_bucket = history.label()
        if last_evaluated_bucket is not None:
            first_bucket = int(last_evaluated_bucket) + 1
        if last_bucket is None or last_bucket < first_bucket:
            return
        new_buckets = TimeBuckets(first_bucket, last_bucket)
        series = _fill_missing_windows(window_metrics, new_buckets)
        if last_evaluated_bucket is not None:
            series = series.unionByName(history.read("points"))
        evaluated_points = detect_anomalies(series, rule=rule).where(
            col("ts") >= new_buckets.start_of(first_bucket)
        )
        alert_table.post(
            with_alert_message(evaluated_points.where("is_alert = 1")), dashboard_link
        )
        history.replace(
            "points",
            series.where(col("ts") > new_buckets.start_of(last_bucket - rule.reach)),
            label=str(last_bucket),
        )

    return (
        build_stream_writer(
            _stream_window_metrics(spark, feed, messages, lateness_seconds),
            progress,
            every,
        )
        .foreachBatch(evaluate_batch)
        .start()
    )
