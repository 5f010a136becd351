"""Intraday metrics in 15-minute buckets and their anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.clock import event_date, time_label
from tidegauge.jobs.alerts import check_metrics
from tidegauge.operators import anomalies, intraday
from tidegauge.operators.lasting_faults import detect_sustained_anomalies
from tidegauge.periods import TimeBuckets
from tidegauge.plans.settings import DASHBOARD_LINK, HISTORY_BUCKETS, NOW
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_logs


def intraday_alert_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each monitored metric's latest closed 15-minute bucket for anomalies and write alerts to an outbox."""
    return check_metrics(
        spark,
        *Dataset(sf_dir).logs,
        NOW,
        new_scratch_path(spark, "alert-outbox"),
        DASHBOARD_LINK,
    )


def intraday_alert_run_as_coded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the intraday alert check in legacy mode, which only uses buckets present in both logs."""
    outbox_path = new_scratch_path(spark, "alert-outbox")
    return check_metrics(
        spark, *Dataset(sf_dir).logs, NOW, outbox_path, DASHBOARD_LINK, legacy=True
    ).drop("message")


def intraday_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the six monitored metrics for each closed 15-minute bucket, with zero counts during outages."""
    return intraday.compute_intraday_metrics(
        *read_logs(spark, sf_dir), HISTORY_BUCKETS
    ).select(
        "ts",
        event_date("ts").alias("event_date"),
        time_label("ts").alias("hm"),
        *intraday.MONITORED_METRICS,
    )


def intraday_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chart data for each metric since yesterday, with its rolling quartiles and smoothed band."""
    series = intraday.build_intraday_series(
        *read_logs(spark, sf_dir), TimeBuckets.since_yesterday(NOW)
    )
    return anomalies.compute_smoothed_bands(series).select(
        "metric", "ts", "value", "q25", "q75", "iqr", "low", "up"
    )


def anomaly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay anomaly detection for every metric and 15-minute bucket, without look-ahead."""
    return anomalies.detect_anomalies(
        intraday.build_intraday_series(*read_logs(spark, sf_dir), HISTORY_BUCKETS)
    )


def time_of_day_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect gradual and sustained anomalies by comparing each bucket with the same time on earlier normal days."""
    series = intraday.build_intraday_series(*read_logs(spark, sf_dir), HISTORY_BUCKETS)
    return detect_sustained_anomalies(series)


def alert_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group past alerts into drop or spike incidents per metric, each with its time range and extreme value."""
    return anomalies.group_alerts_into_incidents(anomaly_history(spark, sf_dir))


def segment_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect anomalies for each OS, country and city to catch issues masked in the overall metrics."""
    return anomalies.detect_segment_anomalies(
        read_feed(spark, sf_dir), ["os", "country", "city"], HISTORY_BUCKETS
    )


def alert_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the alerts that each combination of band width and lookback length would have raised."""
    series = intraday.build_intraday_series(*read_logs(spark, sf_dir), HISTORY_BUCKETS)
    return anomalies.sweep_thresholds(
        series, widths=[2, 3, 4, 5], histories=[4, 5, 8, 12]
    )
