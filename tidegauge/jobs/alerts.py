"""Anomaly detection job for 15-minute metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegauge.functions.clock import event_date
from tidegauge.operators.anomalies import (
    DEFAULT_RULE,
    BandRule,
    detect_anomalies,
    compute_smoothed_bands,
    with_alert_message,
)
from tidegauge.operators.intraday import build_intraday_series
from tidegauge.operators.series import get_latest_point
from tidegauge.periods import TimeBuckets
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.partitioned import DatePartitionedTable
from tidegauge.sources.readers import Source, scan_logs


class AlertOutbox:
    """The ``alerts`` outbox table of alerts awaiting delivery, with at most one row per metric and 15-minute bucket.

    The table is partitioned by date, so new alerts are deduplicated only against their own partitions.
    """

    def __init__(self, spark: SparkSession, outbox: str) -> None:
        self._table = DatePartitionedTable(spark, f"{outbox}/alerts", schemas.ALERTS)

    def read(self) -> DataFrame:
        """Return all alerts."""
        return self._table.read().drop("event_date")

    def post(self, alerts: DataFrame, dashboard_link: str) -> None:
        """Append the alerts that are not already in the outbox."""
        outbox_rows = alerts.withColumns(
            {"dashboard_link": lit(dashboard_link), "event_date": event_date("ts")}
        )
        self._table.append_missing(outbox_rows, ["metric", "ts"])


def check_metrics(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    now: datetime,
    outbox: str,
    dashboard_link: str,
    rule: BandRule = DEFAULT_RULE,
    legacy: bool = False,
) -> DataFrame:
    """Check the six monitored metrics for anomalies in the latest complete 15-minute bucket and return the results.

    Each alert's series and bands since yesterday are written to ``outbox/charts`` before the alert is written to
    ``outbox/alerts``. ``legacy`` mode only considers buckets in which both logs have rows, so it misses outages.
    """
    logs = scan_logs(spark, feed, messages)
    series = materialize(
        build_intraday_series(*logs, TimeBuckets.since_yesterday(now), legacy)
    )
    results = materialize(
        with_alert_message(
            get_latest_point(detect_anomalies(series, rule=rule), ["metric"], "ts")
        )
    )
    alerts = results.where("is_alert = 1")
    alert_table = AlertOutbox(spark, outbox)
    if not alerts.isEmpty():
        alert_keys = alerts.select(
            "metric", col("ts").alias("alert_ts"), event_date("ts").alias("event_date")
        )
        charts = compute_smoothed_bands(series, rule=rule).join(alert_keys, "metric")
        DatePartitionedTable(spark, f"{outbox}/charts", charts.schema).append_missing(
            charts, ["metric", "alert_ts", "ts"]
        )
        alert_table.post(alerts, dashboard_link)
    return results
