"""Run each streaming query over the available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.alerts import AlertOutbox
from tidegauge.jobs.slice_table import SliceTable
from tidegauge.plans.settings import DASHBOARD_LINK
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.streaming import daily, monitoring, users


def _make_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base_path = new_scratch_path(spark, purpose)
    return f"{base_path}/target", f"{base_path}/progress"


def stream_intraday_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the six monitored metrics, emitting each closed 15-minute window once."""
    target, checkpoint = _make_stream_paths(spark, "metric-stream")
    monitoring.follow_metrics(
        spark, *Dataset(sf_dir).logs, target, checkpoint
    ).awaitTermination()
    return spark.read.parquet(target)


def stream_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect anomalies in closed 15-minute windows, including empty ones, and return the alerts from the outbox."""
    outbox_path, checkpoint = _make_stream_paths(spark, "alert-stream")
    monitoring.follow_alerts(
        spark, *Dataset(sf_dir).logs, outbox_path, DASHBOARD_LINK, checkpoint
    ).awaitTermination()
    return AlertOutbox(spark, outbox_path).read().drop("message", "dashboard_link")


def stream_daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the live dashboard's daily KPIs, updating past days with late-arriving data."""
    target, checkpoint = _make_stream_paths(spark, "kpi-stream")
    daily.follow_kpis(
        spark, Dataset(sf_dir).feed, target, checkpoint
    ).awaitTermination()
    return SnapshotStore(spark, target).read("daily_kpis")


def stream_daily_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the slice table from the feed and message logs."""
    target, checkpoint = _make_stream_paths(spark, "slice-stream")
    daily.follow_slices(
        spark, *Dataset(sf_dir).logs, target, checkpoint
    ).awaitTermination()
    return SliceTable(spark, target).read()


def stream_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream new user counts per day and source so that acquisition spikes are visible immediately."""
    target, checkpoint = _make_stream_paths(spark, "new-user-stream")
    users.follow_new_users(
        spark, Dataset(sf_dir).feed, target, checkpoint
    ).awaitTermination()
    return SnapshotStore(spark, target).read("new_users")


def stream_experiment_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the arm sizes, CTR effect and p-value of each running experiment."""
    dataset = Dataset(sf_dir)
    target, checkpoint = _make_stream_paths(spark, "experiment-stream")
    users.follow_experiments(
        spark, dataset.feed, dataset.source("experiments"), target, checkpoint
    ).awaitTermination()
    return SnapshotStore(spark, target).read("tests").drop("missed_rows")
