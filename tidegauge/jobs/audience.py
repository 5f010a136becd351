"""Jobs that build the tables for the retention and audience dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.increments import update_users
from tidegauge.operators.cohorts import (
    compute_daily_retention,
    compute_recent_retention,
)
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import filter_date_range
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.kpis import daily_kpis
from tidegauge.operators.loss import compare_hourly_audience, compute_loss_by_segment
from tidegauge.operators.sketches import (
    build_audience_sketches,
    estimate_rolling_audience,
)
from tidegauge.periods import DateRange
from tidegauge.sources.partitioned import DatePartitionedTable
from tidegauge.sources.readers import Source, scan_feed
from tidegauge.sources.snapshots import SnapshotStore


def publish_retention(
    spark: SparkSession, feed: Source, run_date: date, output: str
) -> DataFrame:
    """Publish retention by daily cohort and acquisition source as the ``cohorts`` table."""
    return SnapshotStore(spark, output).replace(
        "cohorts", compute_daily_retention(scan_feed(spark, feed), run_date)
    )


def publish_recent_retention(
    spark: SparkSession,
    feed: Source,
    users: str,
    run_date: date,
    output: str,
    days: int = 30,
) -> DataFrame:
    """Publish retention for recent cohorts as the ``cohorts`` table, without scanning older feed rows.

    New users are identified from the user table at the ``users`` path, which is updated first.
    """
    period = DateRange.before(run_date, days)
    cohorts = compute_recent_retention(
        scan_feed(spark, feed), update_users(spark, feed, users), period
    )
    return SnapshotStore(spark, output).replace("cohorts", cohorts)


def diagnose_loss(
    spark: SparkSession, feed: Source, day: date, baseline: date, output: str
) -> DataFrame:
    """Diagnose a one-day audience drop by publishing the DAU series, an hourly comparison and ranked segments."""
    log = scan_feed(spark, feed)
    tables = {
        "dau": daily_kpis(to_feed_events(log)).select("event_date", "dau"),
        "hours": compare_hourly_audience(log, day, baseline),
        "segments": compute_loss_by_segment(log, day, baseline),
    }
    return SnapshotStore(spark, output).publish(tables)["segments"]


def update_audience_sketches(
    spark: SparkSession, feed: Source, target: str, period: DateRange | None = None
) -> DataFrame:
    """Write daily user sketches per country for ``period`` (default: all dates) and estimate DAU, WAU and MAU.

    The estimates use only the stored sketches, so a daily run only needs to scan the latest dates.
    """
    log = scan_feed(spark, feed)
    sketches = build_audience_sketches(
        log if period is None else filter_date_range(log, period), ["country"]
    )
    table = DatePartitionedTable(spark, target, sketches.schema)
    table.replace_partitions(repartition_across_cores(sketches, ["event_date"]))
    return estimate_rolling_audience(table.read(), ["country"])
