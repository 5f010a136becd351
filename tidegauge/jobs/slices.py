"""Nightly load, reload and backfill jobs for the slice table.

Each job's ``target`` is a Spark catalog table name or a path.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.slice_table import SliceTable
from tidegauge.operators.events import union_app_events
from tidegauge.operators.filters import filter_date_range, filter_days
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.slices import build_daily_slices
from tidegauge.periods import ONE_DAY, DateRange
from tidegauge.sources import schemas
from tidegauge.sources.partitioned import collect_event_dates
from tidegauge.sources.readers import Source, scan, scan_logs


def _load_days(
    table: SliceTable,
    feed: DataFrame,
    messages: DataFrame,
    days: Sequence[date],
    legacy: bool = False,
) -> None:
    table.replace_days(
        build_daily_slices(
            filter_days(feed, days), filter_days(messages, days), legacy
        ),
        days,
    )
    table.mark_complete(days)


def load_slices(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    run_date: date,
    target: str,
    legacy: bool = False,
) -> DataFrame:
    """Load yesterday's activity by gender, OS and age into the slice table and return the stored partition.

    ``legacy`` reproduces the old counting rules, including double counting, for migration reconciliation.
    """
    logs = scan_logs(spark, feed, messages)
    table = SliceTable(spark, target)
    yesterday = [run_date - ONE_DAY]
    _load_days(table, *logs, yesterday, legacy)
    return table.read_days(yesterday)


def import_slices(spark: SparkSession, history: Source, target: str) -> DataFrame:
    """Import all dates from an external slice table without transformation. ``history`` is not modified."""
    slices = scan(spark, history, schemas.SLICES)
    table = SliceTable(spark, target)
    table.replace_partitions(repartition_across_cores(slices, ["event_date"]))
    return table.read()


def reload_slices(
    spark: SparkSession, feed: Source, messages: Source, period: DateRange, target: str
) -> DataFrame:
    """Recompute the partitions in ``period``, deduplicate the remaining partitions and return the table."""
    logs = scan_logs(spark, feed, messages)
    table = SliceTable(spark, target)
    days = list(period)
    _load_days(table, *logs, days)
    table.repair(except_days=days)
    return table.read()


def withdraw_slices(spark: SparkSession, period: DateRange, target: str) -> None:
    """Soft-delete the partitions in ``period`` until they are reloaded. Their files are retained."""
    SliceTable(spark, target).withdraw(period)


def backfill_slices(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    period: DateRange,
    target: str,
    days_per_load: int = 31,
) -> DataFrame:
    """Backfill the dates in ``period`` that have log rows and are not marked complete, and return the table.

    Progress is checkpointed every ``days_per_load`` days, so an interruption loses at most one batch.
    """
    logs = [filter_date_range(log, period) for log in scan_logs(spark, feed, messages)]
    table = SliceTable(spark, target)
    pending_days = sorted(
        set(collect_event_dates(union_app_events(*logs))) - table.complete_days()
    )
    for start in range(0, len(pending_days), days_per_load):
        _load_days(table, *logs, pending_days[start : start + days_per_load])
    return table.read()
