"""Jobs for daily reports, KPI restatement for late-arriving data, log audits and ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.filters import (
    filter_complete_days,
    filter_date_range,
    filter_last_days,
)
from tidegauge.operators.kpis import build_daily_digest, build_kpi_report
from tidegauge.operators.quality import audit_logs, compare_reported_and_final_kpis
from tidegauge.periods import DateRange
from tidegauge.session import materialize
from tidegauge.sources.partitioned import ParquetTable
from tidegauge.sources.readers import Source, scan_any, scan_feed, scan_logs
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.sources.templates import sql_query


def report_week(
    spark: SparkSession, feed: Source, run_date: date, output: str, days: int = 7
) -> DataFrame:
    """Publish KPIs for the latest complete days, sorted by date, as the ``chart`` table in ``output/<run date>``."""
    report = build_kpi_report(scan_feed(spark, feed), run_date, days).orderBy(
        "event_date"
    )
    return SnapshotStore(spark, f"{output}/{run_date}").replace("chart", report)


def post_digest(
    spark: SparkSession, feed: Source, run_date: date, outbox: str
) -> DataFrame:
    """Append yesterday's KPI digest to the outbox table if it is missing, and return the stored row."""
    digest = build_daily_digest(scan_feed(spark, feed), run_date)
    table = ParquetTable(spark, outbox, digest.schema)
    table.append_missing(digest, ["event_date"])
    return table.read().where(f"event_date = DATE '{run_date}' - 1")


def restate_kpis(
    spark: SparkSession,
    feed: Source,
    run_date: date,
    target: str,
    days: int | None = None,
) -> DataFrame:
    """Restate daily KPIs for rows that arrived after the morning report, and return reported and final values.

    Missing dates are first inserted with their reported values. Final values are then upserted wherever the stored
    ones differ, including dates that an earlier run wrote before all their on-time rows had arrived. Only the last
    ``days`` days are checked, or all complete days if ``days`` is None.
    """
    log = scan_feed(spark, feed)
    log = (
        filter_complete_days(log, run_date)
        if days is None
        else filter_last_days(log, run_date, days)
    )
    comparison = materialize(compare_reported_and_final_kpis(log))
    store = SnapshotStore(spark, target)
    kpi_columns = ("dau", "likes", "views")
    reported_kpis = comparison.selectExpr(
        "event_date", *(f"reported_{name} AS {name}" for name in kpi_columns)
    )
    stored_kpis = store.upsert(
        "daily_kpis", reported_kpis, ["event_date"], keep_stored=True
    )
    store.upsert(
        "daily_kpis",
        comparison.select(stored_kpis.columns).subtract(stored_kpis),
        ["event_date"],
    )
    return comparison


def audit_period(
    spark: SparkSession, feed: Source, messages: Source, period: DateRange, target: str
) -> DataFrame:
    """Audit both logs for ``period`` only, upsert the results into the ``audit`` table and return that table."""
    logs = (filter_date_range(log, period) for log in scan_logs(spark, feed, messages))
    return SnapshotStore(spark, target).upsert(
        "audit", audit_logs(*logs), ["log_name", "event_date"]
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    sources: Mapping[str, Source],
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL, binding ``{name}`` placeholders to ``sources`` and ``:name`` parameters to ``values``."""
    return sql_query(
        spark,
        statement,
        {name: scan_any(spark, source) for name, source in sources.items()},
        values,
    )
