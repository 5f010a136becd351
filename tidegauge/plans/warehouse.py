"""Query plans for loading, auditing and aggregating the event logs."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs import exports, increments, reports, slices, warehouse
from tidegauge.operators import activity, quality
from tidegauge.operators.filters import filter_complete_days
from tidegauge.operators.slices import build_daily_slices, reconcile_slices
from tidegauge.periods import ONE_DAY, DateRange, start_of_day
from tidegauge.plans.settings import HISTORY, RUN_DATE
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_logs, read_table
from tidegauge.sources.readers import scan_feed, scan_messages

# Compare stored slice totals with totals computed from the logs, for each past date and dimension.
SLICE_AUDIT = """
WITH log_rows AS (
    SELECT time, bigint(action <=> 'view') AS views, bigint(action <=> 'like') AS likes, 0L AS messages FROM {feed}
    UNION ALL
    SELECT time, 0L, 0L, bigint(receiver_id IS NOT NULL) FROM {messages}
), logged AS (
    SELECT date_from_unix_date(int(floor(unix_seconds(time) / 86400))) AS event_date,
           sum(views) AS views, sum(likes) AS likes, sum(messages) AS messages
    FROM log_rows WHERE time < TIMESTAMP '{run_date} 00:00:00Z' GROUP BY 1
), stored_keys AS (
    SELECT event_date, dimension, sum(views) AS views, sum(likes) AS likes, sum(messages_sent) AS messages,
           count(*) AS copies
    FROM {slices} WHERE event_date < DATE '{run_date}' GROUP BY event_date, dimension, dimension_value
), stored_dimensions AS (
    SELECT event_date, dimension,
           struct(sum(views) AS views, sum(likes) AS likes, sum(messages) AS messages, count_if(copies > 1) AS repeats)
               AS totals
    FROM stored_keys GROUP BY event_date, dimension
), stored AS (
    SELECT event_date, map_from_entries(collect_list((dimension, totals))) AS totals
    FROM stored_dimensions GROUP BY event_date
)
SELECT event_date, dimension,
       totals[dimension].views AS stored_views, totals[dimension].likes AS stored_likes,
       totals[dimension].messages AS stored_messages, coalesce(totals[dimension].repeats, 0) AS repeated_keys,
       coalesce(views, 0) AS log_views, coalesce(likes, 0) AS log_likes, coalesce(messages, 0) AS log_messages,
       stored_views <=> log_views AND stored_likes <=> log_likes AND stored_messages <=> log_messages AS agrees
FROM (SELECT *, explode(array('gender', 'os', 'age')) AS dimension FROM logged FULL JOIN stored USING (event_date))
"""


def daily_slices_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly load and return the previous day's stored slices by gender, os and age."""
    return slices.load_slices(
        spark, *Dataset(sf_dir).logs, RUN_DATE, new_scratch_path(spark, "slices")
    )


def daily_slices_etl_as_coded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly load with the legacy counting rules, to reconcile tables that were loaded with them."""
    return slices.load_slices(
        spark,
        *Dataset(sf_dir).logs,
        RUN_DATE,
        new_scratch_path(spark, "slices"),
        legacy=True,
    )


def daily_slices_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the existing slice table, reload its last two days and deduplicate its keys."""
    dataset = Dataset(sf_dir)
    target_path = new_scratch_path(spark, "slices")
    slices.import_slices(spark, dataset.source("slice_history"), target_path)
    return slices.reload_slices(
        spark, *dataset.logs, DateRange.before(RUN_DATE, 2), target_path
    )


def daily_slices_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the slice table for every date before the run date."""
    backfill_range = DateRange(date.min, HISTORY.last)
    return slices.backfill_slices(
        spark, *Dataset(sf_dir).logs, backfill_range, new_scratch_path(spark, "slices")
    )


def warehouse_sql_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a SQL audit of the catalog slice table after loading the previous day and removing the day before it."""
    dataset = Dataset(sf_dir)
    base_dir = new_scratch_path(spark, "warehouse")
    database = f"warehouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder", {"folder": f"{base_dir}/tables"}
    )
    table_names = {
        table: f"{database}.{table}" for table in ("feed", "messages", "slices")
    }
    slices.import_slices(spark, dataset.source("slice_history"), table_names["slices"])
    slices.load_slices(spark, *dataset.logs, RUN_DATE, table_names["slices"])
    slices.withdraw_slices(
        spark, DateRange.before(RUN_DATE - ONE_DAY, 1), table_names["slices"]
    )
    audit_sql = SLICE_AUDIT.format(run_date=RUN_DATE, **table_names)
    return warehouse.export_sql(
        spark, *dataset.logs, *table_names.values(), audit_sql, f"{base_dir}/export"
    )


def slice_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare every historical slice measure under the legacy and current counting rules."""
    logs = [
        filter_complete_days(log_df, RUN_DATE) for log_df in read_logs(spark, sf_dir)
    ]
    return reconcile_slices(
        build_daily_slices(*logs), build_daily_slices(*logs, legacy=True)
    )


def event_log_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land both logs in two incremental loads, rerun the second, and summarize the daily partitions."""
    log_sources = Dataset(sf_dir).logs
    target_path = new_scratch_path(spark, "landed-logs")
    for cutoff in (start_of_day(date(2023, 7, 15)), None, None):
        increments.land_logs(spark, *log_sources, target_path, cutoff)
    feed, messages = increments.get_landed_sources(target_path)
    return quality.summarize_daily_partitions(
        {"feed": scan_feed(spark, feed), "messages": scan_messages(spark, messages)}
    )


def feed_export_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the feed's text export and return each line with its status, plus typed values for accepted lines."""
    base_dir = new_scratch_path(spark, "feed-export")
    source = Dataset(sf_dir).source("feed_export")
    return exports.ingest_exports(
        spark, source, f"{base_dir}/accepted", f"{base_dir}/quarantine"
    ).drop("file_name")


def event_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate, late, invalid and incomplete rows, and users with conflicting profiles, per log and date."""
    return quality.audit_logs(*read_logs(spark, sf_dir))


def log_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the share of rows exceeding each lateness threshold, to help size watermarks and restatement windows."""
    feed_df, messages_df = read_logs(spark, sf_dir)
    thresholds = [
        timedelta(minutes=minutes) for minutes in (1, 15, 60, 11 * 60, 24 * 60, 96 * 60)
    ]
    return quality.measure_arrival_delays(
        {"feed": feed_df, "messages": messages_df}, thresholds
    )


def late_rows_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily KPIs as of the morning report with their final values, including late-arriving rows."""
    return reports.restate_kpis(
        spark, Dataset(sf_dir).feed, RUN_DATE, new_scratch_path(spark, "daily-kpis")
    )


def user_feed_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count likes and views by date, user and profile attributes."""
    return activity.aggregate_user_feed_activity(read_feed(spark, sf_dir))


def user_message_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per date and user."""
    return activity.aggregate_user_message_activity(
        read_table(spark, sf_dir, "message_actions")
    )


def user_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the user-day fact table, with one profile plus feed and message activity per date and user."""
    return activity.user_daily_activity(*read_logs(spark, sf_dir))


def user_first_seen_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each user's first-seen and last-seen timestamps in three incremental loads."""
    feed = Dataset(sf_dir).feed
    target_path = new_scratch_path(spark, "users")
    increments.update_users(
        spark, feed, target_path, until=start_of_day(date(2023, 7, 1))
    )
    increments.update_users(
        spark, feed, target_path, until=start_of_day(date(2023, 7, 14))
    )
    return increments.update_users(spark, feed, target_path)
