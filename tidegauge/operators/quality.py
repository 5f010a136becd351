"""Data quality checks for the event logs: duplicates, missing data, conflicting profiles and late-arriving rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    inline,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from tidegauge.functions.clock import (
    bucket_number,
    event_date,
    load_delay,
    start_of_day,
)
from tidegauge.operators.activity import PROFILE_COLUMNS
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.frames import sum_by, union_all

_ROW_COUNTS = (
    "row_count",
    "repeated_rows",
    "late_rows",
    "unusable_rows",
    "incomplete_rows",
)
# Sorting this many full log rows takes about 100 MB.
ROWS_PER_TASK = 500_000
_SLOTS = 10_000


def _measure_key_skew(df: DataFrame, key: Sequence[Column]) -> tuple[int, Column]:
    """Return the partition count for a shuffle by ``key`` and a predicate matching rows with hot keys.

    Keys are hashed into a fixed number of slots, so the collected counts stay small regardless of key cardinality.
    """
    slot = pmod(xxhash64(*key), _SLOTS)
    slot_sizes = dict(df.groupBy(slot).count().collect())
    total_rows = sum(slot_sizes.values())
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # A slot is hot if it has more than twice the average row count and is large enough to skew a task.
    hot_threshold = max(2 * total_rows / _SLOTS, ROWS_PER_TASK / 10)
    return num_partitions, slot.isin(
        [slot_id for slot_id, size in slot_sizes.items() if size > hot_threshold]
    )


def _count_duplicates(log: DataFrame, late_after: timedelta) -> DataFrame:
    """Return rows with partial ``row_count``, ``late_rows`` and ``repeated_rows`` counts that sum to the log's totals."""
    # Finding duplicates requires shuffling full rows, which are compared on every column except ``loaded_at``.
    dedup_columns = log.drop("loaded_at").columns
    late_flag = when(load_delay() > late_after.total_seconds(), 1).otherwise(0)
    rows = log.select(
        *dedup_columns, lit(1).alias("row_count"), late_flag.alias("late_rows")
    )
    # Partitioning by user and 15-minute bucket co-locates duplicates and allows pre-aggregation before the next shuffle.
    partition_key = [col("user_id"), bucket_number("time", 15 * 60)]
    num_partitions, is_hot_key = _measure_key_skew(rows, partition_key)
    # Nearly all rows are unique, so a groupBy would hold each input split in memory with almost no map-side reduction.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_key, *dedup_columns).orderBy("late_rows")
    )
    flagged = (
        rows.where(~is_hot_key)
        .repartition(num_partitions, *partition_key)
        .withColumn("repeated_rows", (row_number > 1).cast("int"))
    )
    # Hot keys still use a groupBy: duplicates are combined map-side, and distinct rows spread across partitions.
    hot_key_counts = sum_by(
        rows.where(is_hot_key), dedup_columns, ["row_count", "late_rows"]
    )
    return union_all(
        [flagged, hot_key_counts.withColumn("repeated_rows", expr("row_count - 1"))]
    )


def _audit_log(log: DataFrame, usable_sql: str, late_after: timedelta) -> DataFrame:
    complete_sql = " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_COLUMNS)
    audit_columns = {
        "event_date": event_date(),
        "unusable_rows": expr(f"if({usable_sql}, 0, row_count)"),
        "incomplete_rows": expr(f"if({complete_sql}, 0, row_count)"),
    }
    row_counts = _count_duplicates(log, late_after).withColumns(audit_columns)
    per_profile = sum_by(
        row_counts, ["event_date", "user_id", *PROFILE_COLUMNS], _ROW_COUNTS
    )
    per_user = sum_by(
        per_profile.withColumn("profiles", lit(1)),
        ["event_date", "user_id"],
        [*_ROW_COUNTS, "profiles"],
    )
    flagged = per_user.withColumn("conflicting_users", expr("int(profiles > 1)"))
    return sum_by(flagged, ["event_date"], [*_ROW_COUNTS, "conflicting_users"])


def audit_logs(
    feed: DataFrame, messages: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count duplicate, late, unusable and incomplete rows, and users with conflicting profiles, per log and day."""
    audits = {
        "feed": _audit_log(feed, "action IN ('view', 'like')", late_after),
        "messages": _audit_log(messages, "receiver_id IS NOT NULL", late_after),
    }
    return union_all(
        audit.select(lit(name).alias("log_name"), "*") for name, audit in audits.items()
    )


def _union_named_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        log.withColumn("log_name", lit(name)) for name, log in logs.items()
    )


def measure_arrival_delays(
    logs: Mapping[str, DataFrame], wait_times: Sequence[timedelta]
) -> DataFrame:
    """Count the rows in each log that a job would miss if it waited ``wait_seconds`` for late-arriving data."""
    missed_row_aggs = (
        expr(
            f"struct({seconds} AS wait_seconds, count_if(delay > {seconds}) AS missed_rows)"
        )
        for seconds in (int(wait.total_seconds()) for wait in wait_times)
    )
    return (
        _union_named_logs(logs)
        .withColumn("delay", load_delay())
        .groupBy("log_name")
        .agg(count("*").alias("row_count"), array(*missed_row_aggs).alias("waits"))
        .select("log_name", inline("waits"), "row_count")
        .withColumn("missed_share", expr("missed_rows / row_count"))
    )


def summarize_daily_partitions(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct users and event time range for each ``event_date`` partition of each log."""
    return (
        _union_named_logs(logs)
        .groupBy("log_name", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def compare_reported_and_final_kpis(
    feed: DataFrame, report_delay: timedelta = timedelta(hours=11)
) -> DataFrame:
    """Compare each day's KPIs as of ``report_delay`` after the end of the day with their current values."""
    day_end = unix_seconds(start_of_day(date_add("event_date", 1)))
    is_on_time = col("loaded_at") < timestamp_seconds(
        day_end + int(report_delay.total_seconds())
    )
    counters = ("feed_rows", "likes", "views")
    reported = {
        f"reported_{name}": is_on_time.cast("long") * col(name) for name in counters
    }
    return (
        sum_by(
            to_feed_events(feed).withColumns(reported),
            ["event_date", "user_id"],
            [*counters, *reported],
        )
        .groupBy("event_date")
        .agg(
            expr("sum(feed_rows - reported_feed_rows) AS late_rows"),
            expr("count_if(reported_feed_rows > 0) AS reported_dau"),
            *(F.sum(name).alias(name) for name in ("reported_likes", "reported_views")),
            count("*").alias("dau"),
            *(F.sum(name).alias(name) for name in ("likes", "views")),
        )
        .withColumn(
            "restated",
            expr(
                "dau != reported_dau OR likes != reported_likes OR views != reported_views"
            ),
        )
    )
