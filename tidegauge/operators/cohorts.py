"""User cohorts by first-visit date and source, and their retention.

A user's first visit is their earliest feed row. Ties are broken by the smallest non-null source.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    trunc,
    when,
)

from tidegauge.functions.clock import event_date
from tidegauge.functions.ratios import safe_divide
from tidegauge.functions.text import label
from tidegauge.operators.anomalies import DEFAULT_RULE, BandRule, detect_anomalies
from tidegauge.operators.filters import (
    filter_complete_days,
    filter_date_range,
    filter_time_range,
)
from tidegauge.operators.series import fill_missing_days, fill_gaps
from tidegauge.periods import ONE_DAY, DateRange

COHORT_KEY = ("cohort_date", "source")


def aggregate_user_sources(feed: DataFrame) -> DataFrame:
    """Aggregate the feed to one row per user and source, using the user table schema.

    Selecting the first source requires a sort, so this sort-free pre-aggregation reduces the data first.
    """
    return feed.groupBy("user_id", "source").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count("*").alias("row_count"),
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Merge user-source aggregates or existing user table rows into one row per user."""
    return rows.groupBy("user_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        expr("min(struct(first_time, source IS NULL, source)).source AS source"),
        F.sum("row_count").alias("row_count"),
    )


def compute_first_seen(feed: DataFrame) -> DataFrame:
    """Return each user's first and last event time, first source and row count."""
    return merge_sightings(aggregate_user_sources(feed))


def with_cohort(users: DataFrame) -> DataFrame:
    """Add ``cohort_date`` to a user table and replace ``source`` with its label."""
    return users.withColumns(
        {"cohort_date": event_date("first_time"), "source": label("source")}
    )


def new_users(users: DataFrame) -> DataFrame:
    """Count the rows of a user table by ``cohort_date`` and ``source``."""
    return with_cohort(users).groupBy(*COHORT_KEY).agg(count("*").alias("new_users"))


def detect_new_user_spikes(
    feed: DataFrame, period: DateRange, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Count new users per source for each day of the period and flag anomalies using the alert rule."""
    counts = new_users(
        compute_first_seen(filter_time_range(feed, end=period.end))
    ).toDF("event_date", "source", "value")
    scored = detect_anomalies(
        fill_missing_days(counts, ["source"], "value", period),
        ["source"],
        "event_date",
        rule,
    )
    return scored.withColumnRenamed("value", "new_users").drop("change")


def _compute_retention(
    feed: DataFrame, period_start: Column, period_days: int, last_period: date
) -> DataFrame:
    """Compute retention without a join, using a per-user window to assign cohorts and deduplicate visits per period."""
    visits = feed.groupBy("user_id", period_start.alias("period"), "source").agg(
        F.min("time").alias("time")
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "time", asc_nulls_last("source")
    )
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    user_periods = visits.select(
        "period",
        F.first("source").over(cumulative_window).alias("source"),
        F.first("period").over(cumulative_window).alias("cohort"),
        lag("period").over(user_window).alias("previous_period"),
    )
    return _build_retention_matrix(
        user_periods.where("period IS DISTINCT FROM previous_period"),
        period_days,
        last_period,
    )


def _build_retention_matrix(
    user_periods: DataFrame, period_days: int, last_period: date
) -> DataFrame:
    """Build a retention matrix by ``source`` and ``cohort`` from one row per user and active ``period``."""

    def period_offset(day: Column) -> Column:
        return (datediff(day, "cohort") / period_days).cast("int")

    group_columns = (
        label("source").alias("source"),
        "cohort",
        period_offset(col("period")).alias("offset"),
    )
    active_counts = user_periods.groupBy(*group_columns).agg(
        count("*").alias("active_users")
    )
    matrix = fill_gaps(
        active_counts,
        ["source", "cohort"],
        "offset",
        "active_users",
        0,
        period_offset(lit(last_period)),
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("source", "cohort").orderBy("offset")
    )
    return matrix.select(
        "source", "cohort", "offset", cohort_size.alias("cohort_size"), "active_users"
    ).withColumn("retention", safe_divide("active_users", "cohort_size"))


def compute_daily_retention(feed: DataFrame, run_date: date) -> DataFrame:
    """Compute the share of each source's daily cohorts that is active exactly ``day_offset`` days later.

    Every offset up to the last complete day has a row, even if it has no active users.
    """
    matrix = _compute_retention(
        filter_complete_days(feed, run_date), event_date(), 1, run_date - ONE_DAY
    )
    return matrix.withColumnsRenamed({"cohort": "cohort_date", "offset": "day_offset"})


def compute_recent_retention(
    feed: DataFrame, users: DataFrame, period: DateRange
) -> DataFrame:
    """Compute daily retention for a period's cohorts from a current user table and only that period's feed rows."""
    user_cohorts = users.select(
        "user_id", "source", event_date("first_time").alias("cohort")
    )
    visits = (
        filter_date_range(feed, period)
        .select("user_id", event_date().alias("period"))
        .distinct()
    )
    user_days = visits.join(
        user_cohorts.where(col("cohort").between(period.first, period.last)), "user_id"
    )
    matrix = _build_retention_matrix(
        user_days.where("period >= cohort"), 1, period.last
    )
    return matrix.withColumnsRenamed({"cohort": "cohort_date", "offset": "day_offset"})


def compute_weekly_retention(feed: DataFrame, run_date: date) -> DataFrame:
    """Compute retention like ``compute_daily_retention``, over Monday-to-Sunday weeks complete as of ``run_date``."""
    monday = run_date - timedelta(days=run_date.weekday())
    week_start = trunc(event_date(), "week")
    matrix = _compute_retention(
        filter_complete_days(feed, monday), week_start, 7, monday - timedelta(weeks=1)
    )
    return matrix.withColumnsRenamed({"cohort": "cohort_week", "offset": "week_offset"})


def _pooled_retention_aggs(cohort_filter: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for total cohort size and pooled retention over the matching retention matrix rows."""
    total_users = F.sum(when(cohort_filter, col("cohort_size")).otherwise(0))
    return total_users, safe_divide(
        F.sum(when(cohort_filter, col("active_users"))), total_users
    )


def retention_gap(
    retention: DataFrame, first: str = "organic", second: str = "ads"
) -> DataFrame:
    """Return two sources' retention curves and their ``gap``, pooling the cohorts that have reached each offset."""
    first_users, first_retention = _pooled_retention_aggs(col("source") == first)
    second_users, second_retention = _pooled_retention_aggs(col("source") == second)
    return (
        retention.where(col("source").isin(first, second))
        .groupBy("day_offset")
        .agg(
            first_users.alias(f"{first}_users"),
            second_users.alias(f"{second}_users"),
            first_retention.alias(f"{first}_retention"),
            second_retention.alias(f"{second}_retention"),
            (first_retention - second_retention).alias("gap"),
        )
    )


def compare_cohort_churn(
    retention: DataFrame, cohort_date: date, source: str
) -> DataFrame:
    """Compare one cohort's daily churn with the pooled churn of all other cohorts from the same source."""
    is_target_cohort = col("cohort_date") == cohort_date
    cohort_size, cohort_retention = _pooled_retention_aggs(is_target_cohort)
    _, other_retention = _pooled_retention_aggs(~is_target_cohort)
    return (
        retention.where(col("source") == source)
        .groupBy("day_offset")
        .agg(
            cohort_size.alias("cohort_size"),
            F.sum(when(is_target_cohort, col("active_users"))).alias("active_users"),
            (1 - cohort_retention).alias("churn_share"),
            (1 - other_retention).alias("other_churn_share"),
        )
        .where("cohort_size > 0")
    )


def count_returning_users(feed: DataFrame) -> DataFrame:
    """Split daily active users into new, continuing (also active the previous day) and returning (active after a gap)."""
    previous_active_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return (
        feed.select("user_id", event_date().alias("event_date"))
        .distinct()
        .withColumn("days_away", datediff("event_date", previous_active_date) - 1)
        .groupBy("event_date")
        .agg(
            expr("count(*) AS dau"),
            expr("count_if(days_away IS NULL) AS new_users"),
            expr("count_if(days_away = 0) AS continuing_users"),
            expr("count_if(days_away > 0) AS returning_users"),
            expr("avg(nullif(days_away, 0)) AS mean_days_away"),
        )
    )
