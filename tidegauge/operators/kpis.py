"""Top-level KPIs for the feed and the whole app. Distinct counts are exact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tidegauge.functions.ratios import ctr, safe_divide
from tidegauge.functions.text import format_decimal, format_message
from tidegauge.operators.events import (
    union_app_events,
    to_feed_events,
    get_grouping_columns,
    aggregate_totals,
)
from tidegauge.operators.filters import filter_last_days, filter_time_range
from tidegauge.operators.segments import aggregate_segment_totals
from tidegauge.operators.series import unpivot_metrics
from tidegauge.periods import as_utc

DAILY_METRICS = ("dau", "likes", "views", "ctr", "actions_per_user")
SCOPES = ("all_time", "last_day")


def derive_kpis(daily_totals: DataFrame) -> DataFrame:
    """Derive the five daily metrics from aggregated totals, keeping the grouping columns."""
    return daily_totals.select(
        *get_grouping_columns(daily_totals),
        col("users").alias("dau"),
        "likes",
        "views",
        ctr().alias("ctr"),
        safe_divide("actions", "users").alias("actions_per_user"),
    )


def daily_kpis(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five daily metrics from feed counter rows at any grain that includes ``user_id``."""
    return derive_kpis(aggregate_totals(events, [*by, "event_date"]))


def compute_segment_kpis(
    events: DataFrame, dimensions: Sequence[str], total: bool = False
) -> DataFrame:
    """Compute the five daily metrics independently for each segment of the given dimensions."""
    return derive_kpis(aggregate_segment_totals(events, dimensions, total=total))


def unpivot_kpis(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the five daily metrics to long format, dropping nulls such as ``ctr`` on a day with no views."""
    unpivoted = unpivot_metrics(kpis, [*by, "event_date"], DAILY_METRICS)
    return unpivoted.where("value IS NOT NULL").select(
        *by, "metric", "event_date", "value"
    )


def build_kpi_report(feed: DataFrame, run_date: date, days: int = 7) -> DataFrame:
    """Return DAU, likes, views and CTR for each of the last ``days`` complete days."""
    return daily_kpis(to_feed_events(filter_last_days(feed, run_date, days))).drop(
        "actions_per_user"
    )


def build_daily_digest(feed: DataFrame, run_date: date) -> DataFrame:
    """Return the previous day's KPIs with a formatted ``message``, or no rows if that day had no feed events."""
    message = format_message(
        "Feed yesterday\nDAU: %s\nLikes: %s\nViews: %s\nCTR: %s",
        col("dau"),
        col("likes"),
        col("views"),
        format_decimal("ctr", 3),
    )
    return (
        build_kpi_report(feed, run_date, days=1)
        .withColumn("ctr", ctr(digits=3))
        .withColumn("message", message)
    )


def explode_scopes(events: DataFrame, today: date) -> DataFrame:
    """Explode rows by ``scope``: ``all_time`` for every row, plus ``last_day`` for rows dated ``today``."""
    scopes = when(col("event_date") == today, lit(list(SCOPES))).otherwise(
        lit(list(SCOPES[:1]))
    )
    return events.withColumn("scope", explode(scopes))


def derive_overview(scope_totals: DataFrame) -> DataFrame:
    """Derive users, likes, views and CTR from aggregated totals, keeping the grouping columns."""
    return scope_totals.select(
        *get_grouping_columns(scope_totals),
        "users",
        "likes",
        "views",
        ctr().alias("ctr"),
    )


def compute_feed_overview(feed: DataFrame, now: datetime) -> DataFrame:
    """Compute users, likes, views and CTR as of ``now``, with one row for all time and one for the current day."""
    events = explode_scopes(
        to_feed_events(filter_time_range(feed, end=now)), as_utc(now).date()
    )
    scopes = feed.sparkSession.tvf.explode(lit(list(SCOPES))).toDF("scope")
    return derive_overview(aggregate_totals(events, ["scope"], expected=scopes))


def derive_overlap(app_totals: DataFrame) -> DataFrame:
    """Derive feed-only, messenger-only, overlapping and total user counts from aggregated totals."""
    return app_totals.selectExpr(
        *get_grouping_columns(app_totals),
        "users - messenger_users AS feed_only",
        "users - feed_users AS messenger_only",
        "feed_users + messenger_users - users AS both_products",
        "users AS total_users",
    )


def compute_audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the daily users of the feed only, the messenger only, and both products."""
    return derive_overlap(
        aggregate_totals(union_app_events(feed, messages), ["event_date"])
    )


def compute_combined_dau(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute app-wide and per-product DAU. Users of both products count once in the app-wide DAU."""
    return aggregate_totals(
        union_app_events(feed, messages), ["event_date"]
    ).selectExpr(
        "event_date",
        "users AS dau",
        "feed_users AS feed_dau",
        "messenger_users AS messenger_dau",
    )
