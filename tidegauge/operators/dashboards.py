"""Tables for the feed, live and feed-and-messenger dashboards.

Distinct user counts are not additive, so every table has exact, precomputed rows for each filter value
(``dimension``, ``dimension_value``) and for the unfiltered view, ``('total', 'all')``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tidegauge.functions.clock import time_bucket
from tidegauge.operators.events import (
    COUNTER_COLUMNS,
    TOTAL_COLUMNS,
    union_app_events,
    get_grouping_columns,
)
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.frames import sum_by, union_all, with_zero_measures
from tidegauge.operators.intraday import derive_monitored_metrics
from tidegauge.operators.kpis import (
    derive_overlap,
    derive_overview,
    compute_segment_kpis,
)
from tidegauge.operators.segments import (
    SEGMENT_KEY,
    explode_segments,
    aggregate_segment_totals,
)
from tidegauge.operators.series import build_bucket_spine, unpivot_metrics
from tidegauge.periods import TimeBuckets, as_utc

# Messages have no source or country, so panels that include them have fewer filters.
APP_FILTERS = ("os", "gender")
FEED_FILTERS = (*APP_FILTERS, "source", "country")


def build_dashboard_base(
    feed: DataFrame, messages: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate both logs, as of ``now``, to the finest grain that any panel needs.

    The grain is user and day, or user and 15-minute bucket (``ts``) since yesterday. Rows loaded after ``now`` are
    excluded, so point-in-time results are reproducible.
    """
    buckets = TimeBuckets.since_yesterday(now)
    is_live = (col("time") >= buckets.start_of(buckets.first)) & (
        col("time") < buckets.start_of(buckets.last + 1)
    )
    events = union_app_events(
        filter_time_range(feed, end=now), filter_time_range(messages, end=now)
    )
    loaded_events = events.where(col("loaded_at") <= as_utc(now)).withColumn(
        "ts", when(is_live, time_bucket())
    )
    return sum_by(
        loaded_events, ["event_date", "ts", "user_id", *FEED_FILTERS], COUNTER_COLUMNS
    )


def _fill_missing_groups(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a zero-filled row for each group missing from ``totals``."""
    return sum_by(
        union_all([totals, with_zero_measures(groups, TOTAL_COLUMNS)]),
        get_grouping_columns(totals),
        TOTAL_COLUMNS,
    )


def get_users_by_filter(base: DataFrame) -> DataFrame:
    """Return feed users per filter value from ``build_dashboard_base`` output. The result may contain duplicates."""
    return explode_segments(
        base.where("feed_rows > 0").select("user_id", *FEED_FILTERS).distinct(),
        FEED_FILTERS,
        total=True,
    )


def build_daily_panels(base: DataFrame) -> dict[str, DataFrame]:
    """Build the daily panels from ``build_dashboard_base`` output. Each day is computed independently."""
    return {
        "feed_daily": compute_segment_kpis(
            base.where("feed_rows > 0"), FEED_FILTERS, total=True
        ),
        "product_overlap": derive_overlap(
            aggregate_segment_totals(base, APP_FILTERS, total=True)
        ),
    }


def build_headline_panel(
    feed_daily: DataFrame, audiences: DataFrame, now: datetime
) -> DataFrame:
    """Compute all-time and current-day users, likes, views and CTR, given all-time ``users`` per filter value.

    Filter values with no activity today are zero-filled.
    """
    counts = feed_daily.select(*SEGMENT_KEY, "likes", "views")
    today_kpis = feed_daily.where(
        col("event_date") == as_utc(now).date()
    ).withColumnRenamed("dau", "users")
    scopes = {
        "all_time": [counts, audiences],
        "last_day": [today_kpis, audiences.drop("users")],
    }
    scoped_dfs = (
        df.withColumn("scope", lit(scope))
        for scope, dfs in scopes.items()
        for df in dfs
    )
    return derive_overview(
        sum_by(
            union_all(scoped_dfs), [*SEGMENT_KEY, "scope"], ["users", "likes", "views"]
        ).fillna(0)
    )


def build_live_panel(base: DataFrame, now: datetime) -> DataFrame:
    """Compute monitored metrics per 15-minute bucket since yesterday, zero-filling empty buckets in the unfiltered view."""
    bucket_totals = aggregate_segment_totals(
        base.where("ts IS NOT NULL"), APP_FILTERS, ["ts"], total=True
    )
    bucket_spine = explode_segments(
        build_bucket_spine(base.sparkSession, TimeBuckets.since_yesterday(now)),
        [],
        total=True,
    )
    return derive_monitored_metrics(_fill_missing_groups(bucket_totals, bucket_spine))


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one long table for export or comparison, with one row per ``panel``, key and ``metric``."""

    def unpivot_panel(name: str, df: DataFrame) -> DataFrame:
        metrics = [
            column for column, dtype in df.dtypes if dtype in ("bigint", "double")
        ]
        keys = [column for column in df.columns if column not in metrics]
        return (
            unpivot_metrics(df, keys, metrics)
            .where("value IS NOT NULL")
            .withColumn("panel", lit(name))
        )

    unpivoted = union_all(unpivot_panel(name, df) for name, df in panels.items())
    return unpivoted.select(
        "panel", *unpivoted.drop("panel", "metric", "value").columns, "metric", "value"
    )
