"""Compute the six monitored metrics per 15-minute bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidegauge.functions.clock import time_bucket
from tidegauge.functions.ratios import ctr
from tidegauge.operators.events import (
    union_app_events,
    get_grouping_columns,
    aggregate_totals,
)
from tidegauge.operators.filters import filter_closed_buckets
from tidegauge.operators.series import build_bucket_spine, unpivot_metrics
from tidegauge.periods import TimeBuckets

MONITORED_COUNTS = ("feed_users", "messenger_users", "likes", "views", "messages")
MONITORED_METRICS = (*MONITORED_COUNTS, "ctr")


def derive_monitored_metrics(app_totals: DataFrame) -> DataFrame:
    """Select the grouping columns and six monitored metrics from aggregated totals, rounding CTR to three decimals."""
    return app_totals.select(
        *get_grouping_columns(app_totals), *MONITORED_COUNTS, ctr(digits=3).alias("ctr")
    )


def compute_intraday_metrics(
    feed: DataFrame, messages: DataFrame, buckets: TimeBuckets, legacy: bool = False
) -> DataFrame:
    """Return one row per bucket, keyed by its start ``ts``. Missing counts are zero-filled so outages are visible.

    ``legacy`` keeps only the buckets in which both logs have rows, which hides outages.
    """
    events = union_app_events(
        filter_closed_buckets(feed, buckets), filter_closed_buckets(messages, buckets)
    )
    bucketed = events.withColumn("ts", time_bucket(minutes=buckets.minutes))
    metrics = derive_monitored_metrics(
        aggregate_totals(
            bucketed, ["ts"], expected=build_bucket_spine(feed.sparkSession, buckets)
        )
    )
    return (
        metrics.where("feed_users > 0 AND messenger_users > 0") if legacy else metrics
    )


def build_intraday_series(
    feed: DataFrame, messages: DataFrame, buckets: TimeBuckets, legacy: bool = False
) -> DataFrame:
    """Return the output of ``compute_intraday_metrics`` in long format: ``ts``, ``metric`` and ``value``."""
    return unpivot_metrics(
        compute_intraday_metrics(feed, messages, buckets, legacy),
        ["ts"],
        MONITORED_METRICS,
    )
