"""Conversion of log rows to additive counters, the common input to most analyses.

Counters can be summed at any grain and re-aggregated later, so pre-aggregation and incremental loads give
the same results as a single pass over the raw rows. These functions also accept streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegauge.functions.clock import event_date
from tidegauge.operators.frames import sum_by, union_all, with_zero_measures

# Counter increments per log row. Actions are matched exactly, and rows are not deduplicated.
_FEED_COUNTER_EXPRS = {
    "feed_rows": "1L",
    "likes": "if(action = 'like', 1L, 0L)",
    "views": "if(action = 'view', 1L, 0L)",
    "actions": "if(action IS NULL, 0L, 1L)",
    "messages": "0L",
}
_MESSAGE_COUNTER_EXPRS = {
    "feed_rows": "0L",
    "likes": "0L",
    "views": "0L",
    "actions": "0L",
    "messages": "1L",
}

# Audience membership flags for per-user aggregates. Receiving a message does not count as activity.
_AUDIENCE_FLAG_EXPRS = {
    "users": "1L",
    "feed_users": "if(feed_rows > 0, 1L, 0L)",
    "messenger_users": "if(messages > 0, 1L, 0L)",
}

COUNTER_COLUMNS = tuple(_FEED_COUNTER_EXPRS)
AUDIENCE_COLUMNS = tuple(_AUDIENCE_FLAG_EXPRS)
TOTAL_COLUMNS = (*AUDIENCE_COLUMNS, *COUNTER_COLUMNS)


def _with_counters(df: DataFrame, counter_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            "event_date": event_date(),
            **{name: expr(sql) for name, sql in counter_exprs.items()},
        }
    )


def to_feed_events(feed: DataFrame) -> DataFrame:
    """Add ``event_date`` and the counter columns to the feed log."""
    return _with_counters(feed, _FEED_COUNTER_EXPRS)


def to_message_events(messages: DataFrame) -> DataFrame:
    """Add ``event_date`` and the counter columns to the message log."""
    return _with_counters(messages, _MESSAGE_COUNTER_EXPRS)


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events to avoid a join between the two logs."""
    return union_all([to_feed_events(feed), to_message_events(messages)])


def with_audience_flags(per_user: DataFrame) -> DataFrame:
    """Add a 0/1 membership flag for each audience to per-user counter rows."""
    return per_user.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _AUDIENCE_FLAG_EXPRS.items())
    )


def aggregate_totals(
    events: DataFrame, by: Sequence[str], expected: DataFrame | None = None
) -> DataFrame:
    """Compute exact distinct user counts and counter totals per group, zero-filling ``expected`` groups with no rows.

    Aggregating per user first turns distinct counts into plain sums, which streaming queries also support.
    """
    per_user = with_audience_flags(sum_by(events, [*by, "user_id"], COUNTER_COLUMNS))
    if expected is not None:
        per_user = union_all([per_user, with_zero_measures(expected, TOTAL_COLUMNS)])
    return sum_by(per_user, by, TOTAL_COLUMNS)


def get_grouping_columns(totals: DataFrame) -> list[str]:
    """Return the grouping columns of an ``aggregate_totals`` result."""
    return [name for name in totals.columns if name not in TOTAL_COLUMNS]
