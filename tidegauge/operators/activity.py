"""Daily per-user activity aggregates for the feed and the messenger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    row_number,
    when,
)

from tidegauge.operators.events import to_feed_events, to_message_events
from tidegauge.operators.frames import sum_by, union_all

USER_DAY_KEY = ("event_date", "user_id")
PROFILE_COLUMNS = ("gender", "age", "os")
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
MEASURES = ("views", "likes", *MESSAGE_MEASURES)
MESSAGE_PAIR_KEY = (*USER_DAY_KEY, "receiver_id")
OWN_ACTIVITY_COLUMNS = (*USER_DAY_KEY, *PROFILE_COLUMNS, "time", "views", "likes")


def aggregate_user_feed_activity(feed: DataFrame) -> DataFrame:
    """Sum likes and views by day, user and the profile attributes recorded on each event."""
    return sum_by(
        to_feed_events(feed), [*USER_DAY_KEY, "gender", "os", "age"], ["likes", "views"]
    )


def messages_sent(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count messages with a non-null receiver, and distinct receivers, per day and sender."""
    return (
        to_message_events(messages)
        .groupBy(*USER_DAY_KEY, *by)
        .agg(
            count("receiver_id").alias("messages_sent"),
            count_distinct("receiver_id").alias("users_sent"),
        )
    )


def count_messages_received(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count messages and distinct senders per day and receiver. The receiver is returned as ``user_id``."""
    return (
        to_message_events(messages.where("receiver_id IS NOT NULL"))
        .groupBy("event_date", "receiver_id", *by)
        .agg(
            count("*").alias("messages_received"),
            count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )


def explode_message_pairs(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode the ``messages`` and ``pairs`` counts per day, sender and receiver into a sender row and a receiver row.

    This turns the distinct contact count into a plain sum, so an account with many senders does not become a hot key.
    The columns in ``keep`` are copied to both rows.
    """
    return pairs.selectExpr(
        "event_date",
        *keep,
        f"""stack(2,
            user_id, if(receiver_id IS NULL, 0L, messages), if(receiver_id IS NULL, 0L, pairs), 0L, 0L,
            receiver_id, 0L, 0L, messages, pairs
        ) AS (user_id, {", ".join(MESSAGE_MEASURES)})""",
    ).where("user_id IS NOT NULL")


def aggregate_user_message_activity(messages: DataFrame) -> DataFrame:
    """Count sent and received messages, and distinct contacts in each direction, per day and user."""
    pairs = sum_by(
        to_message_events(messages), MESSAGE_PAIR_KEY, ["messages"]
    ).selectExpr("*", "1L AS pairs")
    return sum_by(explode_message_pairs(pairs), USER_DAY_KEY, MESSAGE_MEASURES)


def _build_partial_message_activity(messages: DataFrame) -> DataFrame:
    """Build partial user-day aggregates in a single scan: counts per sender-receiver pair, and sender profiles."""
    grouped = to_message_events(messages).groupingSets(
        [MESSAGE_PAIR_KEY, (*USER_DAY_KEY, *PROFILE_COLUMNS)],
        *MESSAGE_PAIR_KEY,
        *PROFILE_COLUMNS,
    )
    # Profile rows have no receiver, so they add no counts. Pair rows have no time, so they never set the profile.
    latest_time = when(grouping("receiver_id") == 1, F.max("time"))
    aggregated_df = grouped.agg(
        count("*").alias("messages"), latest_time.alias("time")
    ).selectExpr("*", "1L AS pairs")
    return explode_message_pairs(aggregated_df, keep=[*PROFILE_COLUMNS, "time"])


def merge_user_days(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per user-day, with summed measures and the latest profile by ``time``."""
    profile_totals = parts.groupBy(*USER_DAY_KEY, *PROFILE_COLUMNS).agg(
        F.max("time").alias("time"),
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES),
    )
    recency_window = Window.partitionBy("user_id", "event_date").orderBy(
        *map(desc, ("time", *PROFILE_COLUMNS))
    )
    day_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_totals = {name: F.sum(name).over(day_window) for name in MEASURES}
    return (
        profile_totals.withColumns(
            {**day_totals, "recency": row_number().over(recency_window)}
        )
        .where("recency = 1")
        .drop("recency")
    )


def user_daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per day and user who was active or received a message, with a profile and the six measures.

    The profile comes from the latest event the user generated, with ties broken by the greatest gender, age and os.
    It is null for users who only received messages.
    """
    return merge_user_days(
        union_all(
            [
                to_feed_events(feed).select(*OWN_ACTIVITY_COLUMNS),
                _build_partial_message_activity(messages),
            ]
        )
    ).drop("time")


def legacy_user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute user activity with the legacy counting rules, to reconcile tables that were loaded under them.

    Those rules group received messages by the *sender's* profile and duplicate a user's other measures once per
    group. They keep only users with the same complete profile in both products. This join fan-out is reproduced
    with a multiplier, so no rows are duplicated.
    """
    received_totals = (
        count_messages_received(messages, PROFILE_COLUMNS)
        .groupBy(*USER_DAY_KEY)
        .agg(
            count("*").alias("repeats"),
            F.sum("messages_received").alias("messages_received"),
            F.sum("users_received").alias("users_received"),
        )
    )
    return (
        messages_sent(messages, PROFILE_COLUMNS)
        .join(aggregate_user_feed_activity(feed), [*USER_DAY_KEY, *PROFILE_COLUMNS])
        .join(received_totals, list(USER_DAY_KEY), "left")
        .selectExpr(
            *USER_DAY_KEY,
            *PROFILE_COLUMNS,
            *(
                f"{name} * coalesce(repeats, 1) AS {name}"
                for name in ("views", "likes", "messages_sent", "users_sent")
            ),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("messages_received", "users_received")
            ),
        )
    )
