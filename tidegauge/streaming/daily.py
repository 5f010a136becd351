"""Streaming daily aggregates that accept arbitrarily late data.

Exact distinct counts require tracking every user for every day, and any day may still receive late events. Spark's
state store would grow without bound, so this state is kept in an ``AggregateStore``. Each micro-batch looks up only its
own user-days and adds the delta between their old and new rows to the daily totals. No day is ever recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidegauge.jobs.slice_table import SliceTable
from tidegauge.operators.activity import (
    OWN_ACTIVITY_COLUMNS,
    MESSAGE_PAIR_KEY,
    PROFILE_COLUMNS,
    USER_DAY_KEY,
    explode_message_pairs,
    merge_user_days,
)
from tidegauge.operators.events import union_app_events, to_feed_events
from tidegauge.operators.frames import union_all
from tidegauge.operators.kpis import derive_kpis
from tidegauge.operators.segments import explode_segments
from tidegauge.operators.slices import SLICE_KEY, SLICE_MEASURES
from tidegauge.sources import schemas
from tidegauge.sources.ledger import AggregateStore, AggregateSpec, to_signed_deltas
from tidegauge.sources.readers import Source, scan_stream
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.streaming.runner import start_aggregate_stream

_FEED_COUNTS = ("likes", "views", "actions")
_VISITS = AggregateSpec.of_sums("visits", USER_DAY_KEY, _FEED_COUNTS)
_DAYS = AggregateSpec.of_sums("days", ["event_date"], ["users", *_FEED_COUNTS])

_PAIRS = AggregateSpec.of_sums("pairs", MESSAGE_PAIR_KEY, ["messages"])
_USER_DAYS = AggregateSpec("user_days", USER_DAY_KEY, merge_user_days)
_SLICES = AggregateSpec.of_sums("slices", SLICE_KEY, [*SLICE_MEASURES, "users"])


def _read_updated_days(store: AggregateStore, spec: AggregateSpec) -> DataFrame:
    return store.read(spec).where(col("event_date").isin(store.last_days(spec)))


def follow_kpis(
    spark: SparkSession,
    feed: Source,
    target: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``daily_kpis`` table, correcting past days when late events arrive."""
    table = SnapshotStore(spark, target)

    def merge_batch(store: AggregateStore, batch_df: DataFrame) -> None:
        store.add(
            _DAYS, to_signed_deltas(store.add(_VISITS, batch_df), _FEED_COUNTS, "users")
        )

    def refresh_target(store: AggregateStore) -> None:
        table.upsert(
            "daily_kpis",
            derive_kpis(_read_updated_days(store, _DAYS)).drop("actions_per_user"),
            ["event_date"],
        )

    events = to_feed_events(scan_stream(spark, feed, schemas.FEED)).select(
        *USER_DAY_KEY, *_FEED_COUNTS
    )
    return start_aggregate_stream(
        events, [_VISITS, _DAYS], merge_batch, refresh_target, progress, every
    )


def follow_slices(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the slice table. A profile change reassigns all of the user's activity for that day."""
    table = SliceTable(spark, target)

    def merge_batch(store: AggregateStore, batch_df: DataFrame) -> None:
        pair_deltas = to_signed_deltas(
            store.add(_PAIRS, batch_df.where("receiver_id IS NOT NULL")),
            ["messages"],
            "pairs",
        )
        activity = union_all(
            [batch_df.select(*OWN_ACTIVITY_COLUMNS), explode_message_pairs(pair_deltas)]
        )
        store.add(
            _SLICES,
            explode_segments(
                to_signed_deltas(
                    store.add(_USER_DAYS, activity), SLICE_MEASURES, "users"
                ),
                PROFILE_COLUMNS,
            ),
        )

    def refresh_target(store: AggregateStore) -> None:
        table.replace_days(
            _read_updated_days(store, _SLICES).where("users > 0"),
            store.last_days(_SLICES),
        )

    events = union_app_events(
        scan_stream(spark, feed, schemas.FEED),
        scan_stream(spark, messages, schemas.MESSAGES),
    )
    projected_events = events.select(*OWN_ACTIVITY_COLUMNS, "receiver_id", "messages")
    return start_aggregate_stream(
        projected_events,
        [_PAIRS, _USER_DAYS, _SLICES],
        merge_batch,
        refresh_target,
        progress,
        every,
    )
