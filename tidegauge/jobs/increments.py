"""Jobs that load logs incrementally, tracking progress with an arrival-time watermark.

Each run processes the rows that arrived since the previous run and before ``until``. Without ``until`` it processes all
available rows, but more may still appear with the latest arrival time. Rows with that timestamp are therefore stored
provisionally and reprocessed by the next run. If source writers can commit rows out of arrival-time order, set
``until`` to a timestamp that all writers have passed.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import StructType

from tidegauge.functions.clock import event_date
from tidegauge.operators.cohorts import merge_sightings, aggregate_user_sources
from tidegauge.periods import epoch_micros
from tidegauge.session import run_concurrently
from tidegauge.sources import schemas
from tidegauge.sources.ledger import AggregateStore, AggregateSpec
from tidegauge.sources.partitioned import DatePartitionedTable
from tidegauge.sources.readers import Source, scan_feed, scan_logs

USERS = AggregateSpec("users", ["user_id"], merge_sightings)


def _filter_by_arrival_time(
    log: DataFrame, start: int | None, end: int | None
) -> DataFrame:
    """Return the rows that arrived in ``[start, end)``, with both bounds in epoch microseconds."""
    if start is not None:
        log = log.where(f"loaded_at >= timestamp_micros({start:d})")
    return log if end is None else log.where(f"loaded_at < timestamp_micros({end:d})")


def _get_increment_end(
    log: DataFrame, start: int | None, until: datetime | None
) -> int | None:
    """Return the upper bound of the increment beginning at ``start``, or None if there is nothing to process.

    Without ``until`` this is the latest arrival time, whose rows remain provisional. It may equal ``start``.
    """
    if until is None:
        return (
            _filter_by_arrival_time(log, start, None)
            .agg(unix_micros(F.max("loaded_at")))
            .first()[0]
        )
    end = epoch_micros(until)
    return end if start is None or end > start else None


def land_log(log: DataFrame, target: str, until: datetime | None = None) -> None:
    """Copy one increment of a log into ``event_date=<day>/load=<number>`` partitions.

    The increment's upper bound is recorded before its rows are written, so a retry writes the same increment to the
    same partitions. Late-arriving rows are added to their date without rewriting it. Provisional rows are written to
    the next increment's partitions, which that increment overwrites when it reprocesses them.
    """
    schema = StructType(
        [
            *log.drop("event_date").schema,
            *schemas.columns(event_date=schemas.DATE, load=schemas.INT),
        ]
    )
    table = DatePartitionedTable(log.sparkSession, target, schema, then_by=["load"])
    started_dir = table.location / "_loads" / "begun"
    finished_dir = table.location / "_loads" / "finished"

    def write_increment(load_id: int, start: int | None, end: int) -> None:
        increment = _filter_by_arrival_time(log, start, end).withColumns(
            {"event_date": event_date(), "load": lit(load_id)}
        )
        # Rebalance to coalesce a date's few late rows into one file and split large dates across tasks.
        table.replace_partitions(increment.hint("rebalance", "event_date"))

    bounds = [None, *sorted(map(int, started_dir.names()))]
    if (end := _get_increment_end(log, bounds[-1], until)) not in (None, bounds[-1]):
        (started_dir / str(end)).touch()
        bounds.append(end)
    for load_id in range(len(finished_dir.names()) + 1, len(bounds)):
        write_increment(load_id, bounds[load_id - 1], bounds[load_id])
        (finished_dir / str(bounds[load_id])).touch()
    if until is None and end is not None:
        write_increment(len(bounds), end, end + 1)


def land_logs(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    until: datetime | None = None,
) -> None:
    """Copy new rows from both logs into ``target/feed`` and ``target/messages``, partitioned by date."""
    logs = scan_logs(spark, feed, messages)
    tasks = (
        partial(land_log, log, destination.location, until)
        for log, destination in zip(logs, get_landed_sources(target))
    )
    run_concurrently(spark, *tasks)


def get_landed_sources(target: str) -> tuple[Source, Source]:
    """Return the two tables written by ``land_logs`` as sources for downstream jobs."""
    return Source(f"{target}/feed", partitioned_by_day=True), Source(
        f"{target}/messages", partitioned_by_day=True
    )


def update_users(
    spark: SparkSession, feed: Source, target: str, until: datetime | None = None
) -> DataFrame:
    """Merge new feed rows into the table of each user's first and last visit, and return that table.

    Each load writes only the affected users to the aggregate store read by ``read_users``. They are committed
    atomically with the watermark, so no row is counted twice.
    """
    log = scan_feed(spark, feed)
    store = AggregateStore(spark, target)
    end = _get_increment_end(log, store.position, until)
    if end is None:
        return (
            merge_sightings(aggregate_user_sources(log.limit(0)))
            if store.position is None
            else store.read(USERS)
        )
    store.add(
        USERS, aggregate_user_sources(_filter_by_arrival_time(log, store.position, end))
    )
    store.set_provisional(
        USERS,
        aggregate_user_sources(
            _filter_by_arrival_time(log, end, end + 1)
            if until is None
            else log.limit(0)
        ),
    )
    store.commit(end, [USERS])
    return store.read(USERS)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read each user's first and last event time, first source and row count, as maintained by ``update_users``."""
    return AggregateStore(spark, folder).read(USERS)
