"""Shared streaming utilities: checkpointing, triggers and exactly-once micro-batch processing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegauge.sources.folders import Location
from tidegauge.sources.ledger import AggregateStore, AggregateSpec


def build_stream_writer(
    df: DataFrame, progress: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with its checkpoint location and trigger set. The caller configures the sink."""
    writer = df.writeStream.option("checkpointLocation", f"{progress}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_aggregate_stream(
    df: DataFrame,
    specs: Sequence[AggregateSpec],
    merge_batch: Callable[[AggregateStore, DataFrame], object],
    refresh_target: Callable[[AggregateStore], object],
    progress: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into an ``AggregateStore`` and refreshes the target from it.

    Replaying a committed batch only refreshes the target. Spark cannot prune columns across ``foreachBatch``, so
    ``df`` should contain only the required columns.
    """
    store = AggregateStore(df.sparkSession, f"{progress}/ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.position is None or batch_id > store.position:
            merge_batch(store, batch_df)
            store.commit(batch_id, specs)
        refresh_target(store)

    return build_stream_writer(df, progress, every).foreachBatch(process_batch).start()


def monitor_stream(
    spark: SparkSession, query: StreamingQuery, progress: str, poll_seconds: int = 5
) -> None:
    """Wait for a stream to terminate, logging and writing a marker for each batch in which the watermark dropped rows.

    The marker is an empty file, ``progress/dropped/batch=<number>,rows=<count>``. Rows are counted after aggregation
    by user and 15-minute window. Dropped rows indicate that ingestion of one log lagged far behind the other.
    """
    running = True
    while running:
        running = not query.awaitTermination(poll_seconds)
        for batch in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            marker = (
                Location(spark, progress)
                / "dropped"
                / f"batch={batch.batchId},rows={dropped_count}"
            )
            if dropped_count and not marker.exists():
                logging.getLogger(__name__).warning(
                    "the watermark dropped %d rows in batch %d",
                    dropped_count,
                    batch.batchId,
                )
                marker.touch()
