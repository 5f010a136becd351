"""Catalog table registration and query result export for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.slice_table import SliceTable
from tidegauge.sources import schemas
from tidegauge.sources.names import validate_table_name, register_log_table
from tidegauge.sources.readers import Source
from tidegauge.sources.snapshots import SnapshotStore


def export_sql(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    feed_table: str,
    messages_table: str,
    slice_table: str,
    statement: str,
    output: str,
) -> DataFrame:
    """Register both logs and the slice table in the catalog, run a SQL statement and publish its full ``result``.

    The logs are not copied, and the slice table is created if it does not exist. Returns the stored result, which
    is overwritten on each run.
    """
    register_log_table(spark, feed_table, feed, schemas.FEED)
    register_log_table(spark, messages_table, messages, schemas.MESSAGES)
    SliceTable(spark, validate_table_name(slice_table))
    return SnapshotStore(spark, output).replace("result", spark.sql(statement))
