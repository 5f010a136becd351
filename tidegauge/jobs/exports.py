"""Ingestion job for text exports of the feed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidegauge.functions.clock import event_date
from tidegauge.operators.frames import union_all
from tidegauge.session import materialize, run_concurrently
from tidegauge.sources.exports import (
    EXPORT_FIELDS,
    parse_export_lines,
    scan_export_lines,
)
from tidegauge.sources.partitioned import DatePartitionedTable, ParquetTable
from tidegauge.sources.readers import Source

_LINE_KEY = ("file_name", "line_id")


def ingest_exports(
    spark: SparkSession, exports: Source, target: str, quarantine: str
) -> DataFrame:
    """Write valid export lines as typed rows partitioned by date, and invalid ones to ``quarantine`` with a reason.

    ``exports`` is a table of lines or, with the ``text`` format, a directory of files. Previously ingested lines are
    skipped. Returns the file name, line ID and status of every stored line, plus the parsed fields of valid ones.
    """
    field_names = [field.name for field in EXPORT_FIELDS]
    is_valid = col("status") == "ok"
    parsed = parse_export_lines(scan_export_lines(spark, exports))
    lines = materialize(parsed.withColumn("raw_line", when(~is_valid, col("raw_line"))))
    valid_rows = lines.where(is_valid).select(
        *_LINE_KEY, *field_names, event_date().alias("event_date")
    )
    invalid_rows = lines.where(~is_valid).select(*_LINE_KEY, "raw_line", "status")
    target_table = DatePartitionedTable(spark, target, valid_rows.schema)
    quarantine_table = ParquetTable(spark, quarantine, invalid_rows.schema)
    run_concurrently(
        spark,
        lambda: target_table.append_missing(valid_rows, _LINE_KEY),
        lambda: quarantine_table.append_missing(invalid_rows, _LINE_KEY),
    )
    stored_rows = union_all(
        [target_table.read().withColumn("status", lit("ok")), quarantine_table.read()]
    )
    return stored_rows.select(*_LINE_KEY, "status", *field_names)
