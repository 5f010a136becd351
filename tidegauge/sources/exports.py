"""Read and parse tab-separated exports of the feed log."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.types import StructField

from tidegauge.functions.text import parse_strict_integer, parse_strict_timestamp
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.readers import Source, scan

# Each line has the feed columns in schema order, excluding loaded_at. Fields are unquoted, and \N means null.
EXPORT_FIELDS = [field for field in schemas.FEED if field.name != "loaded_at"]
_NULL_FIELD = r"\N"


def scan_export_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read export lines from a table or, if the format is ``text``, from a directory of export files.

    Lines read from files are keyed by line number and ``file_name``, which holds the full path because exports in
    different directories often share a name. Large files are still read in parallel blocks: the line number is
    the position within the block plus the line count of all preceding blocks.
    """
    if source.format != "text":
        return scan(spark, source, schemas.EXPORT_LINES)
    block_key = ["file_name", "block"]
    options = {"lineSep": "\n", "recursiveFileLookup": "true", **source.options}
    raw_df = spark.read.options(**options).text(source.location)
    lines_df = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_key, (cumulative_line_count - col("last_serial")).alias("shift"))
    )
    return lines_df.join(offsets_df, block_key).selectExpr(
        "serial + shift AS line_id", "file_name", "raw_line"
    )


def _parse_field(text: Column, field: StructField) -> Column:
    if field.dataType == schemas.TEXT:
        return text
    return (
        parse_strict_timestamp(text)
        if field.dataType == schemas.TIME
        else parse_strict_integer(text, field.dataType)
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed feed columns and a ``status``. The columns are valid only if the status is ``ok``.

    Invalid lines get the first matching status of ``empty``, ``field_count``, ``header``, ``missing_key``,
    ``bad_number`` and ``bad_time``. Malformed lines never raise an error.
    """
    raw_fields = {
        field.name: nullif(get("fields", index), lit(_NULL_FIELD))
        for index, field in enumerate(EXPORT_FIELDS)
    }
    bad_number_conditions = (
        raw_fields[field.name].isNotNull() & isnull(field.name)
        for field in EXPORT_FIELDS
        if field.dataType in (schemas.INT, schemas.LONG)
    )
    status = (
        when(expr("coalesce(raw_line, '') = ''"), "empty")
        .when(size("fields") != len(EXPORT_FIELDS), "field_count")
        .when(raw_fields["user_id"] == "user_id", "header")
        .when(
            raw_fields["user_id"].isNull() | raw_fields["time"].isNull(), "missing_key"
        )
        .when(reduce(or_, bad_number_conditions), "bad_number")
        .when(isnull("time"), "bad_time")
        .otherwise("ok")
    )
    return (
        lines_df.withColumn("fields", split("raw_line", "\t"))
        .withColumns(
            {
                field.name: _parse_field(raw_fields[field.name], field)
                for field in EXPORT_FIELDS
            }
        )
        .withColumn("status", status)
        .drop("fields")
    )
