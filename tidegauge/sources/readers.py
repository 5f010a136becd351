"""Batch and streaming readers that validate every input against its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from tidegauge.sources import schemas
from tidegauge.sources.folders import Location

# CSV is untyped, so validate the header against the schema and fail fast on malformed values.
_STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Source:
    """Location and reader configuration for a source table.

    Attributes:
        location: A path, or a table name for the ``table`` (Spark catalog) and ``jdbc`` formats.
        format: ``csv``, ``table``, or any Spark format that stores column types.
        options: Reader options, including connection settings. Excluded from ``repr``.
        renames: Mapping from stored to declared column names, where they differ.
        partitioned_by_day: Whether the log is partitioned by ``event_date``, the UTC date of ``time``.
            Enables partition pruning for time filters.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    renames: Mapping[str, str] = field(default_factory=dict)
    partitioned_by_day: bool = False


def scan(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read the declared columns of a table. Raises ``SchemaError`` if one is missing or has an incompatible type."""
    return _conform_to_schema(_load(spark, source, schema), source, schema)


def scan_any(spark: SparkSession, source: Source) -> DataFrame:
    """Read all columns of a table without schema validation, for ad hoc analysis."""
    return _load(spark, source).withColumnsRenamed(dict(source.renames))


def scan_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed log."""
    return scan(spark, source, schemas.FEED)


def scan_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the message log."""
    return scan(spark, source, schemas.MESSAGES)


def scan_logs(
    spark: SparkSession, feed: Source, messages: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs."""
    return scan_feed(spark, feed), scan_messages(spark, messages)


def scan_stream(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read a table as a file stream, validating the schema of any existing files first."""
    stored_schema = _load(spark, source, schema).schema
    location = Location(spark, source.location)
    path = location.path
    if location.is_file():
        # File streams require a directory or a glob, so express a single file as a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    df = (
        spark.readStream.format(source.format)
        .options(**_get_reader_options(source))
        .schema(stored_schema)
        .load(path)
    )
    return _conform_to_schema(df, source, schema)


def load_unless_empty(reader: DataFrameReader, path: str) -> DataFrame | None:
    """Load files using their stored schema, or return None if the directory has no files yet."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _get_reader_options(source: Source) -> dict[str, str]:
    return {**(_STRICT_CSV_OPTIONS if source.format == "csv" else {}), **source.options}


def _load(
    spark: SparkSession, source: Source, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read.options(**_get_reader_options(source))
    if source.format == "table":
        return reader.table(source.location)
    if source.format == "jdbc":
        return reader.format("jdbc").option("dbtable", source.location).load()
    reader = reader.format(source.format)
    if schema is None:
        return reader.load(source.location)
    stored_df = (
        None if source.format == "csv" else load_unless_empty(reader, source.location)
    )
    return (
        reader.schema(_get_stored_schema(schema, source)).load(source.location)
        if stored_df is None
        else stored_df
    )


def _get_declared_schema(schema: StructType, source: Source) -> StructType:
    partition_fields = (
        [StructField("event_date", schemas.DATE)] if source.partitioned_by_day else []
    )
    return StructType([*schema, *partition_fields])


def _get_stored_schema(schema: StructType, source: Source) -> StructType:
    stored_names = {declared: stored for stored, declared in source.renames.items()}
    return schemas.columns(
        **{
            stored_names.get(column.name, column.name): column.dataType
            for column in _get_declared_schema(schema, source)
        }
    )


def _conform_to_schema(df: DataFrame, source: Source, schema: StructType) -> DataFrame:
    if source.renames:
        df = df.withColumnsRenamed(dict(source.renames))
    actual_schema = df.schema
    expected_schema = _get_declared_schema(schema, source)
    schemas.check_schema(actual_schema, expected_schema, source.location)
    if actual_schema == expected_schema:
        return df
    return df.select(
        *(
            _upcast_column(column, actual_schema[column.name].dataType)
            for column in expected_schema
        )
    )


def _upcast_column(column: StructField, stored_type: DataType) -> Column:
    if isinstance(stored_type, TimestampNTZType):
        epoch_micros_sql = f"({column.name} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
        return timestamp_micros(expr(epoch_micros_sql)).alias(column.name)
    return col(column.name).cast(column.dataType)
