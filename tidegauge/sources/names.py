"""Spark catalog helpers. Tables registered here are external, so dropping them never deletes data files."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidegauge.sources.folders import Location
from tidegauge.sources.readers import Source, scan


def is_table_name(target: str) -> bool:
    """Return whether ``target`` is a table name, such as ``slices`` or ``reports.slices``, rather than a path."""
    return re.fullmatch(r"\w+(\.\w+)*", str(target), re.ASCII) is not None


def validate_table_name(name: str) -> str:
    """Return ``name`` unchanged, or raise ``ValueError`` if it is not safe to interpolate into SQL."""
    if not is_table_name(name):
        raise ValueError(f"{name!r} is not a table name")
    return name


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a catalog table's storage location, or its default location if the table does not exist."""
    if spark.catalog.tableExists(validate_table_name(name)):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        return {row.col_name: row.data_type for row in details}["Location"]
    database, _, table = name.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table.lower()}"


def register_log_table(
    spark: SparkSession, name: str, source: Source, schema: StructType
) -> None:
    """Register or refresh an external table over a log. Raises ``ValueError`` if it exists at another location."""
    if source.renames or source.format in ("csv", "jdbc", "table"):
        raise ValueError(
            f"only files that store the declared columns can be named; land {source.location} first"
        )
    scan(spark, source, schema)
    if not spark.catalog.tableExists(validate_table_name(name)):
        path = Location(spark, source.location).full_path
        spark.catalog.createTable(name, path, source.format, **source.options)
    elif not Location(spark, get_table_location(spark, name)).same_as(
        Location(spark, source.location)
    ):
        raise ValueError(f"the table {name} exists, but not at {source.location}")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
