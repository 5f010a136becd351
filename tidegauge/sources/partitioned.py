"""Parquet tables that are loaded incrementally by overwriting partitions or appending new rows."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tidegauge.sources.folders import Location
from tidegauge.sources.names import validate_table_name
from tidegauge.sources.readers import load_unless_empty
from tidegauge.sources.schemas import SchemaError, check_schema

_DAY_PREFIX = "event_date="


def _parse_partition_date(partition_name: str) -> date:
    return date.fromisoformat(partition_name.removeprefix(_DAY_PREFIX))


def collect_event_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``event_date`` values. One row per date is small enough to collect to the driver."""
    return sorted(day for (day,) in df.select("event_date").distinct().collect())


class ParquetTable:
    """A plain Parquet directory with a declared schema and idempotent writes.

    The constructor creates the directory if needed, and raises ``SchemaError`` if the stored columns or types differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        if self.location.exists():
            self._check_stored_columns()
        else:
            self.location.make_folder()

    def read(self) -> DataFrame:
        """Read the entire table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location.path)
            .select(self.schema.names)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.location.path} has no partitions to replace")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table. Existing rows are never updated."""
        new_df = df.join(self._stored_beside(df), list(key_cols), "left_anti")
        writer = self._writer(new_df.hint("rebalance", *self.partition_by))
        # Hadoop commits all pending files under an attempt ID, so reusing one would also commit a killed job's output.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).mode("append").save()

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys could match a row in ``df``."""
        return self.read()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        check_schema(df.schema, self.schema, f"rows for {self.location.path}")
        writer = (
            df.select(self.schema.names)
            .write.format("parquet")
            .option("path", self.location.path)
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _check_stored_columns(self) -> None:
        """Validate the schema of the last partition only, to avoid listing all files of a large table."""
        entries = [
            name for name in self.location.names() if not name.startswith(("_", "."))
        ]
        if not entries:
            return
        if self.partition_by and not all(
            name.startswith(f"{self.partition_by[0]}=") for name in entries
        ):
            raise SchemaError(
                f"{self.location.path}: not partitioned by {self.partition_by[0]}"
            )
        reader = self.spark.read.format("parquet").option(
            "basePath", self.location.path
        )
        stored_df = load_unless_empty(reader, (self.location / entries[-1]).path)
        if stored_df is None:
            return
        check_schema(stored_df.schema, self.schema, self.location.path)
        if unexpected_cols := [
            name for name in stored_df.columns if name not in self.schema.names
        ]:
            raise SchemaError(
                f"{self.location.path}: unexpected columns {', '.join(unexpected_cols)}"
            )


class DatePartitionedTable(ParquetTable):
    """A table partitioned by ``event_date`` and optionally subpartitioned by the ``then_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        then_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, ["event_date", *then_by])

    def day_folder(self, day: date) -> Location:
        """Return the partition directory for a date."""
        return self.location / f"{_DAY_PREFIX}{day}"

    def stored_days(self) -> list[date]:
        """Return the sorted dates that have a partition directory."""
        return [
            _parse_partition_date(name)
            for name in self.location.names()
            if name.startswith(_DAY_PREFIX)
        ]

    def mark_days(self, dates: Iterable[date], marker: str) -> None:
        """Create a marker file in each date's partition, skipping dates that have no partition."""
        for day in set(dates).intersection(self.stored_days()):
            (self.day_folder(day) / marker).touch()

    def days_marked(self, marker: str) -> set[date]:
        """Return the dates whose partition contains the marker file."""
        return {
            _parse_partition_date(path.split("/")[-2])
            for path in self.location.glob(f"{_DAY_PREFIX}*/{marker}")
        }

    def read_days(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates without listing files in other partitions."""
        partition_paths = [
            self.day_folder(day).path
            for day in sorted(set(dates) & set(self.stored_days()))
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*partition_paths).select(self.schema.names)

    def register(self, name: str) -> None:
        """Sync a catalog table's partitions with those in storage, creating the table if it does not exist."""
        if not self.spark.catalog.tableExists(validate_table_name(name)):
            writer = self._writer(self.read_days([])).option(
                "path", self.location.full_path
            )
            writer.mode("append").saveAsTable(name)
        catalog_dates = {
            _parse_partition_date(partition)
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        stored_dates = set(self.stored_days())
        if partition_specs := " ".join(
            f"PARTITION (event_date = '{day}')" for day in stored_dates - catalog_dates
        ):
            self.spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")
        for day in catalog_dates - stored_dates:
            # Dropping a managed table's partition deletes its files, so point it at a placeholder location first.
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION (event_date = '{day}') SET LOCATION '_no_rows'"
            )
            self.spark.sql(f"ALTER TABLE {name} DROP PARTITION (event_date = '{day}')")
        self.spark.catalog.refreshTable(name)

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        return self.read_days(collect_event_dates(df) if self.stored_days() else [])
