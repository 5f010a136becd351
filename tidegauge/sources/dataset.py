"""Readers for a dataset directory that stores the app's tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources import schemas
from tidegauge.sources.readers import Source, scan

TABLES = {
    "feed_actions": schemas.FEED,
    "message_actions": schemas.MESSAGES,
    "posts": schemas.POSTS,
    "feed_export": schemas.EXPORT_LINES,
    "slice_history": schemas.SLICES,
    "experiments": schemas.EXPERIMENTS,
    "campaigns": schemas.CAMPAIGNS,
    "campaign_countries": schemas.CAMPAIGN_COUNTRIES,
}


@dataclass(frozen=True)
class Dataset:
    """Resolves table names to sources in a dataset directory."""

    folder: str

    def source(self, table_name: str) -> Source:
        """Return the source for a table."""
        return Source(f"{str(self.folder).rstrip('/')}/{table_name}.parquet")

    @property
    def feed(self) -> Source:
        """The feed log source."""
        return self.source("feed_actions")

    @property
    def logs(self) -> tuple[Source, Source]:
        """The feed log and message log sources."""
        return self.feed, self.source("message_actions")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from ``folder`` with its declared schema."""
    return scan(spark, Dataset(folder).source(table_name), TABLES[table_name])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed log from ``folder``."""
    return read_table(spark, folder, "feed_actions")


def read_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and message log from ``folder``."""
    return read_feed(spark, folder), read_table(spark, folder, "message_actions")
