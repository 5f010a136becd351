"""Versioned snapshots for outputs that are replaced in full: reports, dashboards, models and small keyed tables."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from tidegauge.session import run_concurrently
from tidegauge.sources.folders import Location

_METADATA_FILE = "_notes.json"


class SnapshotStore:
    """A directory of numbered versions, each containing one or more Parquet tables.

    Each version is written to a new directory and committed by creating a marker of the same name in ``_published``.
    All of its tables therefore become visible atomically, and a failed write leaves the previous version
    current. Only one job may write to a store at a time.

    A long-running job deletes the versions it published once ``KEPT_VERSIONS`` newer ones exist.
    Versions from other runs are never deleted.
    """

    KEPT_VERSIONS = 10

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._markers = self._root / "_published"
        self._own_versions: deque[str] = deque()

    def versions(self) -> list[str]:
        """Return the directory names of the published versions, oldest first. Reads use only the latest."""
        return self._markers.names()

    def label(self) -> str | None:
        """Return the current version's label, or None if nothing has been published."""
        versions = self.versions()
        return versions[-1].split("_", 2)[2] if versions else None

    def notes(self) -> dict:
        """Return the current version's metadata, or an empty dict if there is no version or no metadata."""
        files = [
            self._root / version / _METADATA_FILE for version in self.versions()[-1:]
        ]
        return json.loads(files[0].read_bytes()) if files and files[0].exists() else {}

    def read(self, table: str) -> DataFrame:
        """Read a table from the current version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        return self._spark.read.parquet((self._root / versions[-1] / table).path)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        label: str = "run",
        notes: Mapping | None = None,
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently, commit them as a new version, and return the stored tables."""
        versions = self.versions()
        version_number = int(versions[-1].partition("_")[0]) + 1 if versions else 1
        version = f"{version_number:010d}_{uuid.uuid4().hex[:8]}_{label}"
        paths = {name: (self._root / version / name).path for name in tables}
        run_concurrently(
            self._spark,
            *(partial(df.write.parquet, paths[name]) for name, df in tables.items()),
        )
        if notes:
            (self._root / version / _METADATA_FILE).write_bytes(
                json.dumps(notes).encode()
            )
        (self._markers / version).touch()
        self._own_versions.append(version)
        if len(self._own_versions) > self.KEPT_VERSIONS:
            expired_version = self._own_versions.popleft()
            (self._markers / expired_version).remove()
            (self._root / expired_version).remove()
        return {
            name: self._spark.read.schema(tables[name].schema).parquet(paths[name])
            for name in tables
        }

    def replace(self, table: str, df: DataFrame, label: str = "run") -> DataFrame:
        """Publish a version containing only this table and return the stored table."""
        return self.publish({table: df}, label)[table]

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        keep_stored: bool = False,
    ) -> DataFrame:
        """Upsert ``df`` by key and publish the result. With ``keep_stored``, existing rows are kept on conflict."""
        if self.versions():
            df = (
                df.withColumn("_yields", lit(keep_stored))
                .unionByName(
                    self.read(table).withColumn("_yields", lit(not keep_stored))
                )
                .withColumn(
                    "_rank",
                    row_number().over(
                        Window.partitionBy(*key_columns).orderBy("_yields")
                    ),
                )
                .where("_rank = 1")
                .drop("_yields", "_rank")
            )
        return self.replace(table, df)
