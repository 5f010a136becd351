"""Spark session helpers for corpus operators: ship code to workers, limit batch sizes and clean up shuffle files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tidegauge.session import materialize, new_scratch_path
from tidegauge.sources.folders import Location

# Processing a batch of text takes about twenty times its size in worker memory.
BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_EXCLUDED_RULES_CONF = "spark.sql.adaptive.optimizer.excludedRules"
# This rule short-circuits a query when one side of a join is empty, leaving the other side's stages running.
_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers once per SparkContext, and set the Arrow batch size limit if unset."""
    with _lock:
        if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
            spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
        if spark.sparkContext not in _prepared_contexts:
            archive = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
            archive.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(archive.uri)
            _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If several threads set the same value, only the first restores the old one."""
    with _lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            if previous_value is None:
                spark.conf.unset(name)
            elif previous_value != value:
                spark.conf.set(name, previous_value)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and let Spark clean up its upstream shuffle files immediately.

    Otherwise, every shuffle in a multi-step job stays on disk until the JVM runs garbage collection. Waits for all
    stages to finish, because a fetch failure in one would make Spark invalidate all shuffle files on that executor.
    """
    spark = df.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        # A DataFrame captures this config when it is created.
        df = df.select("*")
    excluded_rules = {
        *filter(None, (spark.conf.get(_EXCLUDED_RULES_CONF, None) or "").split(",")),
        _EMPTY_RELATION_RULE,
    }
    with _temporary_conf(spark, _EXCLUDED_RULES_CONF, ",".join(sorted(excluded_rules))):
        return materialize(df)
