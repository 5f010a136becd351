"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.sources import schemas
from tidegauge.sources.dataset import TABLES
from tidegauge.sources.readers import Source


def parse_utc(timestamp: str | datetime) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp. Datetimes are returned unchanged."""
    return (
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        if isinstance(timestamp, str)
        else timestamp
    )


def feed_row(
    user_id: int,
    time: str | datetime,
    action: str | None = "view",
    delay: float = 0,
    **extra_columns,
) -> dict:
    """Build a feed row loaded ``delay`` seconds after its event time. Omitted columns are null."""
    loaded_at = parse_utc(time) + timedelta(seconds=delay)
    return {
        "user_id": user_id,
        "time": parse_utc(time),
        "action": action,
        "loaded_at": loaded_at,
        **extra_columns,
    }


def message_row(
    user_id: int,
    receiver_id: int | None,
    time: str | datetime,
    delay: float = 0,
    **extra_columns,
) -> dict:
    """Build a message row loaded ``delay`` seconds after it was sent. Omitted columns are null."""
    loaded_at = parse_utc(time) + timedelta(seconds=delay)
    return {
        "user_id": user_id,
        "receiver_id": receiver_id,
        "time": parse_utc(time),
        "loaded_at": loaded_at,
        **extra_columns,
    }


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[dict | tuple], schema: StructType) -> Source:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return Source(str(path))


def write_logs(
    folder: Path, feed: Iterable[dict], messages: Iterable[dict] = ()
) -> tuple[Source, Source]:
    """Write the feed and message logs to ``folder`` as Parquet files."""
    return (
        write_table(folder / "feed_actions.parquet", feed, schemas.FEED),
        write_table(folder / "message_actions.parquet", messages, schemas.MESSAGES),
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dicts with UTC timestamps, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def query_duckdb(folder: str | Path, statement: str) -> list[dict]:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement)).to_pylist()


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[dict[int, list[dict]]]:
    """Capture task metrics by stage ID. The yielded dict is populated on exit from an event log in ``folder``."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics_by_stage = {}
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args)
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics_by_stage
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            metrics_by_stage.setdefault(event["Stage ID"], []).append(
                event["Task Metrics"]
            )


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the shuffle records written by each stage run in the ``with`` block; see ``task_metrics``."""
    counts_by_stage = Counter()
    with task_metrics(spark, folder) as metrics_by_stage:
        yield counts_by_stage
    for stage_id, tasks in metrics_by_stage.items():
        counts_by_stage[stage_id] = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )


def _normalize_value(value: object) -> object:
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: DataFrame | Sequence[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        collect_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__)

    def normalize_and_sort(rows: Sequence[dict]) -> list[list]:
        values = ([_normalize_value(row[name]) for name in columns] for row in rows)
        return sorted(
            values, key=lambda row: [(value is not None, value) for value in row]
        )

    for left, right in zip(normalize_and_sort(actual), normalize_and_sort(expected)):
        assert all(
            map(_values_match, left, right)
        ), f"{dict(zip(columns, left))} != {dict(zip(columns, right))}"
