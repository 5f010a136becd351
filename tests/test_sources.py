"""Tests for source readers, table storage and SQL templates."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import TimestampNTZType

from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_row,
    create_df,
    message_row,
    collect_records,
    write_logs,
    write_table,
)
from tidegauge.jobs.reports import run_sql
from tidegauge.session import new_scratch_path, get_shared_dir
from tidegauge.sources import schemas
from tidegauge.sources.partitioned import DatePartitionedTable, ParquetTable
from tidegauge.sources.readers import (
    Source,
    scan,
    scan_feed,
    scan_messages,
    scan_stream,
)
from tidegauge.sources.schemas import SchemaError
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.sources.templates import UnboundPlaceholder

COUNTS_SCHEMA = schemas.columns(
    event_date=schemas.DATE, name=schemas.TEXT, total=schemas.LONG
)
FIRST, SECOND = date(2023, 7, 1), date(2023, 7, 2)


@pytest.mark.parametrize("read", [scan, scan_stream])
def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path, read):
    source = write_table(
        tmp_path / "log.parquet", [("7",)], schemas.columns(user_id=schemas.TEXT)
    )
    with pytest.raises(
        SchemaError,
        match="user_id is string, expected bigint; column receiver_id is missing",
    ):
        read(spark, source, schemas.MESSAGES)


def test_scan_upcasts_and_renames_columns_losslessly(spark, tmp_path):
    source_schema = schemas.columns(
        extra=schemas.TEXT, who=schemas.INT, time=TimestampNTZType()
    )
    path = write_table(
        tmp_path / "log.parquet",
        [("x", 7, datetime(2023, 3, 12, 2, 30))],
        source_schema,
    ).location
    expected_schema = schemas.columns(time=schemas.TIME, user_id=schemas.LONG)
    df = scan(spark, Source(path, renames={"who": "user_id"}), expected_schema)
    assert df.dtypes == [("time", "timestamp"), ("user_id", "bigint")]
    assert collect_records(df) == [
        {"time": parse_utc("2023-03-12 02:30:00"), "user_id": 7}
    ]


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_non_parquet_formats_round_trip(spark, tmp_path, file_format):
    rows = [
        message_row(1, None, "2023-07-01 23:59:59", 5, os="a,b"),
        message_row(2**62, 1, "2023-07-02", age=3),
    ]
    messages = create_df(spark, rows, schemas.MESSAGES)
    messages.write.format(file_format).option("header", True).save(
        str(tmp_path / "log")
    )
    assert_same_rows(
        scan_messages(spark, Source(str(tmp_path / "log"), file_format)), messages
    )


def test_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("event_date,total,name\n2023-07-01,1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan(spark, Source(str(tmp_path), "csv"), COUNTS_SCHEMA).collect()


def test_options_are_passed_to_reader_and_hidden_from_repr(spark, tmp_path):
    write_logs(tmp_path, [feed_row(1, "2023-07-01")], [message_row(2, 1, "2023-07-01")])
    # Dummy password, used only in this test.
    source = Source(
        str(tmp_path), options={"pathGlobFilter": "feed*", "password": "made-up"}
    )
    assert scan_feed(spark, source).count() == 1
    assert "made-up" not in repr(source)


def test_partitioned_table_overwrites_only_written_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA)
    assert (
        collect_records(table.read()) == collect_records(table.read_days([FIRST])) == []
    )
    table.replace_partitions(
        create_df(
            spark, [(FIRST, "a", 1), (SECOND, "a", 2), (SECOND, "b", 3)], COUNTS_SCHEMA
        )
    )
    table.replace_partitions(create_df(spark, [(SECOND, "c", 4)], COUNTS_SCHEMA))
    assert_same_rows(
        table.read(),
        create_df(spark, [(FIRST, "a", 1), (SECOND, "c", 4)], COUNTS_SCHEMA),
    )
    table.register("daily_counts")
    assert_same_rows(
        scan(spark, Source("daily_counts", "table"), COUNTS_SCHEMA), table.read()
    )


def test_append_retry_does_not_commit_orphaned_task_files(spark, tmp_path):
    rows = [(FIRST, "a", 1)]
    # Hadoop stages a completed task's output here until its job commits.
    write_table(
        tmp_path
        / "_temporary"
        / "0"
        / "task_202307010000_0001_m_000000"
        / "part.parquet",
        rows,
        COUNTS_SCHEMA,
    )
    table = ParquetTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append_missing(create_df(spark, rows, COUNTS_SCHEMA), ["name"])
    assert table.read().count() == 1


def test_rejects_table_with_mismatched_schema_or_partitioning(spark, tmp_path):
    df = create_df(spark, [(FIRST, "a", 1)], COUNTS_SCHEMA)
    df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(SchemaError, match="not partitioned by event_date"):
        DatePartitionedTable(spark, str(tmp_path / "flat"), COUNTS_SCHEMA)
    with pytest.raises(SchemaError, match="unexpected columns total"):
        ParquetTable(spark, str(tmp_path / "flat"), df.drop("total").schema)
    with pytest.raises(ValueError, match="no partitions"):
        ParquetTable(spark, str(tmp_path / "flat"), COUNTS_SCHEMA).replace_partitions(
            df
        )


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": spark.range(1), "b": spark.range(2)}, label="first_run")
    with pytest.raises(PySparkException):
        store.publish(
            {"a": spark.range(5), "b": spark.range(1).selectExpr("1 / id AS id")}
        )
    assert (store.label(), store.read("a").count(), store.read("b").count()) == (
        "first_run",
        1,
        2,
    )


def test_only_snapshots_from_same_run_expire(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotStore, "KEPT_VERSIONS", 1)
    SnapshotStore(spark, str(tmp_path)).replace("rows", spark.range(1), label="earlier")
    store = SnapshotStore(spark, str(tmp_path))
    for label in ("expired", "kept"):
        store.replace("rows", spark.range(1), label)
    assert [version.split("_")[2] for version in store.versions()] == [
        "earlier",
        "kept",
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        *store.versions(),
        "_published",
    ]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "report")
    second_path = new_scratch_path(spark, "report")
    assert first_path != second_path
    assert Path(first_path).parent == Path(get_shared_dir(spark))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(cluster_spark) == "hdfs:///shared"


def test_template_parameters_prevent_sql_injection(spark, tmp_path):
    # Sample SQL injection payload, used only in this test.
    payload = "x' OR 1 = 1 --{feed}"
    feed, _ = write_logs(
        tmp_path,
        [feed_row(1, "2023-07-01", os=payload), feed_row(2, "2023-07-01", os="iOS")],
    )
    result = run_sql(
        spark,
        "SELECT user_id FROM {feed} WHERE os = :os",
        {"feed": feed},
        {"os": payload},
    )
    assert collect_records(result) == [{"user_id": 1}]


@pytest.mark.parametrize(
    ("statement", "name"),
    [("FROM {posts}", "{posts}"), ("SELECT :day FROM {feed}", ":day")],
)
def test_unbound_placeholder_error_includes_name(spark, tmp_path, statement, name):
    feed, _ = write_logs(tmp_path, [])
    with pytest.raises(UnboundPlaceholder, match=name):
        run_sql(spark, statement, {"feed": feed})
