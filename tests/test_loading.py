"""Tests for incremental loads and text export ingestion."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward import VALID_FIELDS
from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_row,
    create_df,
    collect_records,
    write_logs,
)
from tidegauge.jobs.audience import publish_recent_retention
from tidegauge.jobs.exports import ingest_exports
from tidegauge.jobs.increments import land_log, read_users, update_users
from tidegauge.operators.cohorts import compute_daily_retention, compute_first_seen
from tidegauge.operators.filters import filter_days
from tidegauge.sources import schemas
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.exports import parse_export_lines, scan_export_lines
from tidegauge.sources.folders import Location
from tidegauge.sources.partitioned import DatePartitionedTable
from tidegauge.sources.readers import Source, scan_feed

THREE_DAYS_SECONDS = 3 * 86_400
ROWS = [
    feed_row(1, "2023-07-01 10:00:00", source="organic"),
    feed_row(1, "2023-07-01 10:00:00", source="organic"),
    feed_row(2, "2023-07-02 00:00:00", None),
    feed_row(1, "2023-07-01 09:00:00", delay=THREE_DAYS_SECONDS, source="ads"),
    feed_row(1, "2023-07-01 09:00:00", delay=THREE_DAYS_SECONDS),
]


def test_land_log_is_idempotent_after_interruption(spark, tmp_path, monkeypatch):
    log_df = create_df(spark, ROWS, schemas.FEED)
    target = str(tmp_path / "feed")
    original_write = DatePartitionedTable.replace_partitions

    def fail_after_write(table, df):
        original_write(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_partitions", fail_after_write)
        land_log(log_df, target, until=parse_utc("2023-07-02"))
    for until in (parse_utc("2023-07-03"), None, None, parse_utc("2023-07-02")):
        land_log(log_df, target, until)

    landed_df = scan_feed(spark, Source(target, partitioned_by_day=True))
    assert_same_rows(landed_df.drop("event_date"), log_df)
    # Corrupt another day's file to verify partition pruning: a single-day read must not open it.
    next((tmp_path / "feed" / "event_date=2023-07-02").rglob("*.parquet")).write_bytes(
        b"corrupted"
    )
    assert filter_days(landed_df, [date(2023, 7, 1)]).count() == 4


def test_late_arriving_row_updates_first_seen_exactly_once(
    spark, tmp_path, monkeypatch
):
    (feed, _), target = write_logs(tmp_path, ROWS), str(tmp_path / "users")
    first_load = collect_records(
        update_users(spark, feed, target, until=parse_utc("2023-07-02"))
    )
    assert [
        (row["user_id"], row["source"], row["row_count"]) for row in first_load
    ] == [(1, "organic", 2)]

    def failing_touch(_location):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", failing_touch)
        update_users(spark, feed, target)
    assert collect_records(read_users(spark, target)) == first_load

    incremental_feed, _ = write_logs(tmp_path / "later", ROWS[2:])
    for source in (incremental_feed, feed):
        assert [
            tuple(row.values())
            for row in collect_records(update_users(spark, source, target), "user_id")
        ] == [
            (
                1,
                parse_utc("2023-07-01 09:00:00"),
                parse_utc("2023-07-01 10:00:00"),
                "ads",
                4,
            ),
            (2, parse_utc("2023-07-02"), parse_utc("2023-07-02"), None, 1),
        ]


def test_rows_arriving_in_watermark_second_are_loaded_exactly_once(spark, tmp_path):
    rows = [feed_row(1, "2023-07-02 10:00:00"), feed_row(1, "2023-07-02 10:00:05")]
    boundary_rows = [
        feed_row(2, "2023-07-01 10:00:05", delay=86_400),
        feed_row(1, "2023-07-02 10:00:05"),
    ]
    runs = [
        ([], None),
        (boundary_rows, None),
        ([], parse_utc("2023-07-02 10:00:05")),
        ([], parse_utc("2023-07-02 10:00:06")),
    ]
    for run_index, (new_rows, until) in enumerate(
        [*runs, ([feed_row(3, "2023-07-02 10:00:06")], None)]
    ):
        rows += new_rows
        feed, _ = write_logs(tmp_path / str(run_index), rows)
        log_df = scan_feed(spark, feed)
        land_log(log_df, str(tmp_path / "landed"), until)
        assert_same_rows(scan_feed(spark, Source(str(tmp_path / "landed"))), log_df)
        assert_same_rows(
            update_users(spark, feed, str(tmp_path / "users"), until),
            compute_first_seen(log_df),
        )


def test_incremental_load_writes_only_changed_users(spark, tmp_path):
    rows = [
        *(feed_row(user_id, "2023-07-01") for user_id in range(500)),
        feed_row(7, "2023-07-02"),
    ]
    (feed, _), target = write_logs(tmp_path, rows), tmp_path / "users"
    update_users(spark, feed, str(target), until=parse_utc("2023-07-02"))
    existing_files = set(target.rglob("*.parquet"))
    assert (
        update_users(spark, feed, str(target), until=parse_utc("2023-07-03")).count()
        == 500
    )
    assert (
        spark.read.parquet(
            *map(str, set(target.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )


def test_retention_from_user_table_matches_full_recompute(
    spark, awkward_tables, tmp_path
):
    feed = Dataset(awkward_tables).feed
    run_date = date(2023, 7, 30)
    retention = collect_records(
        publish_recent_retention(
            spark, feed, f"{tmp_path}/users", run_date, f"{tmp_path}/out", days=55
        )
    )
    assert retention
    assert_same_rows(
        retention,
        compute_daily_retention(scan_feed(spark, feed), run_date).where(
            "cohort_date >= '2023-06-05'"
        ),
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for file_name in ("a.tsv", "b.tsv"):
        (tmp_path / file_name).write_text(
            "".join(f"{file_name} {line_id}\n" for line_id in range(1, 301))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = collect_records(scan_export_lines(session, Source(str(tmp_path), "text")))
    assert len(lines) == 600
    assert all(
        line["raw_line"] == f"{Path(line['file_name']).name} {line['line_id']}"
        for line in lines
    )


def plain_status(line):
    fields = [None if field == r"\N" else field for field in line.split("\t")]
    if len(fields) != 11:
        return "field_count"
    if fields[0] is None or fields[3] is None:
        return "missing_key"
    for position, bits in {0: 63, 1: 63, 4: 31, 5: 31, 7: 31}.items():
        text = fields[position]
        if text is not None and not (
            re.fullmatch("-?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
        ):
            return "bad_number"
    try:
        timestamp = datetime.strptime(fields[3], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_time"
    return (
        "ok" if str(timestamp) == fields[3] and timestamp.year >= 1970 else "bad_time"
    )


def test_fuzzed_line_statuses_match_reference_parser(spark):
    # Synthetic corruption: replace a few characters of a valid line.
    rng, lines = random.Random(1), []
    for _ in range(5_000):
        line = "\t".join(VALID_FIELDS)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(36)
            replacement = rng.choice(
                [*"0123456789-+ :.T\t\n\r", "", r"\N", "9" * 10, "9" * 19]
            )
            line = line[:position] + replacement + line[position + 1 :]
        lines.append(line)
    parsed_df = parse_export_lines(
        create_df(spark, enumerate(lines), "line_id long, raw_line string")
    )
    statuses = [
        row["status"]
        for row in collect_records(parsed_df.select("line_id", "status"), "line_id")
    ]
    assert statuses == list(map(plain_status, lines))
    assert len(set(statuses)) == 5


def test_export_files_are_ingested_once(spark, tmp_path):
    export_dir = tmp_path / "exports"
    valid_line = "\t".join(VALID_FIELDS)
    export_dir.mkdir()
    # The third line is intentionally malformed.
    (export_dir / "a.tsv").write_text(f"{valid_line}\n{valid_line}\ncut\toff\n\n")
    ingest_args = (
        Source(str(export_dir), "text"),
        str(tmp_path / "accepted"),
        str(tmp_path / "quarantine"),
    )
    ingest_exports(spark, *ingest_args)
    (export_dir / "b.tsv").write_text(valid_line)

    lines = collect_records(ingest_exports(spark, *ingest_args), "file_name", "line_id")
    assert [
        (Path(row["file_name"]).name, row["line_id"], row["status"]) for row in lines
    ] == [
        ("a.tsv", 1, "ok"),
        ("a.tsv", 2, "ok"),
        ("a.tsv", 3, "field_count"),
        ("a.tsv", 4, "empty"),
        ("b.tsv", 1, "ok"),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "accepted" / "event_date=2023-07-23")).count()
        == 3
    )
    assert collect_records(spark.read.parquet(ingest_args[2]), "line_id") == [
        {
            "file_name": f"file:{export_dir}/a.tsv",
            "line_id": 3,
            "raw_line": "cut\toff",
            "status": "field_count",
        },
        {
            "file_name": f"file:{export_dir}/a.tsv",
            "line_id": 4,
            "raw_line": "",
            "status": "empty",
        },
    ]


def test_same_named_files_in_different_directories_are_each_ingested_once(
    spark, tmp_path
):
    export_dir = tmp_path / "exports"
    targets = (str(tmp_path / "accepted"), str(tmp_path / "quarantine"))
    for day, source_dir in [
        (1, export_dir / "day=1"),
        (2, export_dir),
        (3, export_dir),
    ]:
        (export_dir / f"day={day}").mkdir(parents=True)
        (export_dir / f"day={day}" / "feed.tsv").write_text(
            ("\t".join(VALID_FIELDS) + "\n") * day + "\n"
        )
        lines = collect_records(
            ingest_exports(spark, Source(str(source_dir), "text"), *targets),
            "file_name",
            "line_id",
        )
    assert [
        (Path(row["file_name"]).parent.name, row["line_id"], row["status"])
        for row in lines
    ] == [
        (f"day={day}", line_id, "ok" if line_id <= day else "empty")
        for day in (1, 2, 3)
        for line_id in range(1, day + 2)
    ]
