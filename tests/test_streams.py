"""Tests that streaming results match batch results across micro-batches, failures and restarts."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_row,
    message_row,
    collect_records,
    shuffled_rows,
    query_duckdb,
    write_table,
)
from tidegauge.jobs.alerts import AlertOutbox
from tidegauge.jobs.slice_table import SliceTable
from tidegauge.plans import streams_sql
from tidegauge.sources import schemas
from tidegauge.sources.dataset import TABLES, Dataset
from tidegauge.sources.ledger import AggregateStore
from tidegauge.sources.readers import Source
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.streaming import daily, monitoring, users
from tidegauge.streaming.runner import monitor_stream

LOGS = ("feed_actions", "message_actions")
# Batch boundaries by ingestion time: the first falls on a day with no events, the second in a busy hour.
BATCH_CUTOFFS = (parse_utc("2023-07-16 12:00:00"), parse_utc("2023-07-29 10:05:01"))


class StreamReplayer:
    """Replays a directory's logs in three batches, running the streaming query after each."""

    def __init__(
        self, tables: str, folder: Path, monkeypatch: pytest.MonkeyPatch
    ) -> None:
        self.tables = tables
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.feed, self.messages = (Source(str(folder / name)) for name in LOGS)
        self.target = str(folder / "target")
        self.progress = str(folder / "progress")

    def run(
        self,
        start_query: Callable,
        in_order: bool,
        fail_after: tuple[type, str] | None = None,
    ) -> None:
        """Replay all batches. If ``fail_after`` is set, the second batch fails once right after that method returns."""
        for batch_id in range(3):
            for name in LOGS:
                rows = pq.read_table(f"{self.tables}/{name}.parquet").to_pylist()
                in_order_rows = [
                    row
                    for row in rows
                    if sum(row["loaded_at"] >= cutoff for cutoff in BATCH_CUTOFFS)
                    == batch_id
                ]
                batch_rows = in_order_rows if in_order else rows[batch_id::3]
                write_table(
                    self.folder / name / f"{batch_id}.parquet", batch_rows, TABLES[name]
                )
            if batch_id == 1 and fail_after:
                self._fail(start_query, *fail_after)
            start_query().awaitTermination()

    def _fail(
        self, start_query: Callable, target_class: type, method_name: str
    ) -> None:
        original_method = getattr(target_class, method_name)

        def call_then_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            raise InterruptedError

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(target_class, method_name, call_then_fail)
            start_query().awaitTermination()

    def check(self, actual_df, reference_sql: str) -> None:
        assert_same_rows(actual_df, query_duckdb(self.tables, reference_sql))


@pytest.fixture
def replay(awkward_tables, tmp_path, monkeypatch):
    return StreamReplayer(awkward_tables, tmp_path, monkeypatch)


def test_quarter_hour_metrics(spark, replay):
    args = spark, replay.feed, replay.messages, replay.target, replay.progress
    replay.run(lambda: monitoring.follow_metrics(*args), in_order=True)
    replay.check(spark.read.parquet(replay.target), streams_sql.STREAM_INTRADAY_METRICS)


def test_alerts(spark, replay):
    args = spark, replay.feed, replay.messages, replay.target, "/live", replay.progress
    replay.run(
        lambda: monitoring.follow_alerts(*args),
        in_order=True,
        fail_after=(AlertOutbox, "post"),
    )
    alerts = (
        AlertOutbox(spark, replay.target)
        .read()
        .where("message LIKE 'Alert:%' AND dashboard_link = '/live'")
    )
    replay.check(alerts.drop("message", "dashboard_link"), streams_sql.STREAM_ALERTS)


def test_daily_kpis(spark, replay):
    args = spark, replay.feed, replay.target, replay.progress
    replay.run(
        lambda: daily.follow_kpis(*args),
        in_order=False,
        fail_after=(SnapshotStore, "upsert"),
    )
    replay.check(
        SnapshotStore(spark, replay.target).read("daily_kpis"),
        streams_sql.STREAM_DAILY_KPIS,
    )


def test_daily_slices(spark, replay):
    args = spark, replay.feed, replay.messages, replay.target, replay.progress
    replay.run(
        lambda: daily.follow_slices(*args),
        in_order=False,
        fail_after=(SliceTable, "replace_days"),
    )
    replay.check(
        SliceTable(spark, replay.target).read(), streams_sql.STREAM_DAILY_SLICES
    )


def test_new_users(spark, replay):
    args = spark, replay.feed, replay.target, replay.progress
    replay.run(
        lambda: users.follow_new_users(*args),
        in_order=False,
        fail_after=(SnapshotStore, "replace"),
    )
    replay.check(
        SnapshotStore(spark, replay.target).read("new_users"),
        streams_sql.STREAM_NEW_USERS,
    )


def test_experiment_monitor(spark, replay):
    args = (
        spark,
        replay.feed,
        Dataset(replay.tables).source("experiments"),
        replay.target,
        replay.progress,
    )
    replay.run(
        lambda: users.follow_experiments(*args),
        in_order=False,
        fail_after=(SnapshotStore, "replace"),
    )
    complete_tests = (
        SnapshotStore(spark, replay.target).read("tests").where("missed_rows = 0")
    )
    replay.check(
        complete_tests.drop("missed_rows"), streams_sql.STREAM_EXPERIMENT_MONITOR
    )


def test_batch_failing_before_commit_is_counted_exactly_once(spark, replay):
    args = spark, replay.feed, replay.target, replay.progress
    replay.run(
        lambda: daily.follow_kpis(*args),
        in_order=False,
        fail_after=(AggregateStore, "add"),
    )
    replay.check(
        SnapshotStore(spark, replay.target).read("daily_kpis"),
        streams_sql.STREAM_DAILY_KPIS,
    )


def write_july_experiments(path, *ids):
    return write_table(
        path,
        [(id_, date(2023, 7, 1), date(2023, 7, 31), 0, 1) for id_ in ids],
        schemas.EXPERIMENTS,
    )


@pytest.mark.parametrize(
    "follow",
    [
        daily.follow_kpis,
        daily.follow_slices,
        users.follow_new_users,
        users.follow_experiments,
    ],
)
def test_single_row_batch_after_large_batches_shuffles_only_affected_user(
    spark, tmp_path, follow
):
    messages = [message_row(user, user + 1, "2023-07-01") for user in range(2000)]
    extra_sources = {
        daily.follow_slices: [
            write_table(tmp_path / "messages.parquet", messages, schemas.MESSAGES)
        ],
        users.follow_experiments: [
            write_july_experiments(tmp_path / "experiments.parquet", 1)
        ],
    }
    sources = Source(str(tmp_path / "feed")), *extra_sources.get(follow, [])
    max_shuffle_rows = []
    for batch_id, user_ids in enumerate([range(2000), range(1000, 3000), [1500]]):
        rows = [feed_row(user, "2023-07-01", exp_group=user % 2) for user in user_ids]
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", rows, schemas.FEED)
        with shuffled_rows(spark, tmp_path / f"events{batch_id}") as rows_by_stage:
            follow(
                spark, *sources, str(tmp_path / "target"), str(tmp_path / "progress")
            ).awaitTermination()
        max_shuffle_rows.append(max(rows_by_stage.values()))
    assert max_shuffle_rows[1] >= 2000 and max_shuffle_rows[2] < 20


def test_late_registered_experiment_reports_missed_row_count(spark, tmp_path):
    feed = Source(str(tmp_path / "feed"))
    target = str(tmp_path / "target")
    for batch_id, experiment_ids in enumerate([[1], [1, 2]]):
        rows = [feed_row(user, "2023-07-01", exp_group=user % 2) for user in range(4)]
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", rows, schemas.FEED)
        experiments = write_july_experiments(
            tmp_path / f"experiments{batch_id}.parquet", *experiment_ids
        )
        users.follow_experiments(
            spark, feed, experiments, target, str(tmp_path / "progress")
        ).awaitTermination()
    assert dict(
        SnapshotStore(spark, target)
        .read("tests")
        .select("experiment_id", "missed_rows")
        .collect()
    ) == {1: 0, 2: 4}


def test_rows_dropped_by_watermark_are_recorded(spark, tmp_path):
    batches = [
        ([feed_row(1, "2023-07-01 15:00:00")], []),
        (
            [feed_row(1, "2023-07-01 16:00:00")],
            [message_row(1, 2, "2023-07-01 10:00:00")],
        ),
    ]
    sources = [Source(str(tmp_path / name)) for name in LOGS]
    progress_dir = str(tmp_path / "progress")
    for batch_id, logs in enumerate(batches):
        for name, rows in zip(LOGS, logs):
            write_table(tmp_path / name / f"{batch_id}.parquet", rows, TABLES[name])
        monitor_stream(
            spark,
            monitoring.follow_metrics(
                spark, *sources, str(tmp_path / "target"), progress_dir
            ),
            progress_dir,
        )
    assert [
        path.name.partition(",")[2]
        for path in Path(progress_dir, "dropped").glob("batch*")
    ] == ["rows=1"]


def test_running_stream_emits_window_and_evicts_state_one_hour_after_window_end(
    spark, tmp_path
):
    for name in LOGS:
        (tmp_path / name).mkdir()
    sources = [Source(str(tmp_path / name)) for name in LOGS]
    target = str(tmp_path / "target")
    query = monitoring.follow_metrics(
        spark, *sources, target, str(tmp_path / "progress"), every="100 milliseconds"
    )
    try:
        rows = [
            *(feed_row(user, "2023-07-01 10:14:59") for user in range(5)),
            feed_row(9, "2023-07-01 11:15:00"),
        ]
        write_table(tmp_path / "rows.parquet", rows, schemas.FEED)
        (tmp_path / LOGS[0] / "rows.parquet").hardlink_to(tmp_path / "rows.parquet")
        query.processAllAvailable()
        state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
    finally:
        query.stop()
    (closed_window,) = collect_records(spark.read.parquet(target))
    assert (closed_window["ts"], closed_window["feed_users"]) == (
        parse_utc("2023-07-01 10:00:00"),
        5,
    )
    assert state_rows == 1
