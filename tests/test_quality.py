"""Tests that the data quality audit counts bad rows exactly and avoids skewed tasks."""

from datetime import date

import pytest

from tests.support import feed_row, create_df, message_row, task_metrics, write_logs
from tidegauge.operators import quality
from tidegauge.operators.frames import get_parallelism
from tidegauge.operators.quality import audit_logs
from tidegauge.sources import schemas
from tidegauge.sources.readers import scan_logs

NUM_MESSAGES = 20_000


def max_task_shuffle_rows(stages):
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for tasks in stages.values()
        for task in tasks
    )


def audit_messages(
    spark, num_rows, user_expr="id div 100", receiver_expr="id", seconds_expr="id % 100"
):
    """Generate one day of messages from SQL expressions over the row ``id`` and return its audit row."""
    messages_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"{user_expr} AS user_id",
        f"1 + {receiver_expr} AS receiver_id",
        f"timestamp_seconds({seconds_expr}) AS time",
        "1 AS gender",
        "30 AS age",
        "'iOS' AS os",
        f"timestamp_seconds({seconds_expr}) AS loaded_at",
    )
    [audit_row] = audit_logs(create_df(spark, [], schemas.FEED), messages_df).collect()
    return audit_row


def test_full_row_scan_tasks_use_no_execution_memory(spark, tmp_path):
    feed_rows = [feed_row(1, "2023-07-01", post_id=post_id) for post_id in range(1000)]
    log_dfs = scan_logs(spark, *write_logs(tmp_path, feed_rows))
    with task_metrics(spark, tmp_path / "events") as stages:
        audit_logs(*log_dfs).collect()
    peak_memory = [
        task["Peak Execution Memory"]
        for tasks in stages.values()
        for task in tasks
        if task["Input Metrics"]["Records Read"]
        == task["Shuffle Write Metrics"]["Shuffle Records Written"]
        == 1000
    ]
    assert peak_memory == [0]


def test_task_count_scales_with_log_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 5000)
    num_rows = 4 * 5000 * get_parallelism(spark)
    with task_metrics(spark, tmp_path / "events") as stages:
        assert audit_messages(spark, num_rows).row_count == num_rows
    assert max_task_shuffle_rows(stages) < 2 * 5000


@pytest.mark.parametrize(
    ("receiver", "second", "repeats"),
    [("id", "id * 4", 0), ("id", "0", 0), ("0", "0", NUM_MESSAGES // 5 - 1)],
    ids=["all day", "at one moment", "the same message"],
)
def test_hot_user_key_does_not_skew_shuffle(
    spark, tmp_path, monkeypatch, receiver, second, repeats
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_hot = "id % 5 = 0"
    column_exprs = (
        f"if({is_hot}, -1, id div 100)",
        f"if({is_hot}, {receiver}, id)",
        f"if({is_hot}, {second}, id % 100)",
    )
    with task_metrics(session, tmp_path / "events") as stages:
        audit_row = audit_messages(session, NUM_MESSAGES, *column_exprs)
    assert (
        audit_row.row_count,
        audit_row.repeated_rows,
        audit_row.conflicting_users,
    ) == (NUM_MESSAGES, repeats, 0)
    assert max_task_shuffle_rows(stages) < NUM_MESSAGES // 5


@pytest.mark.parametrize(
    "rows_per_task",
    [1000, 25, 1],
    ids=["no hot visits", "some hot visits", "only hot visits"],
)
def test_null_and_duplicate_counts_match_with_and_without_hot_keys(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", rows_per_task)
    # Synthetic rows with intentional data quality issues.
    profile = {"gender": 1, "age": 30, "os": "iOS"}
    null_row = dict.fromkeys(schemas.FEED.names)
    feed_rows = [
        *(
            feed_row(1, "2023-07-01", delay=delay, **profile)
            for delay in (0, 3600, 3600.5)
        ),
        *(
            feed_row(1, "2023-07-01", city=city, **profile)
            for city in ("", "a", "A", "a ")
        ),
        feed_row(1, "2023-07-01 12:00", "View", **(profile | {"os": None})),
        feed_row(2, "2023-07-01 23:59:59.999999", **profile),
        *[feed_row(2, "2023-07-02", None)] * 2,
        feed_row(None, "2023-07-02", **profile),
        feed_row(None, "2023-07-02", loaded_at=None, **profile),
        feed_row(None, "2023-07-02 01:00"),
        *[null_row] * 3,
    ]
    message_rows = [
        message_row(1, receiver, "2023-07-01", **profile)
        for receiver in (None, None, 2, 2, 3)
    ]
    audit_df = audit_logs(
        create_df(spark, feed_rows, schemas.FEED),
        create_df(spark, message_rows, schemas.MESSAGES),
    )
    assert sorted(map(tuple, audit_df.collect()), key=str) == [
        ("feed", None, 3, 2, 0, 3, 3, 0),
        ("feed", date(2023, 7, 1), 9, 2, 1, 1, 1, 1),
        ("feed", date(2023, 7, 2), 5, 2, 0, 2, 3, 1),
        ("messages", date(2023, 7, 1), 5, 2, 0, 2, 0, 0),
    ]


def test_empty_logs_produce_empty_audit(spark, tmp_path):
    audit_df = audit_logs(*scan_logs(spark, *write_logs(tmp_path, [])))
    assert audit_df.collect() == []
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "date",
        *["bigint"] * 6,
    ]
