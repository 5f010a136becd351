"""Tests for slice table totals, idempotent reruns and failure recovery."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    feed_row,
    create_df,
    message_row,
    collect_records,
    write_logs,
    write_table,
)
from tidegauge.jobs.slice_table import SliceTable, SliceTotalsMismatchError
from tidegauge.jobs.slices import (
    backfill_slices,
    import_slices,
    load_slices,
    reload_slices,
    withdraw_slices,
)
from tidegauge.jobs.warehouse import export_sql
from tidegauge.operators.slices import SLICE_MEASURES
from tidegauge.periods import DateRange
from tidegauge.sources import schemas
from tidegauge.sources.schemas import SchemaError

DAYS = [date(2023, 7, day) for day in range(1, 6)]


def make_profile(user_id):
    return {"gender": user_id % 2, "age": 20 + user_id, "os": "iOS"}


@pytest.fixture
def logs(tmp_path):
    """Day 1: user 5 only uses the feed, 3 only sends and 4 only receives. Days 2-4: one view each. Day 5: empty."""
    actions = [(1, "view")] * 3 + [
        (1, "like"),
        (2, "view"),
        (2, "view"),
        (5, "view"),
        (5, "like"),
    ]
    feed = [
        feed_row(user, "2023-07-01 12:00:00", action, **make_profile(user))
        for user, action in actions
    ]
    feed += [feed_row(1, str(day), **make_profile(1)) for day in DAYS[1:4]]
    pairs = [(1, 2), (1, 2), (2, 1), (3, 1), (1, 4)]
    messages = [
        message_row(*pair, "2023-07-01 13:00:00", **make_profile(pair[0]))
        for pair in pairs
    ]
    return write_logs(tmp_path, feed, messages)


def list_partition_files(target, day):
    return sorted(
        path.name for path in (target / f"event_date={day}").glob("*.parquet")
    )


@pytest.mark.parametrize(
    ("legacy", "totals"), [(False, [6, 2, 5, 5, 4, 4]), (True, [8, 2, 4, 7, 3, 5])]
)
def test_totals_match_hand_computed_values(spark, logs, tmp_path, legacy, totals):
    stored_rows = collect_records(
        load_slices(spark, *logs, DAYS[1], str(tmp_path / "slices"), legacy)
    )
    for dimension in ("gender", "os", "age"):
        rows = [row for row in stored_rows if row["dimension"] == dimension]
        assert [
            sum(row[measure] for row in rows) for measure in SLICE_MEASURES
        ] == totals


def test_rerun_is_idempotent_and_preserves_other_partitions(spark, logs, tmp_path):
    target = tmp_path / "slices"
    load_slices(spark, *logs, DAYS[2], str(target))
    files_before = list_partition_files(target, DAYS[1])
    for _ in range(2):
        load_slices(spark, *logs, DAYS[3], str(target))
    assert SliceTable(spark, str(target)).read().count() == 6
    assert list_partition_files(target, DAYS[1]) == files_before


def test_day_without_logs_is_soft_deleted(spark, logs, tmp_path):
    target = tmp_path / "slices"
    load_slices(spark, *logs, DAYS[2], str(target))
    files_before = list_partition_files(target, DAYS[1])
    assert load_slices(
        spark, *write_logs(tmp_path / "expired", []), DAYS[2], str(target)
    ).isEmpty()
    assert list_partition_files(target, DAYS[1]) == files_before
    assert load_slices(spark, *logs, DAYS[2], str(target)).count() == 3


@pytest.mark.parametrize("name", ["new_slices", "managed_slices"])
def test_catalog_table_reflects_loads_and_excludes_soft_deleted_days(
    spark, logs, tmp_path, name
):
    def count_rows_by_day():
        return dict(
            spark.sql(
                f"SELECT day(event_date), count(*) FROM {name} GROUP BY 1"
            ).collect()
        )

    if name == "managed_slices":
        spark.sql(
            f"CREATE TABLE {name} ({schemas.SLICES.toDDL()}) USING parquet PARTITIONED BY (event_date)"
        )
    backfill_slices(spark, *logs, DateRange(DAYS[1], DAYS[3]), name)
    files = spark.table(name).inputFiles()
    assert count_rows_by_day() == {2: 3, 3: 3, 4: 3}
    reload_slices(
        spark, *write_logs(tmp_path / "expired", []), DateRange(DAYS[1], DAYS[1]), name
    )
    withdraw_slices(spark, DateRange(DAYS[2], DAYS[2]), name)
    assert count_rows_by_day() == {4: 3} and spark.read.parquet(*files).count() == 9
    for run_date in (DAYS[2], DAYS[4]):
        load_slices(spark, *logs, run_date, name)
    assert count_rows_by_day() == {2: 3, 4: 3}


def test_export_writes_full_typed_result_and_overwrites_on_rerun(spark, logs, tmp_path):
    table_names = ("named_feed", "named_messages", "named_slices")
    output = str(tmp_path / "export")
    statement = "SELECT time, explode(sequence(1, 100)) copy, (SELECT count(*) FROM named_slices) n FROM named_feed"
    for _ in range(2):
        result = export_sql(spark, *logs, *table_names, statement, output)
    assert (result.count(), result.dtypes) == (
        1100,
        [("time", "timestamp"), ("copy", "int"), ("n", "bigint")],
    )
    with pytest.raises(ValueError, match="exists, but not at"):
        export_sql(
            spark, *write_logs(tmp_path / "other", []), *table_names, statement, output
        )


def test_rejects_mismatched_slice_totals(spark, tmp_path):
    table = SliceTable(spark, str(tmp_path))
    rows = [
        (DAYS[0], name, "x", views, 0, 0, 0, 0, 0)
        for name, views in [("os", 1), ("age", 1), ("gender", 2)]
    ]
    with pytest.raises(SliceTotalsMismatchError, match="2023-07-01"):
        table.replace_days(create_df(spark, rows, schemas.SLICES), DAYS[:1])
    assert table.stored_days() == []


def test_rejects_target_with_wrong_column_type(spark, logs, tmp_path):
    df = create_df(spark, [(DAYS[0], "os", "x", 1, 0, 0, 0, 0, 0)], schemas.SLICES)
    df.withColumn("views", df.views.cast("string")).write.partitionBy(
        "event_date"
    ).parquet(str(tmp_path / "slices"))
    with pytest.raises(SchemaError, match="views is string"):
        reload_slices(
            spark, *logs, DateRange(DAYS[0], DAYS[0]), str(tmp_path / "slices")
        )


def test_reload_interrupted_during_repair_loses_no_partitions(
    spark, logs, tmp_path, monkeypatch
):
    old_day = date(2023, 5, 1)
    target = tmp_path / "slices"
    retained_row = (old_day, "os", "iOS", 2, 1, 0, 0, 0, 0)
    stale_rows = [(day, "os", "gone", 9, 9, 9, 9, 9, 9) for day in DAYS[3:]]
    rows = [
        (old_day, "os", "iOS", 2, 0, 5, 5, 5, 5),
        retained_row,
        retained_row,
        *stale_rows,
    ]
    import_slices(
        spark,
        write_table(tmp_path / "history.parquet", rows, schemas.SLICES),
        str(target),
    )
    replace_partitions = SliceTable.replace_partitions

    def fail_during_overwrite(table, slices):
        if slices.where(slices.event_date == old_day).isEmpty():
            return replace_partitions(table, slices)
        for name in list_partition_files(target, old_day):
            (target / f"event_date={old_day}" / name).unlink()
        raise InterruptedError

    period = DateRange(DAYS[3], DAYS[4])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SliceTable, "replace_partitions", fail_during_overwrite)
        reload_slices(spark, *logs, period, str(target))

    new_rows = [
        (DAYS[3], name, str(value), 1, 0, 0, 0, 0, 0)
        for name, value in make_profile(1).items()
    ]
    assert_same_rows(
        reload_slices(spark, *logs, period, str(target)),
        create_df(spark, [retained_row, *new_rows], schemas.SLICES),
    )


def test_restarted_backfill_loads_only_incomplete_days(
    spark, logs, tmp_path, monkeypatch
):
    period = DateRange(DAYS[0], DAYS[-1])
    target = tmp_path / "slices"
    mark_complete = SliceTable.mark_complete

    def fail_on_second_load(table, days):
        if DAYS[2] in days:
            raise InterruptedError
        mark_complete(table, days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SliceTable, "mark_complete", fail_on_second_load)
        backfill_slices(spark, *logs, period, str(target), days_per_load=2)
    files_before = [list_partition_files(target, day) for day in DAYS[:4]]

    resumed_df = backfill_slices(spark, *logs, period, str(target), days_per_load=2)
    assert [
        list_partition_files(target, day) == files
        for day, files in zip(DAYS, files_before)
    ] == [True, True, False, False]
    assert_same_rows(
        resumed_df, backfill_slices(spark, *logs, period, str(tmp_path / "unbroken"))
    )
