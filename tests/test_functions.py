"""Tests for column expressions, date ranges and time buckets."""

import math
from datetime import date, timedelta, timezone

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.support import parse_utc, create_df, collect_records
from tidegauge.functions import clock, distributions, text
from tidegauge.functions.hashing import hash_bucket
from tidegauge.functions.ratios import safe_divide, relative_change
from tidegauge.periods import TimeBuckets, DateRange


def evaluate(spark, rows, schema, expression):
    return [
        row["result"]
        for row in collect_records(
            create_df(spark, rows, schema).select(expression.alias("result"))
        )
    ]


def test_clock_functions_use_utc_before_and_after_epoch(spark):
    timestamps_df = create_df(
        spark,
        [(parse_utc("2023-07-30 00:14:59"),), (parse_utc("1969-12-31 23:50:00"),)],
        "time timestamp",
    )
    result_df = timestamps_df.select(
        clock.event_date().alias("day"),
        clock.start_of_day(clock.event_date()).alias("midnight"),
        clock.time_bucket().alias("quarter"),
        clock.time_label("time").alias("label"),
    )
    assert [tuple(row.values()) for row in collect_records(result_df)] == [
        (date(2023, 7, 30), parse_utc("2023-07-30"), parse_utc("2023-07-30"), "00:14"),
        (
            date(1969, 12, 31),
            parse_utc("1969-12-31"),
            parse_utc("1969-12-31 23:45:00"),
            "23:50",
        ),
    ]


def test_ratios_round_half_to_even_and_return_null_for_zero_denominator(spark):
    pairs = [(1, 16), (3, 16), (1003, 2000), (1, 0), (None, 4)]
    assert evaluate(spark, pairs, "a long, b long", safe_divide("a", "b", 3)) == [
        0.062,
        0.188,
        0.501,
        None,
        None,
    ]
    assert evaluate(
        spark, [(5, 10), (15, 10), (5, 0)], "a long, b long", relative_change("a", "b")
    ) == [0.5, 0.5, None]


@pytest.mark.parametrize(("kind", "width"), [("long", 8), ("int", 4)])
def test_hash_bucket_matches_standard_xxh64(spark, kind, width):
    limit = 2 ** (8 * width - 1)
    ids = [-limit, limit - 1, *range(-200, 200)]
    expected = [
        xxhash.xxh64_intdigest(value.to_bytes(width, "little", signed=True)) % 50
        for value in ids
    ]
    assert (
        evaluate(
            spark, [(value,) for value in ids], f"id {kind}", hash_bucket("id", 50)
        )
        == expected
    )


def test_normal_tail(spark):
    z_scores = [-3.0, 0.0, 1.96, 20.0, math.inf]
    p_values = evaluate(
        spark,
        [(z,) for z in [*z_scores, None]],
        "z double",
        distributions.normal_tail(col("z")),
    )
    assert p_values.pop() is None
    assert p_values == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], rel=1e-10, abs=0
    )


def test_student_t_p_value_matches_closed_forms(spark):
    cases = {
        (3.0, 1.0): 1 - 2 * math.atan(3) / math.pi,
        (-3.0, 2.0): 1 - 3 / math.sqrt(11),
        (0.0, 7.5): 1.0,
        (2.0, 1e9): math.erfc(math.sqrt(2)),
        (None, 3.0): None,
    }
    p_values = evaluate(
        spark,
        cases,
        "t double, df double",
        distributions.student_t_two_sided_p_value(col("t"), col("df")),
    )
    assert p_values.pop() is None
    assert p_values == pytest.approx(list(cases.values())[:-1], rel=1e-5)


def test_has_hashtag_matches_whole_tag_literally(spark):
    cases = {
        ("see #QUIZ!", "#quiz"): True,
        ("#quiz2 #quiz_", "#quiz"): False,
        ("#quizz\n#quiz", "#Quiz"): True,
        ("#cc", "#c+"): False,
        ("#c+", "#c+"): True,
        ("#É", "#é"): False,
        (None, "#quiz"): None,
    }
    assert evaluate(
        spark, cases, "body string, tag string", text.has_hashtag("body", "tag")
    ) == list(cases.values())


def test_messages_use_fixed_point_numbers_and_null_placeholder(spark):
    message = text.format_message("CTR %s", text.format_decimal("x", 2))
    assert evaluate(spark, [(12345678.0,), (None,)], "x double", message) == [
        "CTR 12345678.00",
        "CTR n/a",
    ]


def test_date_ranges():
    week = DateRange.before(date(2024, 3, 2), 7)
    assert (len(week), list(week)[-2:]) == (7, [date(2024, 2, 29), date(2024, 3, 1)])
    assert DateRange.parse(str(week)) == week
    assert DateRange(week.first, date.max).end is None
    with pytest.raises(ValueError, match="ends before it begins"):
        DateRange(week.last, week.first)


@pytest.mark.parametrize("now", ["2023-07-30 18:00:00", "2023-07-30 18:14:59"])
def test_time_buckets_exclude_incomplete_bucket(now):
    buckets = TimeBuckets.since_yesterday(
        parse_utc(now).astimezone(timezone(timedelta(hours=10)))
    )
    assert buckets.start_of(buckets.first) == parse_utc("2023-07-29")
    assert buckets.start_of(buckets.last) == parse_utc("2023-07-30 17:45:00")
