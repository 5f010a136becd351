"""Tests for retention and audience loss, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import feed_row, create_df, collect_records
from tidegauge.operators import cohorts, loss
from tidegauge.periods import DateRange
from tidegauge.sources import schemas


def july(day):
    return date(2023, 7, day)


def make_visit_rows(user_id, days, **attributes):
    return [feed_row(user_id, str(july(day)), **attributes) for day in days]


def values(df, *sort_cols):
    return [tuple(row.values()) for row in collect_records(df, *sort_cols)]


@pytest.fixture
def three_days(spark):
    """Return a feed with organic users 1-2 (July 1) and ad users 3 (July 1) and 4-5 (July 2). July 4 is incomplete."""
    rows = [
        *make_visit_rows(1, [1, 1, 2, 3], source="organic"),
        *make_visit_rows(2, [1], source="organic"),
        *make_visit_rows(2, [3], source="ads"),
        *make_visit_rows(3, [1, 2], source="ads"),
        *make_visit_rows(4, [2, 4], source="ads"),
        *make_visit_rows(5, [2], source="ads"),
        *make_visit_rows(5, [2], source=None),
    ]
    return create_df(spark, rows, schemas.FEED)


def test_retention_uses_first_touch_source_and_includes_inactive_days(three_days):
    retention_df = cohorts.compute_daily_retention(three_days, july(4))
    assert values(retention_df, "source", "cohort_date", "day_offset") == [
        ("ads", july(1), 0, 1, 1, 1.0),
        ("ads", july(1), 1, 1, 1, 1.0),
        ("ads", july(1), 2, 1, 0, 0.0),
        ("ads", july(2), 0, 2, 2, 1.0),
        ("ads", july(2), 1, 2, 0, 0.0),
        ("organic", july(1), 0, 2, 2, 1.0),
        ("organic", july(1), 1, 2, 1, 0.5),
        ("organic", july(1), 2, 2, 2, 1.0),
    ]
    gap_df = cohorts.retention_gap(retention_df).select(
        "day_offset", "ads_users", "gap"
    )
    assert values(gap_df, "day_offset") == [
        (0, 3, 0),
        (1, 3, pytest.approx(1 / 2 - 1 / 3)),
        (2, 1, 1),
    ]
    churn_df = cohorts.compare_cohort_churn(retention_df, july(2), "ads")
    assert values(churn_df, "day_offset") == [(0, 2, 2, 0, 0), (1, 2, 0, 1, 0)]


def test_splits_active_users_into_new_continuing_and_returning(three_days):
    assert values(cohorts.count_returning_users(three_days), "event_date") == [
        (july(1), 3, 3, 0, 0, None),
        (july(2), 4, 2, 2, 0, None),
        (july(3), 2, 0, 1, 1, 1),
        (july(4), 1, 0, 0, 1, 1),
    ]


def test_all_loss_analyses_detect_regional_outage(spark):
    rows = [
        row
        for user_id in range(6)
        for row in make_visit_rows(
            user_id, [1, 3], city="Ash", os=["iOS", "Android"][user_id % 2]
        )
    ]
    rows += [
        row
        for user_id in range(6, 10)
        for row in make_visit_rows(user_id, [1, 2, 3], city="Birch", os="iOS")
    ]
    feed_df = create_df(
        spark, [*rows, *make_visit_rows(9, [1], city="Ash", os="iOS")], schemas.FEED
    )

    (largest_drop,) = collect_records(
        loss.dau_change(feed_df, DateRange(july(1), july(3))).where("drop_rank = 1")
    )
    assert (largest_drop["event_date"], largest_drop["relative_change"]) == (
        july(2),
        -0.6,
    )

    top_loss_df = loss.compute_loss_by_segment(feed_df, july(2), july(1)).where(
        "loss_rank = 1"
    )
    assert values(
        top_loss_df.select("dimension", "dimension_value", "change"), "dimension"
    ) == [
        ("city", "Ash", -7),
        ("country", "unknown", -6),
        ("os", "Android", -3),
        ("total", "all", -6),
    ]

    lost_users_df = loss.find_lost_users(feed_df, july(2), july(1)).select(
        "user_id", "returned_on"
    )
    assert values(lost_users_df, "user_id") == [
        (user_id, july(3)) for user_id in range(6)
    ]

    city_profile_df = (
        loss.profile_lost_users(feed_df, july(2), july(1), ["city", "os"])
        .where("os IS NULL")
        .drop("os")
    )
    assert values(city_profile_df, "city") == [
        ("Ash", 7, 6, 6 / 7, 7 * 0.6),
        ("Birch", 4, 0, 0, 4 * 0.6),
    ]
