"""Small tests with hand-computed results, for analyses otherwise checked only against reference SQL."""

from datetime import date, timedelta
from math import erfc, sqrt

import pytest
from pytest import approx

from tests.support import parse_utc, feed_row, create_df, message_row
from tests.units import WEEK, create_units_and_registry
from tidegauge.operators import anomalies, contests, experiments
from tidegauge.operators.cohorts import compute_weekly_retention
from tidegauge.operators.loss import find_top_loss_segments
from tidegauge.operators.pre_period import run_cuped_tests
from tidegauge.operators.quality import measure_arrival_delays, audit_logs
from tidegauge.operators.series import preview_series
from tidegauge.operators.slices import build_daily_slices, reconcile_slices
from tidegauge.operators.units import build_ad_hoc_registry, with_adjusted_metrics
from tidegauge.periods import DateRange
from tidegauge.sources import schemas

SERIES_SCHEMA = "metric string, ts long, value double"


def collect_sorted_tuples(df, *exprs):
    return sorted(map(tuple, df.selectExpr(*exprs).collect()))


def make_reaction_rows(user, day, likes, views, **overrides):
    return [feed_row(user, day, "like", **overrides)] * likes + [
        feed_row(user, day, **overrides)
    ] * views


@pytest.fixture
def experiment(spark):
    return build_ad_hoc_registry(spark, WEEK, [(1, 2)])


def test_incidents_end_on_non_alert_point_or_direction_change(spark):
    values = [15, 4, 2, 30, 15, 9]
    points = [
        ("m", ts, value, 10, 20, int(not 10 <= value <= 20))
        for ts, value in enumerate(values)
    ]
    incidents = anomalies.group_alerts_into_incidents(
        create_df(
            spark, points, f"{SERIES_SCHEMA}, low double, up double, is_alert int"
        )
    )
    assert collect_sorted_tuples(
        incidents, "first_alert", "last_alert", "direction", "alerts", "extreme_value"
    ) == [
        (1, 2, "drop", 2, 2),
        (3, 3, "spike", 1, 30),
        (5, 5, "drop", 1, 9),
    ]


def test_threshold_sweep_counts_spikes_only_above_upper_bound(spark):
    # The quartiles of 1..5 are 2 and 4, so the upper bounds are 8 and 10.
    series = create_df(
        spark, [("m", *point) for point in enumerate([1, 2, 3, 4, 5, 9])], SERIES_SCHEMA
    )
    result = anomalies.sweep_thresholds(series, widths=[2, 3], histories=[5, 6])
    assert collect_sorted_tuples(
        result, "history", "width", "judged", "drops", "spikes"
    ) == [
        (5, 2, 1, 0, 1),
        (5, 3, 1, 0, 0),
        (6, 2, 0, 0, 0),
        (6, 3, 0, 0, 0),
    ]


def test_preview_includes_first_points_and_latest_point(spark):
    series = create_df(
        spark,
        [*(("long", ts, 0) for ts in range(10, 15)), ("short", 7, 0)],
        SERIES_SCHEMA,
    )
    assert collect_sorted_tuples(
        preview_series(series, ["metric"], "ts", points=2),
        "ts",
        "point_number",
        "is_latest",
    ) == [
        (7, 1, True),
        (10, 1, False),
        (11, 2, False),
        (14, 5, True),
    ]


def test_rows_are_missed_only_when_delay_exceeds_allowed_lateness(spark):
    feed = create_df(
        spark,
        [feed_row(1, "2023-07-01", delay=delay) for delay in (0, 60, 61, 3601)],
        schemas.FEED,
    )
    delays = measure_arrival_delays(
        {"feed": feed}, [timedelta(minutes=1), timedelta(hours=1)]
    )
    assert collect_sorted_tuples(
        delays, "wait_seconds", "missed_rows", "missed_share"
    ) == [(60, 2, 0.5), (3600, 1, 0.25)]


def test_audit_counts_each_data_quality_issue(spark):
    profile = {"gender": 1, "age": 30, "os": "iOS"}
    feed = [
        feed_row(1, "2023-07-01", **profile),
        feed_row(1, "2023-07-01", delay=3601, **profile),
        feed_row(2, "2023-07-01", "share", **profile),
        feed_row(2, "2023-07-01", None),
    ]
    messages = [message_row(1, None, "2023-07-01", **profile)]
    audit = audit_logs(
        create_df(spark, feed, schemas.FEED),
        create_df(spark, messages, schemas.MESSAGES),
    )
    assert collect_sorted_tuples(audit.drop("event_date"), "*") == [
        ("feed", 4, 1, 1, 2, 1, 1),
        ("messages", 1, 0, 0, 1, 0, 0),
    ]


def test_reconciliation_reports_double_counted_and_dropped_users(spark):
    # Legacy mode double-counts user 1's views (messages from two sender profiles) and drops user 4 (no messages sent).
    profiles = {user: {"gender": 0, "age": user, "os": "iOS"} for user in (1, 2, 3, 4)}
    feed = [
        *make_reaction_rows(1, "2023-07-01", 0, 3, **profiles[1]),
        *make_reaction_rows(4, "2023-07-01", 0, 1, **profiles[4]),
    ]
    messages = [
        message_row(*pair, "2023-07-01", **profiles[pair[0]])
        for pair in [(1, 2), (2, 1), (3, 1)]
    ]
    logs = create_df(spark, feed, schemas.FEED), create_df(
        spark, messages, schemas.MESSAGES
    )
    reconciliation = reconcile_slices(
        build_daily_slices(*logs), build_daily_slices(*logs, legacy=True)
    )
    views = reconciliation.where(
        "measure = 'views' AND dimension = 'age' AND current_value > 0"
    )
    assert collect_sorted_tuples(
        views, "dimension_value", "current_value", "legacy_value", "difference"
    ) == [
        ("1", 3, 6, -3),
        ("4", 1, 0, 1),
    ]


def test_weekly_cohorts_start_on_monday_and_exclude_incomplete_week(spark):
    visits = [
        (1, "07-02"),
        (1, "07-03"),
        (1, "07-09"),
        (2, "06-26"),
        (2, "07-17"),
        (3, "07-16"),
        (4, "07-17"),
    ]
    feed = create_df(
        spark, [feed_row(user, f"2023-{day}") for user, day in visits], schemas.FEED
    )
    retention = compute_weekly_retention(feed, date(2023, 7, 19))
    assert collect_sorted_tuples(
        retention, "string(cohort_week)", "week_offset", "cohort_size", "retention"
    ) == [
        ("2023-06-26", 0, 2, 1),
        ("2023-06-26", 1, 2, 0.5),
        ("2023-06-26", 2, 2, 0),
        ("2023-07-10", 0, 1, 1),
    ]


def test_loss_ranking_includes_segments_dropping_to_zero_and_breaks_ties_by_name(spark):
    daily_users_by_os = {
        "a": (3, 1),
        "b": (2, 0),
        "c": (4, 1),
        "d": (1, 5),
        "e": (2, 1),
    }
    rows = [
        feed_row(user, f"2023-07-0{day}", os=os_name)
        for os_name, counts in daily_users_by_os.items()
        for day, count in enumerate(counts, 1)
        for user in range(count)
    ]
    top_segments = find_top_loss_segments(
        create_df(spark, rows, schemas.FEED),
        DateRange.parse("2023-07-01..2023-07-02"),
        3,
        ["os"],
    )
    assert collect_sorted_tuples(
        top_segments, "loss_rank", "dimension_value", "loss"
    ) == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]


def test_split_balance(spark, experiment):
    assignments = [
        *((user, 1) for user in range(12)),
        *((user, 2) for user in range(11, 15)),
        (0, None),
        (20, 3),
    ]
    feed = create_df(
        spark,
        [feed_row(user, "2023-07-01", exp_group=group) for user, group in assignments],
        schemas.FEED,
    )
    assert experiments.check_split_balance(feed, experiment).first() == approx(
        (1, 12, 4, 1, 1, 4, erfc(sqrt(2)))
    )


def test_min_detectable_effect_is_2_8_standard_errors(spark):
    # Both arms have the CTRs 0.1 and 0.3, so the standard error is sqrt(0.02 / 2 + 0.02 / 2).
    units, registry = create_units_and_registry(
        spark, [(1, 10), (3, 10)], [(1, 10), (3, 10)]
    )
    result = experiments.compute_min_detectable_effect(
        with_adjusted_metrics(units, registry), registry
    )
    ctr_mde = 2.801585 * sqrt(0.02)
    assert collect_sorted_tuples(
        result, "metric", "detectable_effect", "detectable_lift"
    ) == [
        ("ctr", approx(ctr_mde), approx(ctr_mde / 0.2)),
        ("linearized_likes", approx(10 * ctr_mde), approx(10 * ctr_mde / 2)),
        ("smoothed_ctr", approx(ctr_mde * 10 / 15), approx(ctr_mde * 10 / 15 / 0.2)),
    ]


@pytest.fixture
def four_users(spark):
    """Day 1 (iOS): control CTRs are 0 and 0.5, treatment CTRs 0.5 and 1. Day 3 (Android): user 4 has only views."""
    first_day = [(1, 1, 0), (2, 1, 1), (3, 2, 1), (4, 2, 2)]
    rows = [
        make_reaction_rows(user, "2023-07-01", likes, 2, exp_group=group, os="iOS")
        for user, group, likes in first_day
    ]
    return create_df(
        spark,
        sum(rows, make_reaction_rows(4, "2023-07-03", 0, 2, exp_group=2, os="Android")),
        schemas.FEED,
    )


def test_segment_effects_use_only_rows_in_segment(four_users, experiment):
    effects = experiments.compute_segment_effects(four_users, experiment, ["os"])
    assert collect_sorted_tuples(
        effects, "dimension_value", *experiments.TEST_COLUMNS
    ) == [
        ("Android", 0, 1, None, None, None, None),
        ("iOS", 2, 2, 0.5, approx(-sqrt(2)), approx(2), approx(1 - sqrt(0.5))),
    ]


def test_cumulative_tests_carry_units_forward_over_inactive_days(
    four_users, experiment
):
    daily_tests = experiments.run_cumulative_daily_tests(
        four_users, experiment, date(2023, 7, 5)
    )
    assert collect_sorted_tuples(
        daily_tests, "day(through_date)", "n_treatment", "effect"
    ) == [
        (1, 2, 0.5),
        (2, 2, 0.5),
        (3, 2, 0.25),
        (4, 2, 0.25),
    ]


def test_scorecard_counts_only_delivered_messages_within_period(
    spark, four_users, experiment
):
    messages = [
        message_row(3, 1, "2023-07-07"),
        message_row(3, None, "2023-07-07"),
        message_row(1, 3, "2023-07-08"),
    ]
    scorecard = experiments.build_metric_scorecard(
        four_users, create_df(spark, messages, schemas.MESSAGES), experiment
    )
    expected_effects = {
        "likes": 1,
        "views": 1,
        "linearized_likes": 0.75,
        "active_days": 0.5,
        "messages_sent": 0.5,
    }
    assert (
        dict(collect_sorted_tuples(scorecard, "metric", "effect")) == expected_effects
    )


def test_cuped_reduces_variance_and_preserves_effect(spark, experiment):
    # Likes per ten views before and during the experiment. Slope 1 gives adjusted CTRs 0.4, 0.2, 0.3 vs. 0.4, 0.6, 0.5.
    users = [(1, 1, 2), (1, 5, 4), (1, None, 3), (2, 1, 2), (2, 5, 8), (2, None, 5)]
    rows = make_reaction_rows(2, "2023-06-23", 9, 10)
    for user, (group, pre_period_likes, experiment_likes) in enumerate(users):
        rows += make_reaction_rows(
            user, "2023-07-07", experiment_likes, 10, exp_group=group
        )
        rows += (
            make_reaction_rows(user, "2023-06-24", pre_period_likes, 10)
            if pre_period_likes
            else []
        )
    result = run_cuped_tests(create_df(spark, rows, schemas.FEED), experiment.table)
    assert result.drop("p_value").first() == approx(
        (1, 6, 4, 1, 0.2, 0.2, sqrt(0.02 / 3))
    )


@pytest.fixture
def contest(spark):
    """Posts 1-4 are entries. Before the contest, author 10 had already posted and only users 10 and 20 were friends."""
    post_specs = [
        (10, "#Tag!"),
        (11, "a #tag"),
        (None, "#tag #tag"),
        (11, "#TAG"),
        (10, "#tags"),
        (12, None),
    ]
    posts = [
        (post_id, author, parse_utc("2023-07-02"), body)
        for post_id, (author, body) in enumerate(post_specs, 1)
    ]
    feed = [
        *make_reaction_rows(20, "2023-07-02", 2, 3, post_id=1),
        *make_reaction_rows(21, "2023-07-03 23:59:59", 2, 1, post_id=2),
        *make_reaction_rows(20, "2023-07-03", 3, 0, post_id=3),
        *make_reaction_rows(22, "2023-07-04", 9, 9, post_id=4),
        *make_reaction_rows(10, "2023-07-02", 8, 0, post_id=5),
    ]
    messages = [
        (10, 20, "06-01"),
        (20, 10, "07-01"),
        (21, 11, "06-01"),
        (11, 21, "07-02"),
        (10, 10, "06-01"),
    ]
    campaign = (1, date(2023, 6, 1), date(2023, 7, 2), date(2023, 7, 3), "#tag")
    return (
        create_df(spark, feed, schemas.FEED),
        create_df(
            spark,
            [
                message_row(sender, receiver, f"2023-{day}")
                for sender, receiver, day in messages
            ],
            schemas.MESSAGES,
        ),
        create_df(
            spark,
            [(0, 10, parse_utc("2023-07-01 23:59:59"), "#tag"), *posts],
            schemas.POSTS,
        ),
        contests.build_contest_registry(
            create_df(spark, [campaign], schemas.CAMPAIGNS)
        ),
    )


def test_contest_winners(contest):
    feed, _, posts, registry = contest
    winners = contests.rank_contest_winners(feed, posts, registry)
    assert collect_sorted_tuples(winners, "place", "post_id", "author_id", "likes") == [
        (1, 3, None, 3),
        (2, 1, 10, 2),
        (3, 2, 11, 2),
    ]


def test_contest_engagement(contest):
    assert collect_sorted_tuples(
        contests.compute_contest_engagement(*contest).drop("campaign_id"), "*"
    ) == [
        (False, 2, 2, 1, 8, 0, 0, None, 0, 0),
        (True, 4, 2, 1, 7, 4, 2, 1.75, 2, 3),
    ]
