"""Tests for scheduled reports, KPI restatements, dashboards and approximate aggregates."""

from bisect import bisect_left, bisect_right
from datetime import date

from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_row,
    message_row,
    collect_records,
    query_duckdb,
    write_logs,
)
from tidegauge.jobs.audience import diagnose_loss, update_audience_sketches
from tidegauge.jobs.dashboards import refresh_dashboards
from tidegauge.jobs.reports import audit_period, post_digest, report_week, restate_kpis
from tidegauge.periods import DateRange
from tidegauge.plans import reporting, reporting_sql
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.snapshots import SnapshotStore

RUN_DATE = date(2023, 7, 10)
FEED = [
    feed_row(1, "2023-07-02 23:59:59"),
    feed_row(1, "2023-07-03 00:00:00", "like"),
    *[feed_row(1, "2023-07-09 12:00:00")] * 3,
    feed_row(2, "2023-07-09 12:00:00", "like", delay=23 * 3_600),
    feed_row(3, "2023-07-10 00:00:00"),
]


def test_rerun_overwrites_weekly_report(spark, tmp_path):
    for attempt, rows in enumerate([FEED[:3], FEED]):
        report_week(
            spark,
            write_logs(tmp_path / str(attempt), rows)[0],
            RUN_DATE,
            str(tmp_path / "reports"),
        )
    chart = collect_records(
        SnapshotStore(spark, str(tmp_path / "reports" / "2023-07-10")).read("chart")
    )
    assert [tuple(row.values()) for row in chart] == [
        (date(2023, 7, 3), 1, 1, 0, None),
        (date(2023, 7, 9), 2, 1, 3, 1 / 3),
    ]


def test_post_digest_writes_one_outbox_message_per_day(spark, tmp_path):
    (feed, _), outbox = write_logs(tmp_path, FEED), str(tmp_path / "outbox")
    for run_date in (date(2023, 7, 4), date(2023, 7, 5), RUN_DATE, RUN_DATE):
        post_digest(spark, feed, run_date, outbox)
    assert [
        row["message"]
        for row in collect_records(spark.read.parquet(outbox), "event_date")
    ] == [
        "Feed yesterday\nDAU: 1\nLikes: 1\nViews: 0\nCTR: n/a",
        "Feed yesterday\nDAU: 2\nLikes: 1\nViews: 3\nCTR: 0.333",
    ]


def test_restatement_updates_days_with_late_data_and_preserves_others(spark, tmp_path):
    target = str(tmp_path / "kpis")
    restate_kpis(spark, write_logs(tmp_path / "before", FEED[:5])[0], RUN_DATE, target)
    (kpis,) = collect_records(
        restate_kpis(
            spark, write_logs(tmp_path / "after", FEED)[0], RUN_DATE, target, days=2
        )
    )
    assert (kpis["late_rows"], kpis["reported_dau"], kpis["restated"]) == (1, 1, True)
    stored_kpis = collect_records(
        SnapshotStore(spark, target).read("daily_kpis"), "event_date"
    )
    assert [(row["dau"], row["likes"], row["views"]) for row in stored_kpis] == [
        (1, 0, 1),
        (1, 1, 0),
        (2, 1, 3),
    ]


def test_kpis_stored_before_report_cutoff_are_updated(spark, tmp_path):
    rows = [
        feed_row(1, "2023-07-09 23:00:00"),
        feed_row(2, "2023-07-09 23:00:00", delay=5 * 3_600),
    ]
    target = tmp_path
    for num_rows in (1, 2):
        kpis_df = restate_kpis(
            spark,
            write_logs(tmp_path / str(num_rows), rows[:num_rows])[0],
            RUN_DATE,
            str(target),
        )
    assert (
        not kpis_df.first().restated
        and SnapshotStore(spark, str(target)).read("daily_kpis").first().dau == 2
    )


def test_audit_period_upserts_by_date(spark, tmp_path):
    logs = write_logs(tmp_path, FEED)
    target = str(tmp_path / "audit")
    for period in ("2023-07-03..2023-07-09", "2023-07-09..2023-07-10"):
        audit_rows = collect_records(
            audit_period(spark, *logs, DateRange.parse(period), target), "event_date"
        )
    assert [(row["event_date"].day, row["repeated_rows"]) for row in audit_rows] == [
        (3, 0),
        (9, 2),
        (10, 0),
    ]


def test_diagnose_loss_publishes_chart_tables(spark, tmp_path):
    output_path = str(tmp_path / "loss")
    diagnose_loss(
        spark, write_logs(tmp_path, FEED)[0], RUN_DATE, date(2023, 7, 9), output_path
    )
    store = SnapshotStore(spark, output_path)
    assert [row["dau"] for row in collect_records(store.read("dau"), "event_date")] == [
        1,
        1,
        2,
        1,
    ]
    assert [
        row["change"] for row in collect_records(store.read("hours"), "hour_of_day")
    ] == [1, *[0] * 11, -2, *[0] * 11]


def test_dashboards_are_point_in_time_consistent(spark, tmp_path):
    feed_rows = [
        feed_row(1, "2023-07-01 10:00:00", os="iOS"),
        feed_row(1, "2023-07-10 10:00:00", os="Android"),
        feed_row(2, "2023-07-10 10:00:00", delay=3_600),
        feed_row(3, "2023-07-10 10:20:00"),
    ]
    logs = write_logs(
        tmp_path, feed_rows, [message_row(1, 2, "2023-07-10 10:01:00", os="Android")]
    )
    rows = collect_records(
        refresh_dashboards(
            spark, *logs, parse_utc("2023-07-10 10:20:00"), str(tmp_path / "dashboards")
        )
    )

    def get_values(panel, metric, dimension_value="all"):
        key = (panel, metric, dimension_value)
        return sorted(
            row["value"]
            for row in rows
            if (row["panel"], row["metric"], row["dimension_value"]) == key
        )

    assert {row["as_of"] for row in rows} == {parse_utc("2023-07-10 10:20:00")}
    assert (get_values("feed_totals", "users"), get_values("feed_totals", "views")) == (
        [1, 1],
        [1, 2],
    )
    assert get_values("feed_totals", "users", "iOS") == [0, 1]
    assert get_values("feed_daily", "dau") == [1, 1]
    assert get_values("live_quarter_hours", "feed_users") == [0] * (96 + 40) + [1]
    assert get_values("product_overlap", "both_products", "Android") == [1]


def test_incremental_dashboard_refresh_matches_full_rebuild(
    spark, awkward_tables, tmp_path
):
    def refresh(as_of, subdir):
        return collect_records(
            refresh_dashboards(
                spark,
                *Dataset(awkward_tables).logs,
                parse_utc(as_of),
                str(tmp_path / subdir),
            )
        )

    initial_rows = refresh("2023-07-14 12:00:00", "refreshed")
    refresh("2023-07-29 10:05:00", "refreshed")
    assert_same_rows(
        refresh("2023-07-30 18:07:00", "refreshed"),
        refresh("2023-07-30 18:07:00", "rebuilt"),
    )
    assert_same_rows(refresh("2023-07-14 12:00:00", "refreshed"), initial_rows)


def test_incremental_refresh_recomputes_only_days_with_new_data(spark, tmp_path):
    rows = [
        feed_row(1, "2023-07-01"),
        feed_row(2, "2023-07-02"),
        feed_row(1, "2023-07-10"),
    ]
    refresh_dashboards(
        spark,
        *write_logs(tmp_path / "before", rows),
        parse_utc("2023-07-10 10:00:00"),
        str(tmp_path / "out"),
    )
    # The second log also has a row with a backdated load time, which would appear if its day were recomputed.
    rows += [feed_row(3, "2023-07-02", delay=8.5 * 86_400), feed_row(4, "2023-07-01")]
    refresh_dashboards(
        spark,
        *write_logs(tmp_path / "after", rows),
        parse_utc("2023-07-10 13:00:00"),
        str(tmp_path / "out"),
    )
    store = SnapshotStore(spark, str(tmp_path / "out"))
    daily_rows = collect_records(
        store.read("feed_daily").where("dimension = 'total'"), "event_date"
    )
    assert [row["dau"] for row in daily_rows] == [1, 2, 1]
    assert (
        store.read("feed_totals")
        .where("dimension = 'total' AND scope = 'all_time'")
        .first()
        .users
        == 3
    )


def test_dashboard_filters_match_segment_metric_series(spark, sample_tables):
    dimension_filter = "dimension IN ('os', 'source', 'country')"
    panel_df = reporting.dashboard_tables_refresh(spark, sample_tables).where(
        f"panel = 'feed_daily' AND {dimension_filter}"
    )
    expected = query_duckdb(
        sample_tables,
        f"FROM ({reporting_sql.SEGMENT_METRIC_SERIES}) WHERE {dimension_filter}",
    )
    assert_same_rows(panel_df.select(*expected[0]), expected)


def test_approx_active_users_are_close_to_exact_counts(spark, tables):
    estimates = collect_records(
        reporting.approx_active_users(spark, tables), "country", "event_date"
    )
    exact_rows = query_duckdb(
        tables, f"{reporting_sql.EXACT_ACTIVE_USERS} ORDER BY country, event_date"
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (estimate["country"], estimate["event_date"]) == (
            exact["country"],
            exact["event_date"],
        )
        assert all(
            abs(estimate[metric] - exact[metric]) <= max(2, 0.05 * exact[metric])
            for metric in ("dau", "wau", "mau")
        )


def test_wau_and_mau_are_computed_from_stored_sketches(spark, tmp_path):
    target = str(tmp_path / "sketches")
    update_audience_sketches(spark, write_logs(tmp_path / "old", FEED[:-1])[0], target)
    new_feed, _ = write_logs(tmp_path / "new", FEED[-1:])
    latest_row = collect_records(
        update_audience_sketches(
            spark, new_feed, target, DateRange(RUN_DATE, RUN_DATE)
        ),
        "event_date",
    )[-1]
    assert (latest_row["dau"], latest_row["wau"], latest_row["mau"]) == (1, 3, 3)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, tables):
    exact_rows = query_duckdb(tables, reporting_sql.DAILY_USER_CTRS)
    ctrs = {(row["event_date"], row["exp_group"]): row["ctrs"] for row in exact_rows}
    quantiles = collect_records(reporting.approx_ctr_quantiles(spark, tables))
    assert len(quantiles) == 6 * len(ctrs)
    for row in quantiles:
        values = ctrs[row["event_date"], row["exp_group"]]
        rank = len(values) * row["pct"] / 100
        tolerance = 0.01 * len(values) + 1
        assert row["users"] == len(values) and row["ctr"] in values
        assert (
            bisect_left(values, row["ctr"]) + 1 - tolerance
            <= rank
            <= bisect_right(values, row["ctr"]) + tolerance
        )
