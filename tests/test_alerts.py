"""Tests for anomaly detection and the 15-minute alerting job."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_row,
    create_df,
    message_row,
    collect_records,
    write_logs,
)
from tidegauge.jobs.alerts import AlertOutbox, check_metrics
from tidegauge.operators.anomalies import (
    BandRule,
    detect_anomalies,
    compute_smoothed_bands,
)
from tidegauge.operators.lasting_faults import detect_sustained_anomalies
from tidegauge.operators.series import fill_gaps, get_latest_point
from tidegauge.plans.monitoring import time_of_day_anomalies
from tidegauge.plans.settings import FLASH_MOB, HISTORY

SERIES_SCHEMA = "metric string, ts long, value double"


def create_series_df(spark, **series):
    return create_df(
        spark,
        [
            (name, *point)
            for name, values in series.items()
            for point in enumerate(values)
        ],
        SERIES_SCHEMA,
    )


def test_detect_anomalies_returns_expected_bounds_and_flags(spark):
    series_df = create_series_df(
        spark,
        spike=[10, 12, 11, 13, 12, 11, 14, 40],
        usual=[10, 12, 11, 13, 12, 11, 14, 15],
        missing=[10, 12, 11, 13, 12, 11, 14, None],
        too_short=[10, 12, 11, 13, 99],
        flat=[5] * 6,
        off_flat=[5] * 5 + [6],
    )
    results = collect_records(
        get_latest_point(detect_anomalies(series_df), ["metric"], "ts")
    )
    expected_bounds = (pytest.approx(17 / 3), pytest.approx(53 / 3))
    assert {
        row["metric"]: (row["low"], row["up"], row["is_alert"]) for row in results
    } == {
        "spike": (*expected_bounds, 1),
        "usual": (*expected_bounds, 0),
        "missing": (*expected_bounds, 0),
        "too_short": (None, None, 0),
        "flat": (5, 5, 0),
        "off_flat": (5, 5, 1),
    }


@pytest.mark.parametrize("rule", [BandRule(), BandRule(2.5, 7)])
def test_smoothed_bands_match_pandas(spark, rule):
    values = pd.Series(np.random.default_rng(3).normal(50, 10, 60)).mask(
        lambda series: series.index == 30
    )
    trailing_window = values.shift().rolling(rule.history)
    q25 = trailing_window.quantile(0.25)
    q75 = trailing_window.quantile(0.75)
    raw_bounds = pd.DataFrame(
        {"low": q25 - rule.width * (q75 - q25), "up": q75 + rule.width * (q75 - q25)}
    )
    series_df = create_series_df(spark, noise=values.replace(np.nan, None))
    bands = pd.DataFrame(
        collect_records(compute_smoothed_bands(series_df, rule=rule), "ts")
    )
    pd.testing.assert_frame_equal(
        bands[["low", "up"]], raw_bounds.rolling(rule.history, 1, center=True).mean()
    )


def test_limiting_gap_fill_does_not_change_alerts(spark):
    rng = np.random.default_rng(5)
    rule = BandRule(0.5, 4)
    points = [
        (str(density), step, float(rng.integers(1, 4)))
        for density in (0.03, 0.2, 0.5, 0.9)
        for step in range(300)
        if rng.random() < density and step % 100 < 80
    ]

    def get_alerts(max_fill_length):
        filled_df = fill_gaps(
            create_df(spark, points, SERIES_SCHEMA),
            ["metric"],
            "ts",
            "value",
            0,
            299,
            max_fill_length,
        )
        return detect_anomalies(filled_df, rule=rule).where("is_alert = 1")

    assert_same_rows(get_alerts(rule.reach), get_alerts(None))


@pytest.fixture
def messenger_outage(tmp_path):
    """Write logs with steady traffic but no messages in the last complete 15-minute bucket, starting at 02:45."""
    times = [
        parse_utc("2023-07-09") + timedelta(minutes=15 * bucket)
        for bucket in range(96 + 12)
    ]
    return write_logs(
        tmp_path,
        [feed_row(1, time) for time in times],
        [message_row(1, 2, time) for time in times[:-1]],
    )


def test_outage_alerts_and_charts_are_not_duplicated_on_rerun(
    spark, messenger_outage, tmp_path
):
    outbox_path = str(tmp_path / "outbox")
    for now in ("2023-07-10 03:00:00", "2023-07-10 03:07:00"):
        check_metrics(spark, *messenger_outage, parse_utc(now), outbox_path, "/live")
    alerts = collect_records(AlertOutbox(spark, outbox_path).read(), "metric")
    assert [(row["metric"], row["ts"], row["dashboard_link"]) for row in alerts] == [
        (metric, parse_utc("2023-07-10 02:45:00"), "/live")
        for metric in ("messages", "messenger_users")
    ]
    assert (
        alerts[0]["message"]
        == "Alert: messages is at 0, a relative change of 1.00 from the previous value"
    )
    assert spark.read.parquet(f"{outbox_path}/charts").count() == 2 * (96 + 12)


def test_legacy_mode_misses_the_outage(spark, messenger_outage, tmp_path):
    outbox_path = str(tmp_path / "outbox")
    results = collect_records(
        check_metrics(
            spark,
            *messenger_outage,
            parse_utc("2023-07-10 03:07:00"),
            outbox_path,
            "/live",
            legacy=True,
        )
    )
    assert {(row["ts"], row["is_alert"]) for row in results} == {
        (parse_utc("2023-07-10 02:30:00"), 0)
    }
    assert AlertOutbox(spark, outbox_path).read().isEmpty()


def simulate_daily_alerts(spark, daily_factors, series=1):
    """Return alert counts per series and day for noisy 15-minute data with daily seasonality, scaled per day."""
    rng = np.random.default_rng(5)
    seasonality = 200 + 150 * np.sin(np.arange(96) * np.pi / 48)
    rows = [
        (
            str(series_id),
            parse_utc("2023-06-01") + timedelta(minutes=15 * step),
            float(value),
        )
        for series_id in range(series)
        for step, value in enumerate(
            rng.poisson(np.outer(daily_factors, seasonality).ravel())
        )
    ]
    result_df = detect_sustained_anomalies(
        create_df(spark, rows, "metric string, ts timestamp, value double")
    )
    return np.reshape(
        [row["is_alert"] for row in collect_records(result_df, "metric", "ts")],
        (series, -1, 96),
    ).sum(axis=2)


def test_sudden_outage_alerts_from_first_bucket(spark):
    values = [100.0 + bucket % 96 for bucket in range(14 * 96 + 40)] + [0.0] * 20
    rows = [
        ("views", parse_utc("2023-07-01") + timedelta(minutes=15 * step), value)
        for step, value in enumerate(values)
    ]
    result_df = detect_sustained_anomalies(
        create_df(spark, rows, "metric string, ts timestamp, value double")
    )
    assert [
        row["value"] for row in collect_records(result_df.where("is_alert = 1"))
    ] == [0] * 20


@pytest.mark.parametrize("days", [5, 30])
def test_alerts_persist_during_outage_and_clear_after_recovery(spark, days):
    (alert_counts,) = simulate_daily_alerts(spark, [1] * 30 + [0] * days + [1] * 8)
    assert (
        alert_counts[30 : 30 + days].tolist() == [96] * days
        and alert_counts[31 + days :].max() <= 2
    )


def test_two_percent_daily_decline_triggers_sustained_alerts_within_days(spark):
    (alert_counts,) = simulate_daily_alerts(
        spark, [*[1] * 30, *0.98 ** np.arange(1, 36)]
    )
    assert alert_counts[33:].tolist() == [96] * 32


@pytest.mark.parametrize("growth", [0, 0.01])
def test_noise_and_steady_growth_cause_few_false_positives(spark, growth):
    assert (
        simulate_daily_alerts(spark, 1 + growth * np.arange(60), series=8)[
            :, 12:
        ].mean()
        < 1
    )


def test_baseline_adapts_to_permanent_level_shift(spark):
    (alert_counts,) = simulate_daily_alerts(spark, [1] * 20 + [2] * 100)
    assert alert_counts[25:60].min() == 96 and alert_counts[-20:].mean() < 1


def test_sustained_anomaly_detection_has_no_lookahead_even_across_gaps(
    spark, awkward_tables
):
    result_df = time_of_day_anomalies(spark, awkward_tables)
    cutoff_filter = "ts < TIMESTAMP '2023-07-16 09:30:00Z'"
    assert_same_rows(
        detect_sustained_anomalies(result_df.where(cutoff_filter)),
        result_df.where(cutoff_filter),
    )


def test_doubled_views_during_flash_mob_alert_all_week(spark, sample_tables):
    view_alerts = collect_records(
        time_of_day_anomalies(spark, sample_tables).where(
            "metric = 'views' AND is_alert = 1"
        )
    )
    alert_counts = Counter(row["ts"].date() for row in view_alerts)
    assert (
        min(alert_counts[day] for day in FLASH_MOB) > 70
        and np.median([alert_counts[day] for day in HISTORY]) < 4
    )
