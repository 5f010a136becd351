"""Tests for campaign impact estimation against a reference Kalman filter and synthetic effects."""

from datetime import timedelta
from itertools import product
from math import log

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    feed_row,
    create_df,
    collect_records,
    query_duckdb,
    write_logs,
    write_table,
)
from tidegauge.jobs.campaigns import measure_campaign, measure_regional_campaign
from tidegauge.operators import impact
from tidegauge.operators.controls import estimate_regional_impact
from tidegauge.periods import DateRange
from tidegauge.plans import campaigns, reporting_sql
from tidegauge.plans.settings import BEFORE_FLASH_MOB, FLASH_MOB
from tidegauge.sources import schemas
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.snapshots import SnapshotStore

DAYS = [*BEFORE_FLASH_MOB, *FLASH_MOB]


def run_filter(values, q):
    """Run a local-level Kalman filter with variance ratio q; return final level, noise variance and log-likelihood."""
    level = values[0]
    p = 1.0
    weighted_sse = 0.0
    log_variance_sum = 0.0
    for value in values[1:]:
        f, error = p + q + 1, value - level
        level = level + error * (p + q) / f
        p = (p + q) / f
        weighted_sse = weighted_sse + error**2 / f
        log_variance_sum = log_variance_sum + log(f)
    noise_variance = weighted_sse / (len(values) - 1)
    return (
        level,
        noise_variance,
        -((len(values) - 1) * log(noise_variance) + log_variance_sum) / 2,
    )


def get_country_series(tables):
    metrics = pd.DataFrame(
        query_duckdb(tables, reporting_sql.SEGMENT_METRIC_SERIES)
    ).query("dimension == 'country'")
    grouped = metrics.sort_values("event_date").groupby(["dimension_value", "metric"])
    return {key: series.set_index("event_date").value for key, series in grouped}


def fit(spark, series, campaign_period=FLASH_MOB):
    rows = [
        (str(name), day, float(value))
        for name, values in series.items()
        for day, value in zip(DAYS, values)
    ]
    metrics_df = create_df(spark, rows, "metric string, event_date date, value double")
    return impact.fit_baselines(
        impact.with_periods(metrics_df, BEFORE_FLASH_MOB, campaign_period), ["metric"]
    )


def test_level_fits_maximize_likelihood(spark, tables):
    baselines = {
        key: list(series[DAYS[0] : DAYS[40]])
        for key, series in get_country_series(tables).items()
    }
    fits = {
        (row["country"], row["metric"]): row
        for row in collect_records(campaigns.impact_level_fit(spark, tables))
    }
    assert set(fits) == {
        key
        for key, values in baselines.items()
        if len(values) >= 7 and len(set(values)) > 1
    }
    variance_ratios = np.geomspace(1e-8, 1e3, 1_000).tolist()
    for key, row in fits.items():
        assert row["n"] == len(baselines[key]) and 0 <= row["q"] <= 1_000
        actual = row["final_level"], row["noise_variance"], row["score"]
        assert actual == pytest.approx(run_filter(baselines[key], row["q"]))
        assert (
            row["score"]
            > max(run_filter(baselines[key], q)[2] for q in variance_ratios) - 0.005
        )


def test_detects_injected_level_shift_with_few_false_positives(spark):
    rng = np.random.default_rng(2)
    random_walks = (
        100 + rng.normal(0, 0.7, (300, 48)).cumsum(axis=1) + rng.normal(0, 1, (300, 48))
    )
    random_walks[:20, 41:] += 15
    fitted_df = fit(spark, dict(enumerate(random_walks)))
    summary = {
        int(row["metric"]): row
        for row in collect_records(impact.summarize_impact(fitted_df, ["metric"]))
    }
    assert all(summary[series_id]["significant"] for series_id in range(20))
    assert np.mean(
        [summary[series_id]["effect"] for series_id in range(20)]
    ) == pytest.approx(15, abs=1)
    assert (
        0.02
        < np.mean([summary[series_id]["significant"] for series_id in range(20, 300)])
        < 0.12
    )
    assert all(
        row["significant"] == (row["p_value"] < 0.025) for row in summary.values()
    )


def test_handles_constant_and_short_series(spark):
    fitted_df = fit(
        spark,
        {"flat": [0.1] * 48, "stepped": [0] * 41 + [2] * 7, "unjudged": [1, 2] * 20},
    )
    flat, stepped = collect_records(
        impact.with_summary_text(impact.summarize_impact(fitted_df, ["metric"])),
        "metric",
    )
    assert (flat["effect"], flat["p_value"], flat["significant"]) == (0, 0.5, False)
    assert (
        stepped["total_effect"],
        stepped["relative_effect"],
        stepped["p_value"],
    ) == (14, None, 0)
    expected_summary = "stepped increased by 2.0000 a day against an expected 0.0000; the effect is significant."
    assert stepped["summary"] == expected_summary


def test_gap_between_periods_widens_bounds(spark):
    series = {"walk": np.random.default_rng(4).normal(size=48).cumsum()}
    contiguous_rows = collect_records(
        impact.estimate_counterfactual(fit(spark, series), ["metric"]), "event_date"
    )
    (row_after_gap,) = collect_records(
        impact.estimate_counterfactual(
            fit(spark, series, DateRange(DAYS[-1], DAYS[-1])), ["metric"]
        )
    )
    assert (
        contiguous_rows[0]["high"]
        < contiguous_rows[-1]["high"]
        == pytest.approx(row_after_gap["high"])
    )


def test_evaluates_every_campaign_and_country_with_enough_data(spark, tables):
    expected = {}
    all_series = get_country_series(tables)
    for campaign in query_duckdb(tables, "FROM campaigns"):
        for key, series in all_series.items():
            baseline_values = series[
                campaign["pre_start"] : campaign["start_date"] - timedelta(days=1)
            ]
            campaign_values = series[campaign["start_date"] : campaign["end_date"]]
            if len(baseline_values) >= 7 and len(campaign_values):
                expected[campaign["campaign_id"], *key] = (
                    len(campaign_values),
                    pytest.approx(campaign_values.mean()),
                )
    rows = collect_records(campaigns.segment_campaign_impact(spark, tables))
    assert {
        tuple(row.values())[:3]: (row["days"], row["actual_mean"]) for row in rows
    } == expected
    assert all(row["effect_low"] <= row["effect"] <= row["effect_high"] for row in rows)


def test_expected_means_and_intervals_match_maximum_likelihood_fit(
    spark, sample_tables
):
    campaigns_by_id = {
        row["campaign_id"]: row for row in query_duckdb(sample_tables, "FROM campaigns")
    }
    all_series = get_country_series(sample_tables)
    within_tolerance = []
    for row in collect_records(campaigns.segment_campaign_impact(spark, sample_tables)):
        campaign = campaigns_by_id[row["campaign_id"]]
        days = row["days"]
        series = all_series[row["country"], row["metric"]]
        baseline_values = series[
            campaign["pre_start"] : campaign["start_date"] - timedelta(days=1)
        ].values
        if baseline_values.std() > 1e-9:
            q = max(
                [0, *np.geomspace(1e-5, 1e3, 60)],
                key=lambda q: run_filter(baseline_values, q)[2],
            )
            (level, noise_variance, _), p = run_filter(baseline_values, q), 1.0
            for _ in baseline_values[1:]:
                p = (p + q) / (p + q + 1)
            expected_width = (
                2
                * 1.96
                * np.sqrt(
                    noise_variance
                    * (p + (q * (days + 1) * (2 * days + 1) / 6 + 1) / days)
                )
            )
            level_error = abs(row["expected_mean"] - level) / baseline_values.std()
            within_tolerance.append(
                level_error < 0.1
                and 0.9
                < (row["effect_high"] - row["effect_low"]) / expected_width
                < 1.1
            )
    assert np.mean(within_tolerance) > 0.95


def test_cumulative_bounds_have_about_95_percent_coverage_for_zero_effect(spark):
    rng = np.random.default_rng(8)
    random_walks = {
        str(series_id): 100 + rng.normal(0, 0.7, 48).cumsum() + rng.normal(size=48)
        for series_id in range(600)
    }
    results = pd.DataFrame(
        collect_records(
            impact.estimate_counterfactual(fit(spark, random_walks), ["metric"])
        )
    )
    coverage = (
        ((results.cumulative_low < 0) & (results.cumulative_high > 0))
        .groupby(results.event_date)
        .mean()
    )
    assert coverage.between(0.89, 0.98).all()
    assert results.cumulative_effect.values == pytest.approx(
        (results.actual_total - results.expected_total).values
    )
    assert results.relative_low.values == pytest.approx(
        (results.cumulative_low / results.expected_total).values
    )


def test_report_totals_match_cumulative_counterfactual(spark, awkward_tables, tmp_path):
    summary_df = measure_campaign(
        spark, Dataset(awkward_tables).feed, BEFORE_FLASH_MOB, FLASH_MOB, str(tmp_path)
    )
    chart_rows = collect_records(
        SnapshotStore(spark, str(tmp_path)).read("chart"), "metric", "event_date"
    )
    query_df = (
        campaigns.impact_counterfactual(spark, awkward_tables)
        .where("campaign_id = 1")
        .drop("campaign_id")
    )
    assert_same_rows(
        query_df, [{name: row[name] for name in query_df.columns} for row in chart_rows]
    )
    latest_by_metric = {row["metric"]: row for row in chart_rows}
    for row, suffix in product(collect_records(summary_df), ("effect", "low", "high")):
        assert row[f"total_{suffix}"] == pytest.approx(
            latest_by_metric[row["metric"]][f"cumulative_{suffix}"]
        )
        assert row[f"relative_{suffix}"] == pytest.approx(
            latest_by_metric[row["metric"]][f"relative_{suffix}"]
        )
    assert len(chart_rows) == 5 * 6


def test_rejects_overlapping_periods(spark, awkward_tables, tmp_path):
    overlapping_baseline = DateRange(DAYS[0], FLASH_MOB.first)
    with pytest.raises(ValueError, match="must end before"):
        measure_campaign(
            spark,
            Dataset(awkward_tables).feed,
            overlapping_baseline,
            FLASH_MOB,
            str(tmp_path),
        )


def test_controls_separate_regional_effect_from_growth(spark, tmp_path):
    rng = np.random.default_rng(6)
    baseline_views = 100 + 3 * np.arange(48) + 15 * (np.arange(48) % 7 < 2)
    rows = []
    for user_id, (country, scale, lift) in enumerate(
        [("north", 1, 40), ("south", 1, 0), ("east", 3, 0), (None, 0.5, 0)]
    ):
        for step, day in enumerate(DAYS):
            views = int(
                scale * baseline_views[step]
                + rng.normal(0, 2)
                + lift * (day >= FLASH_MOB.first)
            )
            rows += [feed_row(user_id, str(day), country=country)] * views
    feed, _ = write_logs(tmp_path, rows)
    write_table(
        tmp_path / "campaigns.parquet",
        [(1, DAYS[0], FLASH_MOB.first, FLASH_MOB.last)],
        schemas.CAMPAIGNS,
    )
    write_table(
        tmp_path / "campaign_countries.parquet",
        [(1, " North")] * 2,
        schemas.CAMPAIGN_COUNTRIES,
    )

    report_df = measure_regional_campaign(
        spark, feed, BEFORE_FLASH_MOB, FLASH_MOB, ["north"], str(tmp_path / "report")
    )
    views = {
        row["country"]: row
        for row in collect_records(report_df.where("metric = 'views'"))
    }
    assert [views[country]["treated"] for country in ("north", "south", "unknown")] == [
        True,
        False,
        None,
    ]
    treated = views.pop("north")
    placebos = views.values()
    assert (
        treated["significant"] and treated["effect_low"] < 40 < treated["effect_high"]
    )
    assert len(placebos) == 3 and all(
        abs(row["relative_effect"]) < 0.02 for row in placebos
    )
    query_df = campaigns.campaign_impact_with_controls(spark, str(tmp_path)).drop(
        "campaign_id"
    )
    assert_same_rows(query_df, report_df.select(query_df.columns))


def simulate_campaigns(spark, num_campaigns, lifts, treatment_flags):
    """Return the estimated impact on views for simulated five-region campaigns, given lifts and treatment flags."""
    rng, rows = np.random.default_rng(9), []
    for campaign_id, (region, (lift, treated)) in product(
        range(num_campaigns), enumerate(zip(lifts, treatment_flags))
    ):
        for step, day in enumerate(DAYS):
            views = (1000 + 5 * step + 150 * (step % 7 < 2)) * (
                1 + lift * (day >= FLASH_MOB.first)
            ) + rng.normal(0, 25)
            rows.append(
                (campaign_id, str(region), treated, day, 100, 0, int(views), None, None)
            )
    base_schema = "campaign long, region string, treated boolean, event_date date, dau long, likes long, views long"
    kpis_df = create_df(
        spark, rows, f"{base_schema}, ctr double, actions_per_user double"
    )
    summary_df = estimate_regional_impact(
        impact.with_periods(kpis_df, BEFORE_FLASH_MOB, FLASH_MOB),
        "region",
        ["campaign"],
    )
    return pd.DataFrame(collect_records(summary_df.where("metric = 'views'")))


@pytest.mark.parametrize("lift", [0, 0.2])
def test_detects_regional_lift_with_placebo_false_positive_rate_near_5_percent(
    spark, lift
):
    summary = simulate_campaigns(
        spark, 150, [lift, 0, 0, 0, 0], [True, False, False, False, False]
    )
    treated = summary[summary.treated]
    assert set(summary.design) == {
        "regional"
    } and treated.relative_effect.mean() == pytest.approx(lift, abs=0.01)
    assert treated.significant.all() if lift else treated.significant.mean() < 0.12
    assert 0.02 < summary[~summary.treated].significant.mean() < 0.08


@pytest.mark.parametrize(
    ("listed", "design"),
    [
        ([True] * 5, "app_wide"),
        ([True, *[False] * 4], "no_valid_control"),
        ([None] * 5, "regions_unknown"),
    ],
)
def test_app_wide_lift_has_no_estimate_regardless_of_treatment_flags(
    spark, listed, design
):
    summary = simulate_campaigns(spark, 3, [1.2, 1, 1, 1, 1], listed)
    assert (
        len(summary) == 15
        and set(summary.design) == {design}
        and summary.effect.isna().all()
    )


def test_flash_mob_is_app_wide_and_photo_days_is_single_country(spark, sample_tables):
    summary = pd.DataFrame(
        collect_records(campaigns.campaign_impact_with_controls(spark, sample_tables))
    )
    assert set(summary.query("campaign_id == 801").design) == {"app_wide"}
    photo_days = summary.query("campaign_id == 803 and treated == True")
    assert set(photo_days.country) == {"Ostrakia"} and photo_days.significant.any()


def test_controls_handle_gaps_and_low_volume_countries(spark, awkward_tables):
    rows = collect_records(
        campaigns.campaign_impact_with_controls(spark, awkward_tables).where(
            "effect IS NOT NULL"
        )
    )
    assert rows and all(
        row["effect_low"] <= row["effect"] <= row["effect_high"] for row in rows
    )
