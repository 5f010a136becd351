"""Tests for the physical plan properties that let queries scale to much larger logs."""

import re
from datetime import date

import pytest

from tidegauge.operators.contests import build_contest_registry
from tidegauge.operators.kpis import build_kpi_report
from tidegauge.operators.sketches import build_audience_sketches
from tidegauge.operators.slices import build_daily_slices
from tidegauge.periods import DateRange, merge_date_ranges
from tidegauge.plans.catalog import QUERIES
from tidegauge.plans.settings import RUN_DATE
from tidegauge.sources.dataset import read_feed, read_logs, read_table

ONE_PASS_QUERIES = (
    "segment_metric_series",
    "user_daily_activity",
    "anomaly_history",
    "ctr_mann_whitney_tests",
    "bucket_ctr_table",
    "bootstrap_ctr_difference",
    "experiment_daily_progress",
    "retention_gap",
    "dau_change",
    "segment_campaign_impact",
    "forecast_holdout_comparison",
)


def get_executed_plan(df, capsys):
    """Execute ``df`` and return its formatted plan: the operator tree followed by operator details."""
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_kpi_report_prunes_columns_and_pushes_down_time_filter(
    spark, awkward_tables, capsys
):
    plan = get_executed_plan(
        build_kpi_report(read_feed(spark, awkward_tables), RUN_DATE), capsys
    )
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,", plan
    )


def test_contest_date_ranges_are_pushed_down_to_post_and_feed_scans(
    spark, sample_tables, capsys
):
    plan = get_executed_plan(
        QUERIES["campaign_top_posts"](spark, sample_tables), capsys
    )
    ranges = build_contest_registry(
        read_table(spark, sample_tables, "campaigns")
    ).ranges
    assert len(ranges) > 1
    for column in ("time", "created_at"):
        filters = re.search(rf"PushedFilters: .*\({column},.*", plan)[0]
        assert (
            filters.count(f"GreaterThanOrEqual({column},")
            == filters.count(f"LessThan({column},")
            == len(ranges)
        )


def test_merge_date_ranges_closes_smallest_gaps_first():
    def july_range(first_day, last_day):
        return DateRange(date(2023, 7, first_day), date(2023, 7, last_day))

    ranges = [
        july_range(20, 21),
        july_range(1, 5),
        july_range(2, 3),
        july_range(6, 6),
        july_range(9, 9),
        july_range(30, 31),
    ]
    assert merge_date_ranges(ranges) == [
        july_range(1, 6),
        july_range(9, 9),
        july_range(20, 21),
        july_range(30, 31),
    ]
    assert merge_date_ranges(ranges, at_most=2) == [
        july_range(1, 9),
        july_range(20, 31),
    ]


def test_audience_sketches_do_not_shuffle_by_user_id(spark, awkward_tables, capsys):
    plan = get_executed_plan(
        build_audience_sketches(read_feed(spark, awkward_tables), ["country"]), capsys
    )
    assert "partial_hll_sketch_agg" in plan and not re.search(
        r"hashpartitioning\([^)]*user_id", plan
    )


def test_daily_slices_scan_each_log_once(spark, awkward_tables, capsys):
    plan = get_executed_plan(
        build_daily_slices(*read_logs(spark, awkward_tables)), capsys
    )
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 2


@pytest.mark.parametrize("name", ONE_PASS_QUERIES)
def test_query_scans_feed_once_and_avoids_unscalable_operators(
    spark, awkward_tables, capsys, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_tables), capsys)
    final_plan = plan.partition("== Initial Plan ==")[0]
    feed_scan_ids = re.findall(
        r"\((\d+)\) Scan parquet \n(?:.+\n)*?Location: .*feed_actions", plan
    )
    assert (
        sum(f"Scan parquet  ({scan_id})" in final_plan for scan_id in feed_scan_ids)
        == 1
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
