"""KPIs, morning reports and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs import audience, dashboards, reports
from tidegauge.operators import kpis, sketches
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import filter_complete_days
from tidegauge.operators.segments import AUDIENCE_DIMENSIONS, SEGMENT_KEY, with_labels
from tidegauge.operators.series import preview_series
from tidegauge.plans.settings import AB_WEEK, NOW, RUN_DATE
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_logs

FEED_USE_OF_WRITERS = """
WITH readers AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM {feed}
    WHERE exp_group IS NOT NULL
      AND time >= timestamp_seconds(86400L * unix_date(:first_day))
      AND time < timestamp_seconds(86400L * (unix_date(:last_day) + 1))
    GROUP BY exp_group, user_id
), writers AS (
    SELECT DISTINCT user_id
    FROM {messages}
    WHERE time >= timestamp_seconds(86400L * unix_date(:first_day))
      AND time < timestamp_seconds(86400L * (unix_date(:last_day) + 1))
)
SELECT exp_group,
       writers.user_id IS NOT NULL AS is_writer,
       count(*) AS users,
       sum(likes) AS likes,
       sum(views) AS views,
       try_divide(sum(likes), sum(views)) AS ctr
FROM readers LEFT JOIN writers ON readers.user_id = writers.user_id
GROUP BY exp_group, is_writer
"""


def weekly_kpi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the morning report of DAU, likes, views and CTR for each of the last seven complete days."""
    return reports.report_week(
        spark, Dataset(sf_dir).feed, RUN_DATE, new_scratch_path(spark, "weekly-report")
    )


def daily_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the morning digest of yesterday's KPIs to an outbox and return it."""
    return reports.post_digest(
        spark, Dataset(sf_dir).feed, RUN_DATE, new_scratch_path(spark, "digest-outbox")
    )


def sql_template_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a parameterized SQL report comparing the feed usage of message senders and non-senders per arm."""
    feed, messages = Dataset(sf_dir).logs
    params = {"first_day": AB_WEEK.first, "last_day": AB_WEEK.last}
    return reports.run_sql(
        spark, FEED_USE_OF_WRITERS, {"feed": feed, "messages": messages}, params
    )


def daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feed DAU, likes, views, CTR and actions per user for each day."""
    return kpis.daily_kpis(to_feed_events(read_feed(spark, sf_dir)))


def segment_metric_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five daily KPIs for each OS, source, country and city, in long format."""
    return kpis.unpivot_kpis(
        kpis.compute_segment_kpis(
            to_feed_events(read_feed(spark, sf_dir)), AUDIENCE_DIMENSIONS
        ),
        SEGMENT_KEY,
    )


def series_head_and_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five points and the latest complete day of each city's DAU series."""
    location_cols = ["country", "city"]
    events = with_labels(
        to_feed_events(filter_complete_days(read_feed(spark, sf_dir), RUN_DATE)),
        location_cols,
    )
    preview = preview_series(
        kpis.daily_kpis(events, location_cols), location_cols, "event_date"
    )
    return preview.select(
        *location_cols, "event_date", "point_number", "dau", "is_latest"
    )


def combined_dau(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute app-wide and per-product DAU for each complete day."""
    logs = (filter_complete_days(log, RUN_DATE) for log in read_logs(spark, sf_dir))
    return kpis.compute_combined_dau(*logs)


def feed_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all-time and current-day users, likes, views and CTR for the feed dashboard."""
    return kpis.compute_feed_overview(read_feed(spark, sf_dir), NOW)


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the daily users of only the feed, only the messenger, or both."""
    return kpis.compute_audience_overlap(*read_logs(spark, sf_dir))


def dashboard_tables_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard tables as one consistent snapshot and return all panel and filter values."""
    return dashboards.refresh_dashboards(
        spark, *Dataset(sf_dir).logs, NOW, new_scratch_path(spark, "dashboards")
    )


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate DAU, WAU and MAU per country from stored daily sketches."""
    return audience.update_audience_sketches(
        spark, Dataset(sf_dir).feed, new_scratch_path(spark, "sketches")
    )


def approx_ctr_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate user CTR percentiles per day and arm, which can reveal a bimodal response to a treatment."""
    return sketches.estimate_ctr_quantiles(read_feed(spark, sf_dir))
