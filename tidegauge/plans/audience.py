"""User acquisition, retention and churn queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.audience import (
    diagnose_loss,
    publish_recent_retention,
    publish_retention,
)
from tidegauge.operators import cohorts, loss
from tidegauge.operators.filters import filter_complete_days
from tidegauge.plans.settings import (
    AD_BURST_DAY,
    DAY_BEFORE_DROP,
    DROP_DAY,
    HISTORY,
    RUN_DATE,
)
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed


def retention_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily cohort retention by acquisition source."""
    return publish_retention(
        spark, Dataset(sf_dir).feed, RUN_DATE, new_scratch_path(spark, "retention")
    )


def recent_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for the last 30 days' cohorts from the stored user table and that window's feed events."""
    output_dir = new_scratch_path(spark, "recent-retention")
    return publish_recent_retention(
        spark,
        Dataset(sf_dir).feed,
        f"{output_dir}/users",
        RUN_DATE,
        f"{output_dir}/cohorts",
    )


def weekly_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly cohort retention by acquisition source over complete calendar weeks."""
    return cohorts.compute_weekly_retention(read_feed(spark, sf_dir), RUN_DATE)


def retention_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare organic and paid user retention by days since first visit."""
    return cohorts.retention_gap(
        cohorts.compute_daily_retention(read_feed(spark, sf_dir), RUN_DATE),
        "organic",
        "ads",
    )


def ad_spike_followup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare churn between the ad burst cohort and all other paid users."""
    return cohorts.compare_cohort_churn(
        cohorts.compute_daily_retention(read_feed(spark, sf_dir), RUN_DATE),
        AD_BURST_DAY,
        "ads",
    )


def new_user_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new users per source and day, and flag anomalies."""
    return cohorts.detect_new_user_spikes(read_feed(spark, sf_dir), HISTORY)


def returning_users_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, continuing and returning users for each complete day."""
    return cohorts.count_returning_users(
        filter_complete_days(read_feed(spark, sf_dir), RUN_DATE)
    )


def dau_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day-over-day change in feed DAU and rank the drops."""
    return loss.dau_change(read_feed(spark, sf_dir), HISTORY)


def audience_loss_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank operating systems, countries and cities by user loss on the day of the DAU drop."""
    return diagnose_loss(
        spark,
        Dataset(sf_dir).feed,
        DROP_DAY,
        DAY_BEFORE_DROP,
        new_scratch_path(spark, "loss"),
    )


def hourly_audience_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hourly active users with the previous day to show whether the drop lasted all day."""
    return loss.compare_hourly_audience(
        read_feed(spark, sf_dir), DROP_DAY, DAY_BEFORE_DROP
    )


def lost_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users who were active the day before the DAU drop but not on the day of the drop."""
    return loss.find_lost_users(read_feed(spark, sf_dir), DROP_DAY, DAY_BEFORE_DROP)


def lost_user_traits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare actual and expected lost user counts for every combination of user attributes."""
    return loss.profile_lost_users(read_feed(spark, sf_dir), DROP_DAY, DAY_BEFORE_DROP)


def daily_loss_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top five operating systems, countries and cities by day-over-day user loss."""
    return loss.find_top_loss_segments(read_feed(spark, sf_dir), HISTORY)
