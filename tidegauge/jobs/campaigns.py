"""Jobs that estimate campaign impact on daily feed metrics and report contest engagement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tidegauge.operators import impact
from tidegauge.operators.contests import (
    compute_contest_engagement,
    build_contest_registry,
)
from tidegauge.operators.controls import estimate_regional_impact, with_treatment
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import filter_days
from tidegauge.operators.kpis import daily_kpis, unpivot_kpis
from tidegauge.operators.segments import with_labels
from tidegauge.periods import DateRange
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.readers import Source, scan, scan_feed, scan_logs
from tidegauge.sources.snapshots import SnapshotStore


def _load_campaign_events(
    spark: SparkSession, feed: Source, baseline: DateRange, campaign: DateRange
) -> DataFrame:
    return to_feed_events(filter_days(scan_feed(spark, feed), [*baseline, *campaign]))


def measure_campaign(
    spark: SparkSession,
    feed: Source,
    baseline: DateRange,
    campaign: DateRange,
    output: str,
) -> DataFrame:
    """Publish a campaign's impact on five metrics as a ``summary`` table with verdicts and a daily ``chart`` table.

    Both include 95% intervals for the daily, cumulative and relative effects.
    Raises ``ValueError`` if the periods overlap or are out of order.
    """
    series = unpivot_kpis(
        daily_kpis(_load_campaign_events(spark, feed, baseline, campaign))
    )
    observations = impact.with_periods(series, baseline, campaign)
    fitted = materialize(impact.fit_baselines(observations, ["metric"]))
    tables = {
        "summary": impact.with_summary_text(
            impact.summarize_impact(fitted, ["metric"])
        ),
        "chart": impact.estimate_counterfactual(fitted, ["metric"]),
    }
    return SnapshotStore(spark, output).publish(tables)["summary"]


def measure_regional_campaign(
    spark: SparkSession,
    feed: Source,
    baseline: DateRange,
    campaign: DateRange,
    countries: Sequence[str],
    output: str,
) -> DataFrame:
    """Publish a campaign's impact in the treated countries, using all other countries as the control group."""
    kpis = daily_kpis(
        with_labels(
            _load_campaign_events(spark, feed, baseline, campaign), ["country"]
        ),
        ["country"],
    )
    observations = impact.with_periods(kpis, baseline, campaign).withColumn(
        "campaign_id", lit(1)
    )
    treated = spark.range(1, 2).select(
        col("id").alias("campaign_id"), explode(lit([*countries])).alias("country")
    )
    summary = estimate_regional_impact(
        with_treatment(observations, treated, "country", ["campaign_id"]),
        "country",
        ["campaign_id"],
    )
    return SnapshotStore(spark, output).replace("summary", summary.drop("campaign_id"))


def report_contests(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    posts: Source,
    campaigns: Source,
    output: str,
) -> DataFrame:
    """Publish a ``report`` of each hashtag contest's authors and the engagement of its entries versus other posts."""
    contests = build_contest_registry(scan(spark, campaigns, schemas.CAMPAIGNS))
    report = compute_contest_engagement(
        *scan_logs(spark, feed, messages), scan(spark, posts, schemas.POSTS), contests
    )
    return SnapshotStore(spark, output).replace("report", report)
