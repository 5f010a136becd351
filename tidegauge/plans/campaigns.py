"""Marketing campaign impact and engagement queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.campaigns import measure_campaign, report_contests
from tidegauge.operators import impact
from tidegauge.operators.contests import build_contest_registry, rank_contest_winners
from tidegauge.operators.controls import estimate_regional_impact, with_treatment
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import filter_date_range
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.kpis import daily_kpis, unpivot_kpis
from tidegauge.operators.segments import with_labels
from tidegauge.plans.settings import BEFORE_FLASH_MOB, FLASH_MOB
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset, read_feed, read_table

_COUNTRY_SERIES = ("campaign_id", "country", "metric")
_EFFECT = (
    "days",
    "actual_mean",
    "expected_mean",
    "effect",
    "effect_low",
    "effect_high",
    "relative_effect",
)


def _compute_kpis(feed: DataFrame, *by: str) -> DataFrame:
    return daily_kpis(with_labels(to_feed_events(feed), by), by)


def _load_campaign_kpis(
    spark: SparkSession, folder: str, *by: str
) -> tuple[DataFrame, PeriodRegistry]:
    campaigns = impact.build_campaign_registry(read_table(spark, folder, "campaigns"))
    return _compute_kpis(campaigns.narrow(read_feed(spark, folder)), *by), campaigns


def flashmob_impact_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the week-long flash mob's effect on five daily metrics, with intervals and significance."""
    output_dir = new_scratch_path(spark, "campaign-impact")
    summary = measure_campaign(
        spark, Dataset(sf_dir).feed, BEFORE_FLASH_MOB, FLASH_MOB, output_dir
    )
    return summary.drop("total_low", "total_high", "relative_low", "relative_high")


def campaign_top_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three entries by likes for each hashtag contest."""
    posts = read_table(spark, sf_dir, "posts")
    return rank_contest_winners(
        read_feed(spark, sf_dir),
        posts,
        build_contest_registry(read_table(spark, sf_dir, "campaigns")),
    )


def contest_engagement_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each contest's participation, engagement on entries versus other posts, and likes from friends."""
    dataset = Dataset(sf_dir)
    sources = *dataset.logs, dataset.source("posts"), dataset.source("campaigns")
    return report_contests(spark, *sources, new_scratch_path(spark, "contests"))


def impact_level_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a local level model per country and metric on the flash mob's pre-period."""
    kpis = _compute_kpis(
        filter_date_range(read_feed(spark, sf_dir), BEFORE_FLASH_MOB), "country"
    )
    return impact.fit_levels(unpivot_kpis(kpis, ["country"]), ["country", "metric"])


def _build_counterfactual(spark: SparkSession, folder: str, *figures: str) -> DataFrame:
    kpis, campaigns = _load_campaign_kpis(spark, folder)
    series_key = ["campaign_id", "metric"]
    observations = impact.with_campaign_periods(unpivot_kpis(kpis), campaigns)
    return impact.estimate_counterfactual(
        impact.fit_baselines(observations, series_key), series_key
    ).select(*series_key, "event_date", *figures)


def impact_counterfactual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily counterfactual metrics and the cumulative effect for each campaign."""
    return _build_counterfactual(
        spark, sf_dir, *impact.POINTWISE_COLUMNS, "cumulative_effect"
    )


def impact_cumulative_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each campaign's absolute and relative cumulative effects, both with 95% bounds."""
    return _build_counterfactual(spark, sf_dir, *impact.CUMULATIVE_COLUMNS)


def segment_campaign_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each campaign's mean daily effect on five metrics by country."""
    kpis, campaigns = _load_campaign_kpis(spark, sf_dir, "country")
    observations = impact.with_campaign_periods(
        unpivot_kpis(kpis, ["country"]), campaigns
    )
    summary = impact.summarize_impact(
        impact.fit_baselines(observations, _COUNTRY_SERIES), _COUNTRY_SERIES
    )
    return summary.select(*_COUNTRY_SERIES, *_EFFECT, "significant")


def campaign_impact_with_controls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each campaign's effect by country, using untreated countries as controls.

    ``campaign_countries`` lists the treated countries. If a campaign has no estimates, ``design`` gives the reason.
    """
    kpis, campaigns = _load_campaign_kpis(spark, sf_dir, "country")
    treated_countries = read_table(spark, sf_dir, "campaign_countries")
    flagged_kpis = with_treatment(
        impact.with_campaign_periods(kpis, campaigns),
        treated_countries,
        "country",
        ["campaign_id"],
    )
    return estimate_regional_impact(flagged_kpis, "country", ["campaign_id"]).select(
        *_COUNTRY_SERIES,
        "design",
        "treated",
        "control_weight",
        "control_r2",
        *_EFFECT,
        "p_value",
        "significant",
    )
