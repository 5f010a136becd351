"""Low-cost approximate metrics for dashboards, using sketches whose size is bounded regardless of user count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
)

from tidegauge.functions.ratios import ctr
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.frames import sum_by
from tidegauge.operators.segments import with_labels

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
_LOG2_REGISTERS = 14
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

AUDIENCE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_audience_sketches(feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per day and group. Sketches can be merged over any period.

    Sketches are built map-side, so only one per task and group is shuffled, regardless of user count.
    """
    events = with_labels(to_feed_events(feed), by)
    return events.groupBy(*by, "event_date").agg(
        hll_sketch_agg("user_id", _LOG2_REGISTERS).alias("sketch")
    )


def estimate_rolling_audience(
    sketches: DataFrame,
    by: Sequence[str],
    window_days: Mapping[str, int] = AUDIENCE_WINDOW_DAYS,
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows ending on each sketch date, one column per window."""
    day_window = Window.partitionBy(*by).orderBy("day_number")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("sketch").over(day_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in window_days.items()
    )
    return sketches.withColumn("day_number", unix_date("event_date")).select(
        *by, "event_date", *estimates
    )


def estimate_ctr_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of user CTR per day and experiment arm, excluding users with no views."""
    group_key = ["event_date", "exp_group"]
    per_user = sum_by(
        to_feed_events(feed.where("exp_group IS NOT NULL")),
        [*group_key, "user_id"],
        ["likes", "views"],
    )
    quantiles = percentile_approx(
        ctr(), [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        per_user.where("views > 0")
        .groupBy(*group_key)
        .agg(count("*").alias("users"), quantiles.alias("ctr"))
        .select(
            *group_key,
            "users",
            inline(arrays_zip(lit(list(percentiles)).alias("pct"), "ctr")),
        )
        .select(*group_key, "pct", "users", "ctr")
    )
