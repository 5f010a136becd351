"""Daily activity totals by gender, operating system and age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tidegauge.operators.activity import (
    PROFILE_COLUMNS,
    legacy_user_activity,
    user_daily_activity,
)
from tidegauge.operators.frames import sum_by, union_all
from tidegauge.operators.segments import SEGMENT_KEY, explode_segments

SLICE_KEY = ("event_date", *SEGMENT_KEY)
SLICE_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def aggregate_slices(
    activity: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Aggregate user-day rows by date and dimension value, for all dimensions in a single pass.

    ``users_sent`` and ``users_received`` sum per-user counts, so they count user pairs, not distinct users.
    """
    return sum_by(explode_segments(activity, dimensions), SLICE_KEY, SLICE_MEASURES)


def build_daily_slices(
    feed: DataFrame, messages: DataFrame, legacy: bool = False
) -> DataFrame:
    """Build slices for every date in the logs, using ``legacy_user_activity`` if ``legacy`` is set."""
    activity_fn = legacy_user_activity if legacy else user_daily_activity
    return aggregate_slices(activity_fn(feed, messages))


def check_daily_balance(slices: DataFrame) -> DataFrame:
    """Return one row per date, flagged ``balanced`` if all dimensions are present and their totals match."""
    totals = sum_by(slices, ["event_date", "dimension"], SLICE_MEASURES)
    totals_match = " AND ".join(
        f"min({measure}) = max({measure})" for measure in SLICE_MEASURES
    )
    balanced = expr(f"count(*) = {len(PROFILE_COLUMNS)} AND {totals_match}").alias(
        "balanced"
    )
    return totals.groupBy("event_date").agg(balanced)


def deduplicate_slices(slices: DataFrame) -> DataFrame:
    """Deduplicate by slice key, keeping the row with the largest measures, compared in column order.

    ``copies`` is the number of input rows for the key.
    """
    return (
        slices.groupBy(*SLICE_KEY)
        .agg(F.max(struct(*SLICE_MEASURES)).alias("kept"), count("*").alias("copies"))
        .select(*SLICE_KEY, "kept.*", "copies")
    )


def reconcile_slices(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare two slice tables, returning one row per key and ``measure``. Missing values default to 0."""
    unpivoted_dfs = (
        df.unpivot(list(SLICE_KEY), list(SLICE_MEASURES), "measure", value_column)
        for value_column, df in (("current_value", current), ("legacy_value", legacy))
    )
    comparison = sum_by(
        union_all(unpivoted_dfs).fillna(0),
        [*SLICE_KEY, "measure"],
        ["current_value", "legacy_value"],
    )
    return comparison.withColumn("difference", expr("current_value - legacy_value"))
