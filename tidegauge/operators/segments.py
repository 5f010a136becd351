"""Segment breakdowns across multiple dimensions, in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, when

from tidegauge.functions.text import label
from tidegauge.operators.events import (
    AUDIENCE_COLUMNS,
    COUNTER_COLUMNS,
    with_audience_flags,
)
from tidegauge.operators.frames import sum_by

SEGMENT_KEY = ("dimension", "dimension_value")
AUDIENCE_DIMENSIONS = ("os", "source", "country", "city")


def with_labels(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Cast the attribute columns to strings, replacing nulls with ``unknown``."""
    return df.withColumns({name: label(name) for name in attributes})


def explode_segments(
    df: DataFrame, dimensions: Sequence[str], total: bool = False
) -> DataFrame:
    """Unpivot the dimension columns into ``dimension`` and ``dimension_value``, emitting each row once per dimension.

    If ``total`` is set, each row is also emitted for the ``('total', 'all')`` segment.
    """
    id_columns = [name for name in df.columns if name not in dimensions]
    labelled = with_labels(df, dimensions)
    if total:
        labelled = labelled.withColumn("total", lit("all"))
        dimensions = [*dimensions, "total"]
    return labelled.unpivot(id_columns, list(dimensions), *SEGMENT_KEY)


def build_segment_events(
    events: DataFrame, dimensions: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build counter rows per segment, pre-aggregating by user to avoid exploding the raw log."""
    return explode_segments(
        sum_by(events, [*by, "user_id", *dimensions], COUNTER_COLUMNS), dimensions
    )


def nullify_single_row_user_ids(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Set ``user_id`` to null for users with one row in their group, before ``aggregate_with_distinct_users``.

    These rows never need deduplication, however the group is subdivided. Most users' attributes do not change
    within a day, so most rows can be combined map-side instead of being shuffled for the exact distinct count.
    """
    user_row_count = count("*").over(Window.partitionBy("user_id", *by))
    return df.withColumn("user_id", when(user_row_count > 1, col("user_id")))


def aggregate_with_distinct_users(
    df: DataFrame, by: Sequence[str], flags: Sequence[str], counters: Sequence[str] = ()
) -> DataFrame:
    """Sum counters and count distinct users for each 0/1 flag, by group. Each null ``user_id`` is a separate user."""
    per_user = sum_by(df, [*by, "user_id"], [*flags, *counters])
    capped_flags = {
        name: expr(f"if(user_id IS NULL, {name}, least({name}, 1))") for name in flags
    }
    return sum_by(per_user.withColumns(capped_flags), by, [*flags, *counters])


def aggregate_segment_totals(
    events: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = ("event_date",),
    total: bool = False,
) -> DataFrame:
    """Aggregate exact user counts and counters per segment and group. Users count in every segment they appear in."""
    per_user = with_audience_flags(
        sum_by(events, [*by, "user_id", *dimensions], COUNTER_COLUMNS)
    )
    segmented = explode_segments(
        nullify_single_row_user_ids(per_user, by), dimensions, total
    )
    return aggregate_with_distinct_users(
        segmented, [*SEGMENT_KEY, *by], AUDIENCE_COLUMNS, COUNTER_COLUMNS
    )
