"""Finding a drop in the audience, and the users and segments behind it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from tidegauge.functions.clock import event_date, hour_of_day
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.filters import (
    filter_date_range,
    filter_days,
    filter_time_range,
)
from tidegauge.operators.frames import sum_by, with_zero_measures
from tidegauge.operators.kpis import daily_kpis, compute_segment_kpis
from tidegauge.operators.segments import (
    SEGMENT_KEY,
    aggregate_with_distinct_users,
    nullify_single_row_user_ids,
    with_labels,
)
from tidegauge.operators.series import build_date_spine
from tidegauge.periods import DateRange, start_of_day
from tidegauge.session import materialize

LOSS_DIMENSIONS = ("os", "country", "city")
USER_ATTRIBUTES = ("os", "country", "city", "source")
_AUDIENCE_COLUMNS = ("baseline_users", "day_users")
_CHANGE_EXPRS = (
    "day_users - baseline_users AS change",
    "try_divide(day_users - baseline_users, baseline_users) AS relative_change",
)


def _align_with_previous_day(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each day's ``dau`` twice: as that day's audience and as the next day's baseline. Sums pair them up."""
    return daily.selectExpr(
        *by,
        "stack(2, event_date, 0L, dau, date_add(event_date, 1), dau, 0L) AS (event_date, baseline_users, day_users)",
    )


def _align_with_baseline(
    daily: DataFrame, by: Sequence[str], day: date, baseline: date
) -> DataFrame:
    """Each day's ``dau`` in the column of the role that its day plays. Sums pair them up."""
    audiences = (
        F.when(col("event_date") == when, col("dau")).otherwise(0)
        for when in (baseline, day)
    )
    return daily.select(*by, *audiences).toDF(*by, *_AUDIENCE_COLUMNS)


def dau_change(feed: DataFrame, period: DateRange) -> DataFrame:
    """Day-over-day change of DAU on every day of the period; ``drop_rank`` 1 is the steepest fall."""
    daily = daily_kpis(to_feed_events(filter_date_range(feed, period)))
    silence = with_zero_measures(
        build_date_spine(feed.sparkSession, period), _AUDIENCE_COLUMNS
    )
    fell = col("change") < 0
    steepest_first = Window.partitionBy(fell).orderBy("relative_change", "event_date")
    return (
        sum_by(
            _align_with_previous_day(daily).unionByName(silence),
            ["event_date"],
            _AUDIENCE_COLUMNS,
        )
        .where(col("event_date") <= period.last)
        .withColumn(
            "baseline_users",
            F.when(col("event_date") > period.first, col("baseline_users")),
        )
        .selectExpr(
            "event_date",
            "day_users AS dau",
            "baseline_users AS previous_dau",
            *_CHANGE_EXPRS,
        )
        .withColumn("drop_rank", F.when(fell, row_number().over(steepest_first)))
    )


def compare_hourly_audience(feed: DataFrame, day: date, baseline: date) -> DataFrame:
    """Active users in each of the 24 hours of a day, against the same hour of the baseline day."""
    events = to_feed_events(filter_days(feed, [baseline, day])).withColumn(
        "hour_of_day", hour_of_day()
    )
    hourly = _align_with_baseline(
        daily_kpis(events, ["hour_of_day"]), ["hour_of_day"], day, baseline
    )
    silence = with_zero_measures(
        feed.sparkSession.range(24, numPartitions=1).selectExpr(
            "int(id) AS hour_of_day"
        ),
        _AUDIENCE_COLUMNS,
    )
    return sum_by(
        hourly.unionByName(silence), ["hour_of_day"], _AUDIENCE_COLUMNS
    ).selectExpr("*", *_CHANGE_EXPRS)


def compute_loss_by_segment(
    feed: DataFrame,
    day: date,
    baseline: date,
    dimensions: Sequence[str] = LOSS_DIMENSIONS,
) -> DataFrame:
    """The change of every segment's audience and of the total; ``loss_rank`` 1 lost most in its dimension."""
    daily = compute_segment_kpis(
        to_feed_events(filter_days(feed, [baseline, day])), dimensions, total=True
    )
    audiences = _align_with_baseline(daily, SEGMENT_KEY, day, baseline)
    worst_first = Window.partitionBy("dimension").orderBy("change", "dimension_value")
    return (
        sum_by(audiences, SEGMENT_KEY, _AUDIENCE_COLUMNS)
        .selectExpr("*", *_CHANGE_EXPRS)
        .withColumn("loss_rank", row_number().over(worst_first))
    )


def find_top_loss_segments(
    feed: DataFrame,
    period: DateRange,
    top: int = 5,
    dimensions: Sequence[str] = LOSS_DIMENSIONS,
) -> DataFrame:
    """For each day after the period's first, the segments that lost most users since the day before."""
    daily = compute_segment_kpis(
        to_feed_events(filter_date_range(feed, period)), dimensions
    )
    worst_first = Window.partitionBy("event_date", "dimension").orderBy(
        desc("loss"), "dimension_value"
    )
    return (
        sum_by(
            _align_with_previous_day(daily, SEGMENT_KEY),
            ["event_date", *SEGMENT_KEY],
            _AUDIENCE_COLUMNS,
        )
        .withColumn("loss", expr("baseline_users - day_users"))
        .where((col("loss") > 0) & (col("event_date") <= period.last))
        .withColumn("loss_rank", row_number().over(worst_first))
        .where(col("loss_rank") <= top)
        .select(
            "event_date",
            "dimension",
            "loss_rank",
            "dimension_value",
            *_AUDIENCE_COLUMNS,
            "loss",
        )
    )


def find_lost_users(
    feed: DataFrame, day: date, baseline: date, traits: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Users of the baseline day who stayed away on ``day``: their last traits, and when they came back."""
    expected = (
        filter_days(feed, [baseline])
        .groupBy("user_id", *traits)
        .agg(count("*").alias("baseline_rows"), F.max("time").alias("last_time"))
        .groupBy("user_id")
        .agg(
            F.sum("baseline_rows").alias("baseline_rows"),
            F.max(struct("last_time", *traits)).alias("last"),
        )
    )
    next_visits = (
        filter_time_range(feed, start=start_of_day(day))
        .groupBy("user_id")
        .agg(event_date(F.min("time")).alias("returned_on"))
    )
    return (
        expected.join(next_visits, "user_id", "left")
        .where(~col("returned_on").eqNullSafe(day))
        .select("user_id", "baseline_rows", "last.*", "returned_on")
    )


def profile_lost_users(
    feed: DataFrame, day: date, baseline: date, traits: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Lost against expected users for every combination of traits seen on the baseline day.

    A null trait means any value. ``expected_lost`` is what the combination would lose at the overall rate.
    """
    stayed = F.max(col("event_date") == day).over(Window.partitionBy("user_id"))
    visitors = (
        with_labels(to_feed_events(filter_days(feed, [baseline, day])), traits)
        .select("user_id", "event_date", *traits)
        .distinct()
        .withColumns({"baseline_users": lit(1), "lost_users": (~stayed).cast("int")})
        .where(col("event_date") == baseline)
    )
    # Each bit of ``subset`` says whether one trait keeps its value.
    combinations = (
        nullify_single_row_user_ids(visitors)
        .withColumn("subset", expr(f"explode(sequence(0, {2 ** len(traits) - 1}))"))
        .withColumns(
            {
                name: expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL)")
                for bit, name in enumerate(traits)
            }
        )
    )
    counts = materialize(
        aggregate_with_distinct_users(
            combinations, traits, ["baseline_users", "lost_users"]
        )
    )
    shares = counts.withColumn("loss_share", expr("lost_users / baseline_users"))
    everybody = coalesce(*traits).isNull()
    overall_share = shares.where(everybody).select("loss_share").scalar()
    return shares.where(~everybody).withColumn(
        "expected_lost", col("baseline_users") * overall_share
    )
