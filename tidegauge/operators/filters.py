"""Row filters for the logs. They compare stored columns with literals to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidegauge.periods import (
    TimeBuckets,
    DateRange,
    as_utc,
    merge_date_ranges,
    start_of_day,
)


def _time_range_predicate(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_column: str = "time",
) -> Column:
    has_event_date = "event_date" in df.columns
    predicates = [lit(True)]
    if start is not None:
        predicates.append(col(time_column) >= as_utc(start))
        if has_event_date:
            predicates.append(col("event_date") >= as_utc(start).date())
    if end is not None:
        predicates.append(col(time_column) < as_utc(end))
        if has_event_date:
            predicates.append(
                col("event_date") <= (as_utc(end) - timedelta.resolution).date()
            )
    return reduce(and_, predicates)


def filter_time_range(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return rows in ``[start, end)``, with partition pruning if the log is partitioned by ``event_date``."""
    return df.where(_time_range_predicate(df, start, end))


def filter_date_range(df: DataFrame, period: DateRange) -> DataFrame:
    """Return rows whose event time falls within the period."""
    return filter_time_range(df, period.start, period.end)


def filter_periods(
    df: DataFrame, periods: Iterable[DateRange], time_column: str = "time"
) -> DataFrame:
    """Return rows whose ``time_column`` falls within any of the periods."""
    return df.where(
        reduce(
            or_,
            (
                _time_range_predicate(df, period.start, period.end, time_column)
                for period in periods
            ),
            lit(False),
        )
    )


def filter_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return rows whose event time falls on any of the given days. Consecutive days are merged into one range."""
    return filter_periods(df, merge_date_ranges(DateRange(day, day) for day in days))


def filter_last_days(df: DataFrame, run_date: date, days: int) -> DataFrame:
    """Return rows from the last ``days`` complete days before ``run_date``."""
    return filter_date_range(df, DateRange.before(run_date, days))


def filter_complete_days(df: DataFrame, run_date: date) -> DataFrame:
    """Return rows from all days before ``run_date``, which is excluded as incomplete."""
    return filter_time_range(df, end=start_of_day(run_date))


def filter_closed_buckets(df: DataFrame, buckets: TimeBuckets) -> DataFrame:
    """Return rows whose event time falls within any of the buckets."""
    return filter_time_range(
        df, buckets.start_of(buckets.first), buckets.start_of(buckets.last + 1)
    )


def filter_groups(feed: DataFrame, groups: Iterable[int]) -> DataFrame:
    """Return rows in the given experiment arms."""
    return feed.where(col("exp_group").isin(sorted(set(groups))))
