"""Date ranges and time buckets used as analysis parameters. All dates are in UTC."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ONE_DAY = timedelta(days=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def epoch_day(day: date) -> int:
    """Convert ``day`` to days since the Unix epoch."""
    return (day - EPOCH.date()).days


def epoch_micros(timestamp: datetime) -> int:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return (as_utc(timestamp) - EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it begins")

    @classmethod
    def before(cls, day: date, days: int) -> DateRange:
        """Return the lookback window of ``days`` complete days before ``day``."""
        return cls(day - timedelta(days=days), day - ONE_DAY)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range such as ``2024-01-01..2024-01-07``, or a single ISO date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @property
    def start(self) -> datetime | None:
        """The inclusive start timestamp, or None if unbounded (``date.min``)."""
        return None if self.first == date.min else start_of_day(self.first)

    @property
    def end(self) -> datetime | None:
        """The exclusive end timestamp, or None if unbounded (``date.max``)."""
        return None if self.last == date.max else start_of_day(self.last + ONE_DAY)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


def merge_date_ranges(
    periods: Iterable[DateRange], at_most: int | None = None
) -> list[DateRange]:
    """Merge overlapping or adjacent periods into sorted, disjoint ranges.

    If more than ``at_most`` ranges remain, merge across the smallest gaps to meet the limit.
    """
    merged: list[DateRange] = []
    for period in sorted(periods, key=lambda period: period.first):
        if merged and (period.first - merged[-1].last).days <= 1:
            merged[-1] = DateRange(merged[-1].first, max(merged[-1].last, period.last))
        else:
            merged.append(period)
    if at_most is None or len(merged) <= at_most:
        return merged
    indices_by_gap_desc = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1].last - merged[i].first
    )
    boundaries = [0, *sorted(indices_by_gap_desc[: at_most - 1]), len(merged)]
    return [
        DateRange(merged[start].first, merged[end - 1].last)
        for start, end in pairwise(boundaries)
    ]


@dataclass(frozen=True)
class TimeBuckets:
    """An inclusive range of fixed-width time buckets, indexed from the Unix epoch."""

    first: int
    last: int
    minutes: int = 15

    @classmethod
    def closed(cls, since: date, now: datetime, minutes: int = 15) -> TimeBuckets:
        """Return the buckets from the start of ``since`` up to, but excluding, the bucket containing ``now``."""
        duration = timedelta(minutes=minutes)
        return cls(
            (start_of_day(since) - EPOCH) // duration,
            (as_utc(now) - EPOCH) // duration - 1,
            minutes,
        )

    @classmethod
    def since_yesterday(cls, now: datetime, minutes: int = 15) -> TimeBuckets:
        """Return the closed buckets for yesterday and today."""
        return cls.closed(as_utc(now).date() - ONE_DAY, now, minutes)

    @property
    def seconds(self) -> int:
        """The bucket duration in seconds."""
        return 60 * self.minutes

    def start_of(self, bucket_index: int) -> datetime:
        """Return the start timestamp of the given bucket."""
        return EPOCH + timedelta(minutes=bucket_index * self.minutes)
