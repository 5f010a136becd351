"""UTC date and time bucket expressions, computed from epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from tidegauge.periods import SECONDS_PER_DAY, SECONDS_PER_HOUR


def bucket_number(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_seconds(bucket_index.cast("long") * bucket_seconds)


def time_bucket(timestamp: Column | str = "time", minutes: int = 15) -> Column:
    """Truncate ``timestamp`` to the start of its bucket."""
    return bucket_start(bucket_number(timestamp, 60 * minutes), 60 * minutes)


def event_date(timestamp: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(timestamp, SECONDS_PER_DAY).cast("int"))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return bucket_start(unix_date(day), SECONDS_PER_DAY)


def hour_of_day(timestamp: Column | str = "time") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(bucket_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def time_label(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``."""
    return format_string(
        "%02d:%02d", hour_of_day(timestamp), pmod(bucket_number(timestamp, 60), 60)
    )


def load_delay() -> Column:
    """Return the ingestion delay in seconds, from event ``time`` to ``loaded_at``."""
    return (unix_micros("loaded_at") - unix_micros("time")) / 1_000_000
