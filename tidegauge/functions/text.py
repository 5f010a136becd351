"""Column functions for labeling, message formatting and strict string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
    rlike,
    when,
)
from pyspark.sql.types import DataType

UNKNOWN = "unknown"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def label(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with ``unknown``."""
    return coalesce(col(column_name).cast("string"), lit(UNKNOWN))


def format_decimal(number: Column | str, decimal_places: int) -> Column:
    """Format a number with fixed decimal places and no exponent or thousands separators."""
    return replace(format_number(number, decimal_places), lit(","))


def format_message(template: str, *values: Column) -> Column:
    """Substitute values for the template's ``%s`` placeholders, rendering nulls as ``n/a``."""
    return format_string(
        template, *(coalesce(value.cast("string"), lit("n/a")) for value in values)
    )


def has_hashtag(text: Column | str, hashtag: Column | str) -> Column:
    """Check whether the text contains the hashtag, ignoring ASCII case. Prefixes of longer hashtags do not match."""
    escaped_hashtag = regexp_replace(hashtag, r"\p{Punct}", r"\\$0")
    return rlike(text, concat(lit("(?i)"), escaped_hashtag, lit("(?![A-Za-z0-9_])")))


def parse_strict_integer(text: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign, returning null on malformed input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if it is invalid or before 1970."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN) & (text >= "1970"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )
