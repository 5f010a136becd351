"""Ratio expressions that return null on division by zero instead of raising an error or returning infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide


def safe_divide(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return the quotient, optionally rounded half to even to ``digits`` decimal places."""
    quotient = try_divide(numerator, denominator)
    return quotient if digits is None else rint(quotient * 10**digits) / 10**digits


def ctr(digits: int | None = None) -> Column:
    """Return the click-through rate, ``likes`` divided by ``views``."""
    return safe_divide("likes", "views", digits)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the absolute change as a fraction of the previous value."""
    return F.abs(1 - safe_divide(current, previous))
