"""Column expressions for time series stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit


def array_sum(array_col: Column | str) -> Column:
    """Sum the elements of an array in order."""
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def array_tail(array_col: str, count: int) -> Column:
    """Return the last ``count`` elements of an array column, left-padded with nulls if it has fewer."""
    return expr(
        f"transform(sequence(-{count:d}, -1), back -> get({array_col}, size({array_col}) + back))"
    )
