"""Histogram bin counts for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidegauge.operators.joins import join_lookup
from tidegauge.operators.series import fill_gaps


def build_histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    split_by: Sequence[str] = (),
    bins: int = 50,
    max_groups: int | None = None,
    keep_empty: bool = False,
    constant_bin: int = 0,
) -> DataFrame:
    """Count rows in ``bins`` equal-width bins between each group's minimum and maximum value.

    ``split_by`` subgroups are counted separately but share bin edges, so they can be plotted on one axis.
    ``max_groups`` is an upper bound on the number of ``by`` groups, if known. Empty bins are omitted unless
    ``keep_empty`` is set. If a group has one distinct value, its bins have zero width and all rows go to ``constant_bin``.
    """
    non_null_df = df.where(f"{value_col} IS NOT NULL").select(*by, *split_by, value_col)
    bounds = non_null_df.groupBy(*by).agg(
        F.min(value_col).alias("least"),
        (F.max(value_col) - F.min(value_col)).alias("span"),
    )
    # The epsilon prevents floating-point error from moving a value on a bin edge into the lower bin.
    clamped_bin_sql = (
        f"least(floor({bins:d} * ({value_col} - least) / span + 1e-9), {bins - 1:d})"
    )
    bin_sql = f"if(span = 0, {constant_bin:d}, {clamped_bin_sql})"
    group_cols = [*by, *split_by, "least", "span"]
    counts = (
        join_lookup(non_null_df, bounds, by, max_groups)
        .groupBy(*group_cols, expr(f"int({bin_sql}) AS bin"))
        .count()
    )
    if keep_empty:
        counts = fill_gaps(counts, group_cols, "bin", "count", 0, bins - 1)
    return counts.selectExpr(
        *by,
        *split_by,
        "int(bin) AS bin",
        f"least + bin * span / {bins:d} AS bin_low",
        f"least + (bin + 1) * span / {bins:d} AS bin_high",
        "count",
    )
