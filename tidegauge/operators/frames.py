"""Common DataFrame helpers shared by the analyses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(rows: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures per group, preserving their column names."""
    return rows.groupBy(*by).agg(*(expr(f"sum({name}) AS {name}") for name in measures))


def with_zero_measures(groups: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add zero-valued measure columns. Union the result into a sum's input to include empty groups without a join."""
    return groups.selectExpr("*", *(f"0L AS {name}" for name in measures))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group key across all cores, for compute-intensive work on few rows.

    Spark sizes partitions by bytes and would otherwise run thousands of model fits in one task. A subsequent
    aggregation or window on the same keys reuses this shuffle.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *by) if by else rows
