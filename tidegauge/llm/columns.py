"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

# Composite key that identifies a row even when several rows share an ID.
ROW_KEY = ["doc_id", "text_key"]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a DataFrame of documents."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(sanitize_text(text), r"\s+"), "")


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    tmp_col = temp_column_name()
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_on_row_key(
    docs_df: DataFrame, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``lookup_df`` on ``ROW_KEY``, replacing existing columns with the same names.

    ``lookup_df`` must have at most one row per key. The added columns are null for unmatched documents.
    """
    tmp_col = temp_column_name()
    lookup_struct = col(tmp_col)
    # Comparing structs makes the join null-safe: null fields compare equal.
    join_condition = struct(*row_key_columns()) == struct(
        *(lookup_struct[key].alias(key) for key in ROW_KEY)
    )
    joined_df = docs_df.join(
        lookup_df.select(struct("*").alias(tmp_col)), join_condition, "left"
    )
    return joined_df.withColumns(
        {column: lookup_struct[column] for column in columns}
    ).drop(tmp_col)


def to_spark_type(arrow_type: pa.DataType | pa.Schema) -> DataType:
    """Convert an Arrow type or schema to a Spark type."""
    return from_arrow_type(
        pa.struct(arrow_type) if isinstance(arrow_type, pa.Schema) else arrow_type
    )


def arrow_batch_udf(
    return_type: pa.DataType,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a function over Arrow arrays as a Spark UDF.

    The UDF is marked nondeterministic so that pushing down a filter on its result cannot evaluate it twice.
    """
    return lambda func: arrow_udf(func, to_spark_type(return_type)).asNondeterministic()
