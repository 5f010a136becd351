"""Ad hoc Spark SQL queries with named placeholders for tables and parameters."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class UnboundPlaceholder(ValueError):
    """Raised when a statement references a table or parameter that was not supplied."""


def sql_query(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement with ``{name}`` table placeholders and ``:name`` parameter markers.

    Spark binds the values as typed parameters, so they are never interpolated into the SQL text. Escape a literal
    brace by doubling it.
    """
    referenced_tables = {
        name for _, name, _, _ in Formatter().parse(statement) if name is not None
    }
    if missing := sorted(referenced_tables - set(tables)):
        raise UnboundPlaceholder(
            f"no table was given for {', '.join(f'{{{name}}}' for name in missing)}"
        )
    try:
        return spark.sql(statement, args=dict(params or {}), **tables)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            name = error.getMessageParameters()["name"]
            raise UnboundPlaceholder(f"no value was given for :{name}") from error
        raise
