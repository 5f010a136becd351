"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans import (
    audience,
    campaigns,
    experiments,
    forecasts,
    monitoring,
    reporting,
    resampling,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        warehouse,
        reporting,
        monitoring,
        experiments,
        resampling,
        audience,
        campaigns,
        forecasts,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
