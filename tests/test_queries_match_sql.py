"""Tests that every catalog query expressible in SQL matches its reference SQL result."""

from functools import partial

import pytest

from tests.support import assert_same_rows, query_duckdb
from tidegauge.plans import (
    audience_sql,
    campaigns_sql,
    experiments_sql,
    forecasts_sql,
    monitoring_sql,
    reporting_sql,
    streams_sql,
    warehouse_sql,
)
from tidegauge.plans.catalog import QUERIES
from tidegauge.session import run_concurrently

MODULES = (
    warehouse_sql,
    reporting_sql,
    monitoring_sql,
    experiments_sql,
    audience_sql,
    campaigns_sql,
    forecasts_sql,
    streams_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


def check(spark, name, folder):
    try:
        assert_same_rows(
            QUERIES[name](spark, folder), query_duckdb(folder, STATEMENTS[name])
        )
    except AssertionError as exc:
        exc.add_note(f"on the tables in {folder}")
        raise


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, sample_tables, awkward_tables, name):
    run_concurrently(
        spark,
        *(
            partial(check, spark, name, folder)
            for folder in (sample_tables, awkward_tables)
        ),
    )
