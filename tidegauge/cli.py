"""Command-line interface with one schedulable subcommand per job or stream, plus one for predefined queries.

Each subcommand's options are generated from its function's parameters. A source is either a Parquet path or a
``.json`` file with the fields of ``Source``. Using a file keeps connection settings out of the process list.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.jobs import (
    alerts,
    audience,
    campaigns,
    dashboards,
    experiments,
    exports,
    forecasts,
    increments,
    reports,
    slices,
    warehouse,
)
from tidegauge.operators.anomalies import BandRule
from tidegauge.periods import DateRange
from tidegauge.plans.catalog import QUERIES
from tidegauge.session import build_session
from tidegauge.sources.readers import Source
from tidegauge.streaming import daily, monitoring, users
from tidegauge.streaming.runner import monitor_stream


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    if name not in QUERIES:
        raise ValueError(f"no query is called {name}; choose from {', '.join(QUERIES)}")
    return QUERIES[name](spark, tables)


COMMANDS = (
    query,
    increments.land_logs,
    increments.update_users,
    exports.ingest_exports,
    slices.load_slices,
    slices.import_slices,
    slices.reload_slices,
    slices.withdraw_slices,
    slices.backfill_slices,
    warehouse.export_sql,
    reports.report_week,
    reports.post_digest,
    reports.restate_kpis,
    reports.audit_period,
    reports.run_sql,
    alerts.check_metrics,
    experiments.check_split,
    experiments.compare_arms,
    experiments.compare_linearized,
    audience.publish_retention,
    audience.publish_recent_retention,
    audience.diagnose_loss,
    dashboards.refresh_dashboards,
    audience.update_audience_sketches,
    campaigns.measure_campaign,
    campaigns.measure_regional_campaign,
    campaigns.report_contests,
    forecasts.forecast_audience,
    forecasts.fit_audience_models,
    forecasts.forecast_from_models,
    monitoring.follow_metrics,
    monitoring.follow_alerts,
    daily.follow_kpis,
    daily.follow_slices,
    users.follow_new_users,
    users.follow_experiments,
)
# These commands do not write their own output, so the CLI writes it for them.
_COMMANDS_REQUIRING_OUTPUT = (query, reports.run_sql, forecasts.forecast_from_models)


def _source(text: str) -> Source:
    return (
        Source(**json.loads(Path(text).read_text()))
        if text.endswith(".json")
        else Source(text)
    )


def _named_sources(text: str) -> dict[str, Source]:
    return {name: _source(location) for name, location in json.loads(text).items()}


def _arms(text: str) -> tuple[int, int]:
    control, treatment = text.split(",")
    return int(control), int(treatment)


def _rule(text: str) -> BandRule:
    width, history = text.split(",")
    return BandRule(float(width), int(history))


# Maps each parameter type to its parser function and the metavar shown in the help text.
_ARGUMENT_PARSERS: dict[object, tuple[Callable[[str], object], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    DateRange: (DateRange.parse, "FIRST..LAST"),
    Source: (_source, "SOURCE"),
    BandRule: (_rule, "WIDTH,HISTORY"),
    tuple[int, int]: (_arms, "CONTROL,TREATMENT"),
    Mapping[str, Source]: (_named_sources, "JSON"),
    Mapping[str, object]: (json.loads, "JSON"),
}


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if type_hint is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_sequence = get_origin(type_hint) is Sequence
    parse_value, metavar = _ARGUMENT_PARSERS[
        (
            get_args(type_hint)[0]
            if is_sequence or isinstance(type_hint, UnionType)
            else type_hint
        )
    ]
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=parse_value,
        metavar=metavar,
        nargs="+" if is_sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed ``command`` is the function to call with the subcommand's options."""
    parser = argparse.ArgumentParser(
        prog="tidegauge", description=__doc__.replace("``", "")
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default as Spark is configured"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(command=command)
        type_hints = get_type_hints(command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        if command in _COMMANDS_REQUIRING_OUTPUT:
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="a new folder for the whole result",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Batch results are written in full and previewed; streaming queries block until termination."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    output_path = (
        options.pop("output") if command in _COMMANDS_REQUIRING_OUTPUT else None
    )
    spark = SparkSession.getActiveSession() or build_session(master, spark_conf)
    result = command(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, StreamingQuery):
        monitor_stream(spark, result, options["progress"])
