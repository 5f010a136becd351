"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tests.support import feed_row, write_logs
from tidegauge.cli import build_parser, main
from tidegauge.jobs.experiments import compare_linearized
from tidegauge.periods import DateRange
from tidegauge.sources.readers import Source
from tidegauge.sources.snapshots import SnapshotStore


def test_parses_options_into_typed_arguments(tmp_path):
    config_path = tmp_path / "feed.json"
    config_path.write_text(
        json.dumps(
            {"location": "logs.feed", "format": "table", "renames": {"who": "user_id"}}
        )
    )
    command = f"compare-linearized --feed {config_path} --period 2023-07-01..2023-07-07 --pairs 1,2 0,3 --output out"
    assert vars(build_parser().parse_args(command.split())) == {
        "master": None,
        "conf": [],
        "command": compare_linearized,
        "feed": Source("logs.feed", "table", renames={"who": "user_id"}),
        "period": DateRange(date(2023, 7, 1), date(2023, 7, 7)),
        "pairs": [(1, 2), (0, 3)],
        "output": "out",
    }


def test_report_week_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args("report-week --feed feed --output out".split())
    assert "required: --run-date" in capsys.readouterr().err


def test_runs_batch_query_and_streaming_commands(spark, tmp_path, capsys):
    feed, _ = write_logs(tmp_path, [feed_row(1, "2023-07-09 12:00:00")])
    main(
        f"post-digest --feed {feed.location} --run-date 2023-07-10 --outbox {tmp_path}/outbox".split()
    )
    assert "DAU: 1" in capsys.readouterr().out
    main(
        f"query --name daily_kpis --tables {tmp_path} --output {tmp_path}/kpis".split()
    )
    assert "actions_per_user" in capsys.readouterr().out
    main(
        f"follow-new-users --feed {feed.location} --target {tmp_path}/users --progress {tmp_path}/progress".split()
    )
    assert SnapshotStore(spark, f"{tmp_path}/users").read("new_users").count() == 1


def test_commands_without_sink_require_output_and_write_all_rows(spark, tmp_path):
    feed, _ = write_logs(
        tmp_path, [feed_row(1, f"2023-07-{day:02d}") for day in range(1, 31)]
    )
    main(
        f"fit-audience-models --feed {feed.location} --period 2023-07-01..2023-07-30 --target {tmp_path}/fit".split()
    )
    commands = {
        "query": ["--name", "daily_kpis", "--tables", str(tmp_path)],
        "run-sql": [
            "--statement",
            "FROM {feed}",
            "--sources",
            json.dumps({"feed": feed.location}),
        ],
        "forecast-from-models": ["--models", f"{tmp_path}/fit"],
    }
    for command, options in commands.items():
        with pytest.raises(SystemExit):
            main([command, *options])
        main([command, *options, "--output", str(tmp_path / command)])
        assert spark.read.parquet(str(tmp_path / command)).count() == 30
