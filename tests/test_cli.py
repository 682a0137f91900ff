"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from crewlens import cli
from crewlens.catalog import JOBS
from crewlens.sinks.releases import OutputFolder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_into_typed_job_parameters():
    parse_args = cli.build_parser().parse_args
    dir_args = ["--data-dir", "in", "--output-dir", "out"]
    ingest_args = parse_args(
        ["ingest_api_pulls", *dir_args, "--pull-date", "2026-01-05"]
    )
    assert ingest_args.pull_date == date(2026, 1, 5)
    assert parse_args(["nightly_refresh", *dir_args]).settings.trees == 300
    assert (
        parse_args(["nightly_refresh", *dir_args, "--trees", "7"]).settings.trees == 7
    )


def test_publishing_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["domain_audit", "--data-dir", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_validation_failure_exits_with_error_message(tmp_path, output_dir):
    with pytest.raises(SystemExit, match="no CSV exports"):
        cli.main(
            ["load_csv_files", "--data-dir", str(tmp_path), "--output-dir", output_dir]
        )


def test_job_publishes_and_prints_result(spark, odd_data, output_dir, capsys):
    cli.main(["load_source_tables", "--data-dir", odd_data, "--output-dir", output_dir])
    assert "id_bridge" in capsys.readouterr().out
    assert OutputFolder(spark, output_dir).read("hris").count() == 60


def test_sql_command_queries_source_tables_and_writes_csv(odd_data, output_dir):
    statement = (
        "SELECT count(*) AS people FROM hris LEFT JOIN id_bridge USING (employee_id)"
    )
    cli.main(
        ["sql", "--data-dir", odd_data, "--statement", statement, "--csv", output_dir]
    )
    (part_file,) = Path(output_dir).glob("part-*")
    assert part_file.read_text().split() == ["people", "60"]
