"""Tests for the command-line interface."""

from __future__ import annotations

import datetime as dt

import pytest

from growthmill import cli
from growthmill.sources.reports import ReportFolder
from tests.support import list_output_tables


def test_job_writes_tables_and_prints_result(
    spark, awkward_data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["subscriptions", "--input", awkward_data, "--output", str(tmp_path)])
    assert list_output_tables(tmp_path) == {"payment_funnel", "user_summary"}
    assert "current_product_id" in capsys.readouterr().out


def test_options_map_to_job_parameters():
    def parse(command):
        return vars(
            cli.build_parser().parse_args(f"{command} --input in --output out".split())
        )

    assert parse("acquisition --today 2025-02-20")["today"] == dt.date(2025, 2, 20)
    assert parse("experiment --seed 7") == {
        "command": "experiment",
        "input_csv": "in",
        "output_dir": "out",
        "seed": 7,
    }
    assert parse("ltv --single-line")["multiline"] is False
    assert "genre" not in parse("store-sales")
    with pytest.raises(SystemExit):
        parse("billing --seed 7")


def test_resumed_job_keeps_original_run_date(spark, tmp_path, monkeypatch):
    run_dates = []

    def job(spark, input_dir, output_dir, today):
        run_dates.append(today)
        return ReportFolder(spark, output_dir, [], today=today).write(
            "table", lambda: spark.range(1)
        )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setitem(cli.JOBS, "dated", (job, "a job that depends on the day"))
    for output, options in [
        ("old", ["--today", "2025-02-19"]),
        ("old", []),
        ("new", []),
    ]:
        cli.main(
            ["dated", "--input", "in", "--output", f"{tmp_path}/{output}", *options]
        )
    assert run_dates[0] == run_dates[1] == dt.date(2025, 2, 19) < run_dates[2]
