"""Tests for the command-line interface. The log line is synthetic."""

import inspect
import re

import pytest

from lanemeter import catalog
from lanemeter.cli import main
from lanemeter.session import configured
from lanemeter.sources.tables import table_path
from tests.support import read_output_lines


@pytest.fixture(autouse=True)
def keep_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("name", catalog.jobs())
def test_job_help_lists_options(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name.replace("_", "-"), "--help"])
    _, *parameters = inspect.signature(catalog.jobs()[name]).parameters.values()
    options = [
        p.name.replace("_", "-") for p in parameters if p.kind is not p.KEYWORD_ONLY
    ]
    assert re.findall(r"\n  --([\w-]+)", capsys.readouterr().out) == options != []


def test_batch_job_uses_input_and_output_paths(tmp_path, capsys):
    log_path = tmp_path / "mail.log"
    report_dir = tmp_path / "report"
    args = [
        "priority-report",
        "--log",
        str(log_path),
        "--report",
        str(report_dir),
        "--run-id",
        "7",
    ]
    assert main(args) == 1
    assert "There is no log" in capsys.readouterr().err

    log_path.write_text(
        "Topic: high | Consumer: 1 | Sent to: a | Created: 0 | Sent: 345"
    )
    assert main(args) == 0
    assert read_output_lines(report_dir, "*.csv")[1:] == ["7,high,0.34,0.34"]


def test_streaming_job_exits_after_processing_available_input(
    awkward_dir, tmp_path, capsys
):
    attempts_path = table_path(awkward_dir, "send_attempts")
    assert (
        main(["mail-status", "--attempts", attempts_path, "--output", str(tmp_path)])
        == 0
    )
    assert "first_delivered_ms" in capsys.readouterr().out


def test_lanes_option_is_applied_and_validated(awkward_dir, tmp_path):
    records_path, provider_path = (
        table_path(awkward_dir, t) for t in ("topic_mails", "send_attempts")
    )
    path_args = [
        "--records",
        records_path,
        "--provider",
        provider_path,
        "--output",
        str(tmp_path),
    ]
    assert main(["topic-consumer", *path_args, "--lanes", "low=2/100/50"]) == 0
    assert [path.name for path in (tmp_path / "progress").iterdir()] == ["low"]
    with pytest.raises(SystemExit, match="2"):
        main(["topic-consumer", *path_args, "--lanes", "low=2/100"])


def test_query_writes_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "capacity_check", "--data", awkward_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 96


def test_reports_missing_input_or_existing_output(awkward_dir, tmp_path, capsys):
    args = ["query", "capacity_check", "--output", str(tmp_path), "--data"]
    assert main([*args, str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in capsys.readouterr().err
    assert main([*args, awkward_dir]) == 1
    assert "already exists" in capsys.readouterr().err


def test_compare_reports_accepts_lists_of_report_numbers(awkward_dir, tmp_path, capsys):
    reports_path = table_path(awkward_dir, "consumer_reports")
    path_args = ["--reports", reports_path, "--output", str(tmp_path)]
    assert (
        main(
            ["compare-reports", *path_args, "--baseline", "0", "1", "--candidate", "2"]
        )
        == 0
    )
    assert "avg_change_pct" in capsys.readouterr().out
