"""Tests for the command-line interface."""

import pytest

from tests.support.small_chain import upload_export
from tillroll import cli


def test_exit_code_reports_withheld_master(spark, roots, capsys):
    command = [
        "weekly",
        "--input",
        roots[0],
        "--output",
        roots[1],
        "--run-date",
        "2024-04-28",
    ]
    upload_export(roots[0], "Quay", "2024-04-07", [1])
    assert cli.main(command) == cli.EXIT_MASTER_WITHHELD
    assert "Mill" in capsys.readouterr().out
    upload_export(roots[0], "Mill", "2024-04-07", [1])
    assert cli.main([*command, "--encodings", "MENU=cp850"]) == 0
    assert "ITEM_SALES_GROUP" in capsys.readouterr().out


def test_result_can_be_saved(spark, roots):
    upload_export(roots[0], "Quay", "2024-04-07", [1])
    filter_args = ["--branch", "Quay", "--month", "0424", "--kind", "MENU"]
    assert (
        cli.main(["load", "--input", roots[0], *filter_args, "--save", roots[1]]) == 0
    )
    assert spark.read.parquet(roots[1]).first().descript == "Leek soup"


def test_queries_are_listed_and_run_by_name(spark, awkward_root, capsys):
    assert cli.main(["list"]) == 0
    assert cli.main(["query", "--name", "late_arrivals", "--input", awkward_root]) == 0
    stdout = capsys.readouterr().out
    assert "late_arrivals: How late" in stdout and "max_delay" in stdout


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_commands_report_missing_arguments(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "--input" in capsys.readouterr().err
