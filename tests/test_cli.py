"""Tests for the command-line interface."""

import inspect
import re
from pathlib import Path

import pytest

from swipewatch import cli


def test_all_jobs_are_listed_with_descriptions_and_require_only_data_dir(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_jobs())
    assert all(line.endswith(".") for line in lines)
    for job in cli.available_jobs().values():
        inspect.signature(job).bind("spark", "data_dir")


def test_run_prints_or_saves_result(spark, lone_dir, tmp_path, capsys):
    cli.main(["run", "fraud_summary", lone_dir])
    assert "total_transactions" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "fraud_summary",
            lone_dir,
            "--save",
            str(tmp_path / "summary"),
            "--format",
            "csv",
        ]
    )
    assert (
        spark.read.csv(str(tmp_path / "summary"), header=True)
        .first()
        .total_transactions
        == "1"
    )


def test_report_accepts_threshold_and_cost_options(spark, lone_dir, tmp_path):
    options = [
        "--threshold",
        "0.3",
        "--costs",
        "800,3",
        "--save",
        str(tmp_path / "costs"),
    ]
    cli.main(["run", "cost_default_versus_optimal", lone_dir, *options])
    saved_df = spark.read.parquet(str(tmp_path / "costs")).select(
        "threshold", "total_cost_dollars"
    )
    assert sorted(saved_df.collect()) == [
        ("0.30 (F1-optimal)", 3),
        ("0.50 (default)", 3),
    ]


def test_readout_evaluates_threshold_against_saved_sweeps(
    spark, lone_dir, tmp_path, capsys
):
    cli.main(["run", "threshold_sweep_200", lone_dir, "--output-dir", str(tmp_path)])
    capsys.readouterr()
    cli.main(["readout", str(tmp_path), "--threshold", "0.46", "--fp-cost", "12"])
    output = dict(
        map(str.strip, line.split("|"))
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    )
    assert (output["snapped_threshold"], output["fp"], output["total_cost"]) == (
        "0.4581",
        "1",
        "12",
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["fraud_sumary", "data"], "there is no job"),
        (["fraud_summary", "data", "--stage", "load"], "does not take --stage"),
        (
            ["score_transactions", "data", "--files-per-batch", "60"],
            "does not take --files-per-batch",
        ),
    ],
)
def test_reports_invalid_arguments_before_starting_spark(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert complaint in capsys.readouterr().err
