"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from clickframe import cli


def test_reports_missing_output_argument(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["count-values", "--source", "a"])
    assert "--output" in capsys.readouterr().err


def test_run_query_prints_and_writes_result(spark, tiny, output, capsys):
    cli.main(
        [
            "run-query",
            "--name",
            "label_balance",
            "--folder",
            str(tiny),
            "--output",
            output,
        ]
    )
    assert "held_out_fold" in capsys.readouterr().out
    assert pq.read_table(f"{output}/label_balance").num_rows == 6
