"""End-to-end tests of the monthly run modes, from workbooks to published tables, including the CLI."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from panelcast import cli
from panelcast.config import TreeSettings
from panelcast.operators.revenue import master_panel
from tests.samples import WORKED_EXAMPLE, make_monthly_workbooks, write_files

SINGLE_TREE_SETTINGS = TreeSettings(trees=1, depth=2)
ROWS = [*WORKED_EXAMPLE, ("0226.xlsx", ' KC "C",\nÉ ', "3.", None, "0,1234567")]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_files(tmp_path / "drop", make_monthly_workbooks(ROWS)), str(
        tmp_path / "outputs"
    )


def read_csv_records(folder: Path) -> list[dict]:
    records = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_cli_monthly_run_end_to_end(spark, folders, capsys):
    input_dir, output_dir = folders
    path_args = ["--input", input_dir, "--output", output_dir]
    assert cli.main(["forecast", *path_args]) == 1
    assert "no model is saved" in capsys.readouterr().err

    assert (
        cli.main(
            [
                "train",
                *path_args,
                "--trees",
                "1",
                "--depth",
                "2",
                "--horizon",
                "0",
                "--leak-free",
            ]
        )
        == 0
    )
    assert read_csv_records(Path(output_dir, "forecast_result")) == []

    write_files(
        Path(input_dir),
        make_monthly_workbooks([("0326.xlsx", "KC New", "5. Wesel Baru", None, 1)]),
    )
    assert cli.main(["forecast", *path_args, "--strict"]) == 1
    assert "cannot forecast 'KC New'" in capsys.readouterr().err
    assert cli.main(["forecast", *path_args, "--horizon", "1"]) == 0
    assert {
        record["date"]
        for record in read_csv_records(Path(output_dir, "forecast_result"))
    } == {"2026-04-01"}
    assert {
        record["branch"]
        for record in read_csv_records(Path(output_dir, "reports/unseen_series"))
    } == {"KC New"}

    assert cli.main(["datasets", *path_args]) == 0
    capsys.readouterr()
    filter_args = ["--branch", "KC A", "--start", "2026-01-01", "--end", "2026-12-31"]
    assert cli.main(["report", "--output", output_dir, *filter_args]) == 0
    report = capsys.readouterr().out.replace(" ", "")
    assert (
        "|Actual|2026-01-01|33.0|" in report
        and "|Forecast|2026-04-01|" in report
        and "2025" not in report
    )


def test_cli_query_writes_result_and_quarantine_tables(spark, small_tables, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "quarantine_export_rows",
                "--data",
                small_tables,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    table_names = ("results/quarantine_export_rows", "quarantine/export_rows")
    output_dfs = (spark.read.parquet(str(tmp_path / name)) for name in table_names)
    assert len({df.count() for df in output_dfs}) == 1
