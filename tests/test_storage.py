"""Tests for CSV outputs, stored tables and scratch folders."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelcast import workspace
from panelcast.errors import PanelcastError
from panelcast.sources.csv_tables import (
    FORECAST_SCHEMA,
    MASTER_SCHEMA,
    read_csv,
    write_csv,
)
from tests.samples import collect_sorted_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    names = [
        None,
        *sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)}),
    ]
    rows = [
        (name, name, date(2026, 1, 1), Decimal("-999999999999999.000001"))
        for name in names
    ]
    df = spark.createDataFrame(rows, MASTER_SCHEMA)
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), MASTER_SCHEMA)
    ) == collect_sorted_rows(df)


def test_csv_round_trip_preserves_doubles_and_rejects_header_mismatch(spark, tmp_path):
    rows = [
        (date(2026, 1, 1), "KC", "P", value)
        for value in (-1e-300, 0.1 + 0.2, 1 / 3, 1e22)
    ]
    write_csv(spark.createDataFrame(rows, FORECAST_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), FORECAST_SCHEMA)) == rows
    with pytest.raises(SPARK_ERRORS):
        read_csv(
            spark, str(tmp_path), FORECAST_SCHEMA.replace("forecast", "revenue")
        ).collect()


def make_changes_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "name string, value int, change_type string"
    )


def test_scratch_folders_are_unique_and_created_under_shared_folder(spark):
    first, second = (workspace.create_scratch_folder(spark, "trial") for _ in range(2))
    assert first != second and Path(first).parent == Path(
        workspace.get_shared_folder(spark).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(PanelcastError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
