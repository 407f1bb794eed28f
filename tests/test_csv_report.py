"""Tests for reporting from externally generated CSV files. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from panelcast.errors import InputError
from panelcast.operators.dashboard import compute_monthly_totals, compute_request_totals
from panelcast.plans.csv_report import load_timeline_from_csv
from panelcast.plans.published_audit import outdated_figures
from panelcast.sources.tables import SCHEMAS
from tests.samples import make_panel, collect_sorted_rows, write_files

SPECIAL_CHARS_NAME = ' KC "A",\r\nÉ\n '
FORECASTS = {
    "forecasts/a.csv": b'date,branch,product,forecast\n2026-02-01,"KC B,GIRO,1\n2026-02-17,KC B,GIRO,2\n\n',
    "forecasts/more/b.csv": b"2026-02-01,KC B,GIRO,2\r\n2026-02-30,KC B,GIRO,1\r\n2026-02-01,KC C,GIRO,-4",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_computes_request_totals_and_quarantines_malformed_lines(
    spark, tmp_path, outputs, line_end
):
    quoted = '"' + SPECIAL_CHARS_NAME.replace('"', '""') + '"'
    history = line_end.join(
        [
            "revenue,note,date,product,branch",
            f"1.5,,2026-01-01,GIRO,{quoted}",
            "1e-06,x,2026-01-01,,KC B",
        ]
    )
    folder = write_files(tmp_path, {"history.csv": history.encode(), **FORECASTS})
    timeline = load_timeline_from_csv(
        f"{folder}/history.csv", f"{folder}/forecasts", outputs
    )
    requests = [
        (1, "All", None, None, None),
        (2, SPECIAL_CHARS_NAME, "GIRO", None, None),
        (3, "KC B", "All", None, None),
    ]
    assert collect_sorted_rows(
        compute_request_totals(
            timeline, spark.createDataFrame(requests, SCHEMAS["report_requests"])
        )
    ) == [
        (1, "Actual", date(2026, 1, 1), 2, 1.500001),
        (1, "Forecast", date(2026, 2, 1), 3, 0),
        (2, "Actual", date(2026, 1, 1), 1, 1.5),
        (3, "Actual", date(2026, 1, 1), 1, 0.000001),
        (3, "Forecast", date(2026, 2, 1), 2, 4),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(outputs.path("quarantine/forecast_file_lines"))
    )
    assert [(path[-5:], *rest) for path, *rest in quarantined] == [
        ("a.csv", '2026-02-01,"KC B,GIRO,1', "bad_shape"),
        ("b.csv", "2026-02-30,KC B,GIRO,1", "bad_date"),
    ]


def test_errors_identify_missing_files_and_columns(tmp_path, outputs):
    folder = write_files(tmp_path, {"history.csv": b"date,branch\n", **FORECASTS})
    with pytest.raises(InputError, match="nowhere does not exist"):
        load_timeline_from_csv(f"{folder}/history.csv", f"{folder}/nowhere", outputs)
    with pytest.raises(InputError, match="lacks the columns product, revenue"):
        load_timeline_from_csv(f"{folder}/history.csv", f"{folder}/forecasts", outputs)


def test_loads_history_and_forecast_files_regardless_of_name_or_depth(
    tmp_path, outputs
):
    names = ["a.csv", "_b.csv", "sub/c.csv", ".old/deep/er/d [1].txt"]
    templates = [
        "date,branch,product,revenue\n2026-01-01,KC,GIRO,{}",
        "revenue,product,branch,date\n{},GIRO,KC,2026-01-01",
    ]
    history = {
        f"history/{name}": templates[i % 2].format(2**i).encode()
        for i, name in enumerate(names)
    }
    forecasts = {
        f"forecasts/{name}": f"2026-02-01,KC,GIRO,{2**i}".encode()
        for i, name in enumerate(names)
    }
    folder = write_files(tmp_path, history | forecasts)

    def load_totals(subpath: str) -> list[float]:
        timeline = load_timeline_from_csv(
            f"{folder}/history{subpath}", f"{folder}/forecasts{subpath}", outputs
        )
        return [
            value for *_, value in collect_sorted_rows(compute_monthly_totals(timeline))
        ]

    assert (load_totals(""), load_totals("/_b.csv"), load_totals(f"/{names[3]}")) == (
        [15, 15],
        [2, 2],
        [8, 8],
    )


def test_finds_outdated_published_figures(spark, tmp_path):
    quoted = '"' + SPECIAL_CHARS_NAME.replace('"', '""') + '"'
    files = {
        "_early.csv": f"branch,product,date,revenue\n{quoted},P,2024-01-01,1.0000004\nKC Gone,P,2024-01-01,0\n",
        "a/.b/late [2].txt": (
            f"revenue,date,product,branch\r\n2.5,2024-02-01,P,{quoted}\r\n2,2024-02-01,P,{quoted}\r\n"
            f"3,2024-03-01,P,{quoted}\r\n,2024-02-01,P,KC B\r\n6.000001,2024-03-01,P,KC B"
        ),
        "header.csv": "date,revenue,product,branch",
    }
    folder = write_files(
        tmp_path, {name: text.encode() for name, text in files.items()}
    )
    panel = make_panel(spark, {SPECIAL_CHARS_NAME: [1, 2, 3, 4], "KC B": [0, 5, 6, 7]})
    assert collect_sorted_rows(outdated_figures(folder, panel).drop("product")) == [
        ("_early.csv", "KC B", date(2024, 1, 1), "missing", None, 0),
        ("_early.csv", "KC Gone", date(2024, 1, 1), "obsolete", 0, None),
        ("a/.b/late [2].txt", SPECIAL_CHARS_NAME, date(2024, 2, 1), "changed", 2.5, 2),
        ("a/.b/late [2].txt", "KC B", date(2024, 2, 1), "changed", None, 5),
        ("a/.b/late [2].txt", "KC B", date(2024, 3, 1), "changed", 6.000001, 6),
    ]
    assert outdated_figures(f"{folder}/header.csv", panel).isEmpty()
    assert {name: (tmp_path / name).read_bytes().decode() for name in files} == files
