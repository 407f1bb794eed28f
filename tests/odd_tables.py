"""Generate small input tables of edge-case rows. All names and malformed cells are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.functions.months import shift_month
from tests.samples import (
    EXPORT_SCHEMA,
    ROLLOVER_SCHEMA,
    RESENT_SCHEMA,
    make_export_row,
    make_monthly_workbooks,
)

BRANCHES = [
    *("All", "KC A", "kc  a", "KC B", ' KC "C", Blok\r\n2 '),
    *("#KC É", "KC \U0001f600", "KC \N{FULLWIDTH TILDE}", "null"),
]
LABELS = [
    ["1. Giro", " 01 . giro ", "+1.\tGiro Lama"],
    ["2. All"],
    ["3.", "3. "],
    ["13. Ebatara Ebatara", "13. Simpanan Ebatara"],
    ["17. Tiket"],
    ["18. Tiket", "18. Tiket Laut"],
    ["21. Pospay Merchant", "23. Pindai"],
    ['-4. v2.0, "baru"'],
    [
        "lain-lain",
        "\N{NO-BREAK SPACE}Lain-Lain",
        "b. ebatara",
        "1234567890123456789. Panjang",
    ],
]
PRODUCTS = [
    "GIRO",
    "ALL",
    "",
    "TIKET",
    "POSPAY MERCHANT",
    "LAIN-LAIN",
    "All",
    "RETIRED",
]
MISSING_CELLS = [None, "", " ", "N/A", " nan ", "None"]
UNUSUAL_NUMBER_FORMATS = [
    "0",
    "-0",
    ".5",
    "5.",
    "+1,25\N{NO-BREAK SPACE}",
    "2.5E-1",
    "0,0000005",
]
REVERSALS_AND_SPIKES = ["-0,1", "-0,2", "0,3", "45", "1e2"]
UNPARSEABLE_CELLS = [
    "-",
    "1.234,56",
    "inf",
    "1e15",
    "1.5d",
    "1,5\n1",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
EDGE_CASE_CELLS = (
    MISSING_CELLS + UNUSUAL_NUMBER_FORMATS + REVERSALS_AND_SPIKES + UNPARSEABLE_CELLS
)
EDGE_CASE_FORECASTS = [None, float("nan"), float("-inf"), 0.0]
OFFICES = [
    ("R1", "K1"),
    ("R1", "K2"),
    ("R2", "K1"),
    ("All", "All"),
    (None, "K1"),
    ("R1", " "),
]
INVALID_FILE_NAMES = [
    "1326.xlsx",
    "0625.XLSX",
    "0125.xlsx\n",
    "1224.xlsx",
    "0127.xlsx",
    "",
]
YEAR_ROLLOVER_MONTHS = [
    date(2026, 2, 1),
    date(2026, 12, 1),
    date(2027, 1, 1),
    date(2027, 2, 1),
]
FORECAST_LINES = [
    "date,branch,product,forecast",
    "",
    '2026-01-01,"KC ""A"", 2", P ,-1.5e+00',
    '"2026-02-28","KC\nB","P",".5"',
    '"date",branch,product,forecast',
    "2026-02-30,KC,P,1",
    "2026-2-1,KC,P,1",
    "0000-01-01,KC,P,1",
    '2026-01-01,"",P,1',
    "2026-01-01,KC,,x",
    "2026-01-01,KC,P,",
    "2026-01-01,KC,P,nan",
    "2026-01-01,KC,P,1e999",
    "2026-01-01,KC,P, 1",
    "2026-01-01,KC,P,1\n",
    "2026-01-01,KC,P,1,",
    '2026-01-01,K"C,P,1',
    '2026-01-01,"KC"x,P,1',
    '2026-01-01,"KC,P,1',
    '2026-01-01,"' + 'long ""name"", ' * 3_000 + '",P,1',
    " ",
]


def write_edge_case_tables(
    folder: Path,
    seed: int = 1,
    start_month: date = date(2025, 1, 1),
    n_months: int = 19,
) -> str:
    """Write all input tables to ``folder``, with exports spanning ``n_months`` months from ``start_month``."""
    rng = random.Random(seed)
    months = [
        shift_month(start_month, offset) for offset in range(n_months) if offset != 4
    ]
    exports = _generate_export_rows(rng, months)
    resent_months = [*months[-3:], shift_month(start_month, n_months)]
    n_lines = len(FORECAST_LINES)
    tables = {
        "export_rows": pa.Table.from_pylist(exports, EXPORT_SCHEMA),
        "resent_rows": pa.Table.from_pylist(
            _generate_resent_rows(rng, resent_months), RESENT_SCHEMA
        ),
        "workbook_files": _make_workbook_files(exports),
        "forecast_runs": _make_forecast_runs(),
        "issued_forecasts": _generate_issued_forecasts(rng),
        "forecast_lines": pa.table(
            {
                "line_id": range(n_lines),
                "file_path": ["f.csv"] * n_lines,
                "line_text": FORECAST_LINES,
            }
        ),
        "report_requests": _generate_report_requests(rng),
        "rollover_rows": pa.Table.from_pylist(
            _generate_export_rows(rng, YEAR_ROLLOVER_MONTHS), ROLLOVER_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_export_row(
    rng: random.Random,
    row_number: int,
    month: date,
    branch: str | None,
    label: str | None,
    level: float,
) -> dict:
    def generate_cell() -> str | None:
        return (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.08
            else f"{level * rng.uniform(0.8, 1.2):.7f}"
        )

    cells = generate_cell(), generate_cell()
    region, kcu = OFFICES[-1] if branch == "null" else rng.choice(OFFICES)
    closed_at = datetime.combine(
        shift_month(month, 1), datetime.min.time()
    ) + timedelta(days=10)
    loaded_at = closed_at + timedelta(
        seconds=rng.choice([-400_000, -1, 0, 1, 5_000_000])
    )
    file_name = (
        rng.choice(INVALID_FILE_NAMES) if rng.random() < 0.01 else f"{month:%m%y}.xlsx"
    )
    return make_export_row(
        row_number,
        file_name,
        branch,
        label,
        *cells,
        reg=region,
        nama_kcu=kcu,
        loaded_at=loaded_at,
    )


def _generate_export_rows(rng: random.Random, months: list[date]) -> list[dict]:
    row_numbers, rows = itertools.count(-5), []
    for branch in [*BRANCHES, None, "\t"]:
        active_months = months[rng.choice([0, 0, 0, -2]) : rng.choice([None, None, -3])]
        reported_months = [month for month in active_months if rng.random() < 0.97]
        for label_variants in [*LABELS, [None, " "]]:
            row_probability = rng.choice([1, 1, 0.3, 0])
            level_after_2025 = rng.choice([1, 1, 3, 0.3])
            for month in reported_months:
                if rng.random() < row_probability:
                    level = level_after_2025 if month.year > 2025 else 1
                    rows.append(
                        _generate_export_row(
                            rng,
                            next(row_numbers),
                            month,
                            branch,
                            rng.choice(label_variants),
                            level,
                        )
                    )
    return rows + [
        {**row, "source_row": next(row_numbers)}
        for row in rng.sample(rows, len(rows) // 20)
    ]


def _generate_resent_rows(rng: random.Random, months: list[date]) -> list[dict]:
    row_numbers, rows = itertools.count(-9), []
    for month, branch in itertools.product(
        months, ["KC A", "All", "KC New", None, " "]
    ):
        for revision in rng.sample([1, 2, 3], rng.randrange(3)):
            for label_variants in rng.sample([*LABELS, ["40. Baru"]], 4):
                row = _generate_export_row(
                    rng, next(row_numbers), month, branch, rng.choice(label_variants), 1
                )
                rows.append({**row, "revision": revision})
    return rows + rng.sample(rows, len(rows) // 4)


def _make_workbook_files(exports: list[dict]) -> pa.Table:
    rows = [
        (
            f"raw/kcu {row['source_row'] % 2}/{row['source_file']}",
            row["nama_kantor"],
            row["categori_produk"],
            "1",
            2,
        )
        for row in exports
        if row["source_file"] not in INVALID_FILE_NAMES
    ]
    corrupt_paths = [
        "0195.xlsx",
        "a/~$25.xlsx",
        "a/_old/1325.xlsx",
        "a/a\nbc.xlsx",
        "a/0125.XLSX",
        "a/100%: x/0125.xlsx",
    ]
    files = {
        **make_monthly_workbooks(rows),
        **dict.fromkeys(corrupt_paths, b"cut off"),
        "raw/0225.xlsx": b"",
    }
    modified_at = [datetime(2026, 1, 1)] * len(files)
    return pa.table(
        {
            "file_path": list(files),
            "modified_at": modified_at,
            "content": list(files.values()),
        }
    )


def _make_forecast_runs() -> pa.Table:
    origins = [
        *[date(2026, 3, 1)] * 2,
        date(2025, 12, 15),
        *[date(2026, 6, 1)] * 2,
        date(2020, 1, 1),
    ]
    return pa.table(
        {
            "run_id": [1, 2, 3, 4, 5, 6, 7],
            "origin_month": [*origins, date(2026, 1, 1)],
            "horizon": pa.array([1, 0, 3, 10, -1, 2, 5], pa.int32()),
            "started_at": [datetime(2026, 1, 1)] * 7,
            "run_status": ["done", "done", "done", "Done", None, "done", "done"],
        }
    )


def _generate_optional_date(rng: random.Random) -> date | None:
    day = shift_month(date(2026, 1, 1), rng.randrange(-2, 14)).replace(
        day=rng.choice([1, 1, 2, 28])
    )
    return None if rng.random() < 0.1 else day


def _generate_issued_forecasts(rng: random.Random) -> pa.Table:
    entries = [
        {
            "entry_id": entry_id,
            "run_id": rng.choice([1, 2, 3, 4, 5, 6, 99]),
            "target_month": _generate_optional_date(rng),
            "branch": rng.choice([*BRANCHES[:5], "KC Gone", None]),
            "product": rng.choice([*PRODUCTS, None]),
            "forecast": rng.choice(
                [*EDGE_CASE_FORECASTS, *(rng.uniform(-1, 4) for _ in range(16))]
            ),
        }
        for entry_id in range(3_000)
    ]
    return pa.Table.from_pylist(entries)


def _generate_report_requests(rng: random.Random) -> pa.Table:
    requests = [
        {
            "request_id": request_id,
            "branch": rng.choice([*BRANCHES[:5], "all", "KC Gone", None]),
            "product": rng.choice([*PRODUCTS, "All", None]),
            "start_date": _generate_optional_date(rng),
            "end_date": _generate_optional_date(rng),
        }
        for request_id in range(200)
    ]
    return pa.Table.from_pylist(requests)
