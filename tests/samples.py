"""Builders for small test inputs. All names and figures are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.months import MonthAxis
from panelcast.operators.panel import Panel

CELL_COLUMNS = (
    "reg",
    "nama_kcu",
    "nama_kantor",
    "categori_produk",
    "kinerja_2024",
    "kinerja_2025",
    "kinerja_2026",
)
EXPORT_SCHEMA = pa.schema(
    [
        ("source_row", pa.int64()),
        ("source_file", pa.string()),
        ("loaded_at", pa.timestamp("us")),
        *((name, pa.string()) for name in CELL_COLUMNS),
    ]
)
ROLLOVER_SCHEMA = EXPORT_SCHEMA.append(pa.field("kinerja_2027", pa.string()))
RESENT_SCHEMA = EXPORT_SCHEMA.append(pa.field("revision", pa.int32()))

# (file name, branch, label, prior-year revenue, current-year revenue), with years relative to the file's year.
WORKED_EXAMPLE = [
    ("0125.xlsx", "KC A", "13. Ebatara Lama", "1,5", 2),
    ("0125.xlsx", "KC A", "21. Pospay Merchant", 10, 20),
    ("0125.xlsx", "KC A", "23. Pindai", 1, "2,5"),
    ("0125.xlsx", "KC B", "5. Wesel", None, 4),
    ("0125.xlsx", None, "5. Wesel", 99, 99),
    ("0325.xlsx", "KC B", "5. Wesel Baru", 3, -1),
    ("0325.xlsx", "KC B", " lain-lain ", "0,25", "0,75"),
    ("1225.xlsx", "KC A", "21. Pospay Merchant", 6, 12),
    ("0126.xlsx", "KC A", "13. Ebatara Baru", 777, 3),
    ("0126.xlsx", "KC A", "21. Pospay Merchant", 888, 30),
    ("0226.xlsx", "KC A", "13. Nama Februari", 555, 5),
    ("0226.xlsx", "KC A", "23. Pindai", 444, 18),
]


def make_export_row(
    row_number: int,
    file_name: str,
    branch: str | None,
    label: str | None,
    prior_revenue=None,
    current_revenue=None,
    **overrides,
) -> dict:
    """Build an export row with revenue in the columns for the file's year and the prior year."""
    year = {"26": 2026, "27": 2027}.get(file_name[2:4], 2025)
    cells = {f"kinerja_{year - 1}": prior_revenue, f"kinerja_{year}": current_revenue}
    return {
        "source_row": row_number,
        "source_file": file_name,
        "loaded_at": datetime(2026, 1, 1),
        "nama_kantor": branch,
        "categori_produk": label,
        **{name: None if cell is None else str(cell) for name, cell in cells.items()},
        **overrides,
    }


def make_export_rows(rows: Sequence[tuple], first: int = 1) -> list[dict]:
    return [
        make_export_row(row_number, *row)
        for row_number, row in enumerate(rows, start=first)
    ]


def make_exports_df(
    spark: SparkSession, rows: Sequence[dict], schema: pa.Schema = EXPORT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_panel(
    spark: SparkSession, series: Mapping[str, Sequence], first: date = date(2024, 1, 1)
) -> Panel:
    """Build a single-product panel from each branch's monthly amounts."""
    amounts = [
        [Decimal(str(amount)) for amount in history] for history in series.values()
    ]
    table = pa.table(
        {
            "branch": list(series),
            "product": ["P"] * len(series),
            "history": pa.array(amounts, pa.list_(pa.decimal128(28, 6))),
        }
    )
    return Panel(spark.createDataFrame(table), MonthAxis(first, len(amounts[0])))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def make_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Render rows of strings and numbers as worksheet XML, omitting cells that are ``None``."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )


def make_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is deliberately not the archive's first sheet."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="id{index}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    tabs = '<sheet name="Data" r:id="id1"/><sheet name="Notes" r:id="id0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_monthly_workbooks(rows: Sequence[tuple]) -> dict[str, bytes]:
    """Build one workbook per file name from rows in the ``WORKED_EXAMPLE`` format."""
    workbooks = {}
    for file_name in {row[0] for row in rows}:
        year = 2000 + int(file_name[-7:-5])
        header = (
            "Nama Kantor",
            "Categori Produk",
            f"Kinerja {year - 1}",
            f"Kinerja {year}",
        )
        workbooks[file_name] = make_workbook(
            make_sheet_xml([header, *(row[1:] for row in rows if row[0] == file_name)])
        )
    return workbooks


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
