"""Valid and invalid drop folder files with their expected ingestion results. The corrupt files are synthetic."""

from datetime import date

from tests.samples import make_sheet_xml, make_workbook

HEADER = (
    "Reg",
    "Nama KCU",
    "Nama Kantor",
    "Categori Produk",
    "Kinerja 2024",
    "Kinerja 2025",
)
STANDARD_WORKBOOK = make_workbook(
    make_sheet_xml([HEADER, ("R", "K", " KC\r\nA ", "1. Giro", 1.5, "2,5")])
)
REORDERED_WORKBOOK = make_workbook(
    make_sheet_xml(
        [
            (
                "Kinerja 2026",
                "Catatan",
                "Categori Produk",
                "Nama Kantor",
                "Nama Kantor",
                None,
                "kinerja 2025",
            ),
            (7, "note", "2. Wesel", "left", "right"),
            (None, "only a note", "N/A", ""),
            (None, None, "nan", " NA"),
        ]
    )
)
FILES = {
    "kcu é 100%/0125.xlsx": STANDARD_WORKBOOK,
    "b/deep/0326.xlsx": REORDERED_WORKBOOK,
    "b/0225.xlsx": make_workbook(make_sheet_xml([HEADER])),
    "b/0425.xlsx": STANDARD_WORKBOOK[: len(STANDARD_WORKBOOK) // 2],
    "b/0525.xlsx": make_workbook(
        make_sheet_xml([HEADER, ("R", "K", "KC", "1. Giro")]) + "<row><c>"
    ),
    "b/0625.xlsx": make_workbook(
        make_sheet_xml([("Kantor", "Categori Produk"), ("KC", "1. Giro")])
    ),
    "kcu é 100%/0725.xlsx": b"",
    "b/1325.xlsx": STANDARD_WORKBOOK,
    **dict.fromkeys(
        ["b/~$25.xlsx", "b/~$0125.xlsx", "b/012025.xlsx", "b/0825.XLSX", "b/notes.txt"],
        STANDARD_WORKBOOK,
    ),
}
EXPECTED_ROWS = [
    (
        "b/deep/0326.xlsx",
        2,
        "0326.xlsx",
        date(2026, 3, 1),
        None,
        None,
        "left",
        "2. Wesel",
        None,
        None,
        "7",
    ),
    (
        "b/deep/0326.xlsx",
        4,
        "0326.xlsx",
        date(2026, 3, 1),
        None,
        None,
        " NA",
        None,
        None,
        None,
        None,
    ),
    (
        "kcu é 100%/0125.xlsx",
        2,
        "0125.xlsx",
        date(2025, 1, 1),
        "R",
        "K",
        " KC\r\nA ",
        "1. Giro",
        "1.5",
        "2,5",
        None,
    ),
]
EXPECTED_BAD_FILES = [
    ("b/0425.xlsx", "unreadable"),
    ("b/0525.xlsx", "unreadable"),
    ("b/0625.xlsx", "missing_header"),
    ("b/1325.xlsx", "bad_name"),
    ("kcu é 100%/0725.xlsx", "unreadable"),
]
