"""Test queries on small synthetic datasets against hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from panelcast.queries import analysis, audits, cleaning, dashboard, issued, methods
from panelcast.sources.tables import SCHEMAS
from tests.samples import make_export_row, make_export_rows, collect_sorted_rows

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = (date(2026, month, 1) for month in range(1, 9))


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on tables given as tuples or dicts and return sorted rows with doubles rounded to four decimals."""

    def run_query(query, *args, **tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        result = collect_sorted_rows(query(spark, str(tmp_path), *args))
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_query


def make_2026_export_rows(amounts_by_branch: dict[str, list]) -> list[dict]:
    """Build single-product export rows from monthly amounts starting in January; ``None`` marks a missing report."""
    records = (
        (branch, *entry)
        for branch, amounts in amounts_by_branch.items()
        for entry in enumerate(amounts, 1)
    )
    return make_export_rows(
        [
            (f"{month:02}26.xlsx", branch, "1. P", 0, amount)
            for branch, month, amount in records
            if amount is not None
        ]
    )


def make_forecast_log(*runs: tuple) -> dict[str, list]:
    """Build forecast tables from ``(run_id, origin, status, entries)`` with ``(branch, month, forecast)`` entries."""
    entries = [
        (run_id, month, branch, "P", value)
        for run_id, _, _, rows in runs
        for branch, month, value in rows
    ]
    return {
        "forecast_runs": [
            (run_id, origin, 2, datetime(2026, 9, 1), status)
            for run_id, origin, status, _ in runs
        ],
        "issued_forecasts": [
            (entry_id, *entry) for entry_id, entry in enumerate(entries)
        ],
    }


# Run 2 has an earlier forecast origin than run 1, run 3 has the same origin as run 1, and run 4 failed.
FORECAST_LOG = make_forecast_log(
    (
        1,
        MAR,
        "done",
        [
            ("A", APR, 9.0),
            ("A", date(2026, 4, 20), 5.0),
            ("A", MAY, 7.0),
            ("A", MAY, float("nan")),
        ],
    ),
    (2, FEB, "done", [("A", MAR, 2.0), ("A", APR, 0.0)]),
    (3, MAR, "done", [("A", APR, -1.0), ("Z", JUN, 4.0), (None, JUN, 1.0)]),
    (4, APR, "failed", [("A", MAY, 99.0)]),
    (5, APR, None, []),
)
ACTUALS = make_2026_export_rows({"A": [1, 2, 3, 4, 6], "b": [0, 0, 0, -4, None]})
REQUESTS = [
    (1, "All", None, None, JAN),
    (2, "A", "P", date(2026, 4, 2), MAY),
    (3, "A", "All", MAY, APR),
    (4, "all", "P", None, None),
]


def test_discover_monthly_files(ask):
    paths = ["a/0195.xlsx", "a/0125.XLSX", "a/1325.xlsx", "~$25.xlsx"]
    assert ask(
        audits.discover_monthly_files,
        workbook_files=[(path, None, b"") for path in paths],
    ) == [
        ("a/0125.XLSX", "0125.XLSX", "ignored", None, 0),
        ("a/0195.xlsx", "0195.xlsx", "selected", date(2095, 1, 1), 0),
        ("a/1325.xlsx", "1325.xlsx", "bad_name", None, 0),
        ("~$25.xlsx", "~$25.xlsx", "lock_file", None, 0),
    ]


def test_null_audit(ask):
    rows = make_export_rows(
        [
            ("x", branch, "1. P")
            for branch in ("N/A", "\N{NO-BREAK SPACE}", None, None, "")
        ]
    )
    counts = {row[1]: row[2:] for row in ask(audits.null_audit, export_rows=rows)}
    assert len(counts) == 7
    assert counts["nama_kantor"] == (5, 2, 2, 3)
    assert (counts["categori_produk"], counts["reg"]) == ((5, 0, 0, None), (5, 5, 0, 1))


def test_duplicate_key_audit(ask):
    rows = [
        ("0126.xlsx", "B", "1. P", 0, 2),
        *(("0126.xlsx", "A", "1. P", 0, amount) for amount in (2, "2,0", 2, 3, 0, 0)),
    ]
    assert ask(audits.duplicate_key_audit, export_rows=make_export_rows(rows)) == [
        (JAN, "A", "P", 5, 2, 4, 2)
    ]


def test_missing_branch_reports(ask):
    rows = make_2026_export_rows(
        {"A": [1, None, None, 0, None], "B": [None, None, None, 1, 1]}
    )
    assert ask(audits.missing_branch_reports, export_rows=rows) == [
        ("A", FEB, MAR, 2, False),
        ("A", MAY, MAY, 1, True),
    ]


def test_restated_prior_year(ask):
    reported = [
        ("0125.xlsx", "A", label, 9, 2)
        for label in ("1. Same", "2. Raised", "3. Dropped")
    ]
    restated = [
        ("0126.xlsx", "A", "1. Same", "2,0", 9),
        *[("0126.xlsx", "A", "2. Raised", amount, 9) for amount in (2, 1, "-")],
    ]
    rows = make_export_rows(
        [*reported, *restated, ("0125.xlsx", "Closed", "1. Same", 9, 2)]
    )
    assert ask(audits.restated_prior_year, export_rows=rows) == [
        ("A", "DROPPED", date(2025, 1, 1), 2, 0, -2),
        ("A", "RAISED", date(2025, 1, 1), 2, 3, 1),
    ]


def test_revenue_control_totals(ask):
    rows = [
        ("0125.xlsx", "A", "1. P", 1, 2),
        ("0125.xlsx", "A", "1. P", 4, "-"),
        ("0126.xlsx", None, "1. P", 8, 16),
    ]
    assert ask(
        audits.revenue_control_totals,
        export_rows=make_export_rows([*rows, ("1325.xlsx", "A", "1. P", 32, 64)]),
    ) == [
        ("0125.xlsx", 2, 1, 3, 4, 0),
        ("0126.xlsx", 1, 1, 0, 16, 8),
        ("1325.xlsx", 1, 1, 0, 0, 96),
    ]


def test_late_arrival_impact_and_month_close_estimate(ask):
    arrivals = [
        ("0126.xlsx", "A", 1, datetime(2026, 2, 10, 23, 59, 59)),
        ("0126.xlsx", "B", 2, datetime(2026, 2, 11)),
        ("0126.xlsx", "B", 4, datetime(2026, 3, 11)),
        ("0226.xlsx", "A", 8, datetime(2026, 3, 1)),
        ("0226.xlsx", "B", 16, datetime(2026, 3, 12)),
    ]
    rows = [
        make_export_row(
            row_id, file_name, branch, "1. P", 0, amount, loaded_at=loaded_at
        )
        for row_id, (file_name, branch, amount, loaded_at) in enumerate(arrivals)
    ]
    assert ask(audits.late_arrival_impact, export_rows=rows) == [
        (JAN, "P", 3, 2, 1, 1, 7, 29),
        (FEB, "P", 2, 1, 1, 8, 24, 2),
    ]
    assert ask(audits.month_close_estimate) == [
        (JAN, 1, 0, 1, 1, 7),
        (FEB, 1, 1, 8, 10, 24),
    ]


def test_branch_hierarchy_and_office_rollup(ask):
    region_assignments = [
        ("0126", "A", "Old", 0),
        ("0226", "A", "R", 1),
        ("0226", "A", "S", 2),
        ("0226", "B", "R", 1),
        ("0226", "C", " ", 4),
    ]
    rows = [
        make_export_row(
            row_id, f"{month}.xlsx", branch, "1. P", 0, amount, reg=region, nama_kcu="K"
        )
        for row_id, (month, branch, region, amount) in enumerate(region_assignments)
    ]
    assert ask(audits.branch_hierarchy, export_rows=rows) == [
        ("A", "R", "K", 3, True),
        ("B", "R", "K", 1, False),
        ("C", "UNKNOWN", "UNKNOWN", 0, False),
    ]
    rollup_rows = ask(analysis.office_rollup)
    assert {row[5:] for row in rollup_rows if row[4] == JAN} == {(0, 0, None)}
    assert [
        row[:4] + row[5:]
        for row in rollup_rows
        if row[4] == FEB and row[1] != "UNKNOWN"
    ] == [
        ("branch", "R", "K", "A", 3, 1, 0.75),
        ("branch", "R", "K", "B", 1, 1, 0.25),
        ("kcu", "R", "K", "All", 4, 2, 1),
        ("region", "R", "All", "All", 4, 2, 0.5),
        ("total", "All", "All", "All", 8, 3, None),
    ]


def test_forecast_lines_are_loaded_or_quarantined(spark, ask, tmp_path):
    csv_lines = [
        '2026-01-31,"A, ""x""", P,-1e1',
        "date,branch,product,forecast",
        "",
        '2026-01-01,A"x,P,1',
        "2026-02-29,,P,1",
    ]
    lines = [
        (line_id, "f.csv", text)
        for line_id, text in enumerate(
            [*csv_lines, '2026-01-01,"",P,1', "2026-01-01,A,P,nan"]
        )
    ]
    invalid_lines = [
        (3, "bad_shape"),
        (4, "bad_date"),
        (5, "no_key"),
        (6, "bad_number"),
    ]
    expected_fields = (date(2026, 1, 31), 'A, "x"', " P", -10)
    loaded = ask(issued.load_forecast_files, f"{tmp_path}/out", forecast_lines=lines)
    assert loaded == [
        (0, "ok", *expected_fields),
        *((*line, None, None, None, None) for line in invalid_lines),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/out/loaded_forecasts")
    assert collect_sorted_rows(
        stored_df.select("date", "branch", "product", "forecast")
    ) == [expected_fields]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/*").select(
        "line_id", "file_path", "line_text", "status"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (*lines[line_id], status) for line_id, status in invalid_lines
    ]


def test_current_forecasts_revisions_and_run_audit(ask):
    assert ask(issued.current_forecasts, **FORECAST_LOG) == [
        (MAR, "A", "P", 2, 2),
        (APR, "A", "P", -1, 3),
        (MAY, "A", "P", 7, 1),
        (JUN, "Z", "P", 4, 3),
    ]
    assert ask(issued.forecast_revisions) == [
        ("A", "P", APR, 1, 2, 5, 0, 5, None),
        ("A", "P", APR, 3, 1, -1, 5, -6, -1.2),
    ]
    assert ask(issued.forecast_run_audit) == [
        (1, 4, 1, 1, 1, 0, 0),
        (2, 2, 0, 0, 1, 0, 0),
        (3, 3, 1, 0, 2, 2, 1),
        (4, 1, 0, 0, 1, 1, 0),
        (5, 0, 0, 0, 0, 0, 0),
    ]


def test_forecast_accuracy_by_step(ask):
    assert ask(
        issued.forecast_accuracy_by_step, export_rows=ACTUALS, **FORECAST_LOG
    ) == [
        (1, "P", 1, 1, 1, 1, 0.25, 1),
        (1, "P", 2, 1, 1, 1, 0.1667, 3),
        (2, "P", 1, 1, 1, -1, 0.3333, 1),
        (2, "P", 2, 1, 4, -4, 1, 2),
        (3, "P", 1, 1, 5, -5, 1.25, 1),
    ]


def test_series_forecast_scorecard(ask):
    rows = make_2026_export_rows(
        {
            "high": [1, 5, 2, 2, 2, 2, 2],
            "low": [2] * 7,
            "exact": [2] * 7,
            "four": [2] * 7,
        }
    )
    months = [MAR, APR, MAY, JUN, JUL]
    forecasts = [
        ("high", 4.0, months),
        ("low", 1.0, months),
        ("exact", 2.0, [JAN]),
        ("four", 3.0, months[:4]),
    ]
    entries = [
        (branch, month, value)
        for branch, value, target_months in forecasts
        for month in target_months
    ]
    assert ask(
        issued.series_forecast_scorecard,
        export_rows=rows,
        **make_forecast_log((1, FEB, "done", entries)),
    ) == [
        ("exact", "P", 1, 0, None, None, "ok"),
        ("four", "P", 4, 1, None, 4, "ok"),
        ("high", "P", 5, 2, 0.5, 5, "too_high"),
        ("low", "P", 5, 1, None, -5, "too_low"),
    ]


def test_full_year_outlook(ask):
    rows = make_export_rows(
        [
            ("1225.xlsx", "A", "1. P", 100, 4),
            ("0626.xlsx", "A", "1. P", 0, 3),
            ("0126.xlsx", "B", "1. P", 0, 1),
        ]
    )
    entries = [
        ("A", JUN, 50.0),
        ("A", JUL, 1.0),
        ("A", AUG, 2.0),
        ("A", date(2027, 1, 1), 50.0),
        ("Z", JUL, 50.0),
    ]
    assert ask(
        issued.full_year_outlook,
        export_rows=rows,
        **make_forecast_log((1, MAY, "done", entries)),
    ) == [
        ("A", "P", 3, 3, 4, 6, 4, 0.5),
        ("B", "P", 1, 0, 6, 1, 0, None),
    ]


@pytest.mark.parametrize("many_requests", [False, True])
def test_dashboard_report_and_previews(ask, request, many_requests):
    if many_requests:
        request.getfixturevalue("nothing_is_small")
    assert ask(
        dashboard.dashboard_report,
        export_rows=ACTUALS,
        report_requests=REQUESTS,
        **FORECAST_LOG,
    ) == [
        (1, "Actual", APR, 0),
        (1, "Actual", MAY, 6),
        *(
            (1, "Forecast", month, value)
            for month, value in ((MAR, 2), (APR, -1), (MAY, 7), (JUN, 4))
        ),
        (2, "Actual", MAY, 6),
        (2, "Forecast", MAY, 7),
    ]
    previews = ask(
        dashboard.dashboard_previews,
        export_rows=make_2026_export_rows(
            {f"B{i}": [i] * 5 for i in range(30)} | {"A": [6] * 5}
        ),
    )
    assert len(previews) == 50 + 4 + 2
    assert previews[48:50] == [
        (1, "Actual", 49, "B3", "P", APR, 3),
        (1, "Actual", 50, "B3", "P", MAY, 3),
    ]
    assert previews[-2:] == [
        (2, "Actual", 1, "A", "P", MAY, 6),
        (2, "Forecast", 1, "A", "P", MAY, 7),
    ]


def test_dashboard_totals_and_filter_options(ask):
    totals = ask(dashboard.dashboard_totals, export_rows=ACTUALS, **FORECAST_LOG)
    grand_totals = [(MAR, None, 2), (APR, 0, -1), (MAY, 6, 7), (JUN, None, 4)]
    assert [
        row[3:] for row in totals if row[:3] == ("total", "All", "All")
    ] == grand_totals
    assert [
        row[3:] for row in totals if row[:3] == ("product", "All", "P")
    ] == grand_totals
    assert [row[3:] for row in totals if row[:3] == ("branch", "b", "All")] == [
        (APR, -4, None),
        (MAY, 0, None),
    ]
    options = [
        ("branch", 0, "All"),
        ("branch", 1, "A"),
        ("branch", 2, "b"),
        ("product", 0, "All"),
        ("product", 1, "P"),
    ]
    assert ask(dashboard.dashboard_filter_options) == [
        (*option, APR, JUN) for option in options
    ]


def test_merged_branch_panel(ask):
    name_variants = [
        ("KC Abc", "K", 1),
        ("KC Abc", "K", 2),
        ("kc  abc", None, 4),
        ("KC Abd", "K", 8),
        ("KC Abe", "Other", 16),
    ]
    rows = [
        make_export_row(row_id, "0126.xlsx", branch, "1. P", 0, amount, nama_kcu=kcu)
        for row_id, (branch, kcu, amount) in enumerate(name_variants)
    ]
    assert ask(cleaning.merged_branch_panel, export_rows=rows) == [
        ("KC Abc", "P", JAN, 15, 3),
        ("KC Abe", "P", JAN, 16, 1),
    ]


def test_year_over_year_growth(ask):
    rows = make_export_rows(
        [
            ("1125.xlsx", "A", "1. P", -2, 1),
            ("1225.xlsx", "A", "1. P", 4, 3),
            ("0126.xlsx", "A", "1. P", 9, 5),
        ]
    )
    assert ask(analysis.year_over_year_growth, export_rows=rows) == [
        ("A", "P", date(2025, 11, 1), 1, -2, 1.5, 1, -2, 1.5),
        ("A", "P", date(2025, 12, 1), 3, 4, -0.25, 4, 2, 1),
        ("A", "P", JAN, 5, 0, None, 5, 0, None),
    ]


def test_revenue_bridge(ask):
    amounts_by_branch = {
        "starts": (0, 1),
        "stops": (2, 0),
        "grows": (4, 12),
        "shrinks": (20, 4),
    }
    rows = make_export_rows(
        [
            ("0125.xlsx", branch, "1. P", *amounts)
            for branch, amounts in amounts_by_branch.items()
        ]
    )
    assert ask(analysis.revenue_bridge, export_rows=rows) == [
        ("P", date(2025, 1, 1), 26, 1, -2, 8, -16, 17)
    ]


def test_top_branches(ask):
    rows = [
        ("0125.xlsx", branch, "1. P", 1, {"k": 3, "a": -1}.get(branch, 0))
        for branch in "kjihgfedcba"
    ]
    ranked = ask(
        analysis.top_branches,
        export_rows=make_export_rows([*rows, ("0125.xlsx", "new", "1. P", 0, 1)]),
    )
    assert ranked[:10] == [
        ("P", 2024, rank, branch, 1, 0.0909, None)
        for rank, branch in enumerate("abcdefghij", 1)
    ]
    assert ranked[10:] == [
        ("P", 2025, 1, "k", 3, 0.75, 11),
        ("P", 2025, 2, "new", 1, 0.25, None),
    ]


def test_revenue_concentration(ask):
    rows = make_2026_export_rows(
        {"b": [40], "a": [40], "c": [15], "d": [5], "refund": [-1]}
    ) + [make_export_row(9, "0125.xlsx", "d", "1. P", 0, 99)]
    assert ask(analysis.revenue_concentration, export_rows=rows) == [
        ("a", "P", 40, 1, 0.4, "A"),
        ("b", "P", 40, 2, 0.8, "A"),
        ("c", "P", 15, 3, 0.95, "B"),
        ("d", "P", 5, 4, 1, "C"),
    ]


def test_seasonal_indices(ask):
    # Eight of the twenty months have a trend value. It is 2 in July and August 2024, and 11 / 12 in February 2025.
    rows = [("0125.xlsx", "A", "1. P", 4, 0), ("0225.xlsx", "A", "1. P", 4, 8)]
    rows = make_export_rows(
        [*rows, ("0725.xlsx", "A", "1. P", 12, 0), ("0825.xlsx", "B", "1. P", 6, 0)]
    )
    indices = {
        row[1]: row[2:] for row in ask(analysis.seasonal_indices, export_rows=rows)
    }
    assert indices == {
        **dict.fromkeys((1, 9, 10, 11, 12), (1, 0, 0)),
        2: (1, 8.7273, 3.9385),
        7: (1, 6, 2.7077),
        8: (1, 3, 1.3538),
    }


def test_revenue_drift(ask):
    # The training period is January to December 2025, with nine zero months; the test values are 0, 2, 2 and 5.
    train_rows = [
        (f"{month}25.xlsx", "A", "1. P", 0, amount)
        for month, amount in ((10, -1), (11, 2), (12, 9))
    ]
    rows = make_export_rows(train_rows, first=10) + make_2026_export_rows(
        {"A": [0, 2, 2, 5]}
    )
    assert ask(analysis.revenue_drift, export_rows=rows) == [
        ("P", 12, 4, 0.75, 0.25, 0.5833)
    ]


def test_fill_missing_reports(ask):
    filled = ask(
        analysis.fill_missing_reports,
        export_rows=make_2026_export_rows(
            {"A": [None, 4, None, None, -2, None], "B": [0] * 6}
        ),
    )
    assert [row[3:] for row in filled[:6]] == [
        (0, 0, False),
        (4, 4, False),
        (0, 2, True),
        (0, 0, True),
        (-2, -2, False),
        (0, 0, False),
    ]
    assert {row[3:] for row in filled[6:]} == {(0, 0, False)}


def test_intermittent_forecast(ask):
    rows = make_2026_export_rows(
        {"sparse": [0, 10, 0, 0, 0, 20, 0, 0], "regular": [1] * 8}
    )
    assert ask(methods.intermittent_forecast, export_rows=rows) == [
        ("sparse", "P", 11, 2.2, 5)
    ]
