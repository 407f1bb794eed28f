"""Command-line interface for the monthly pipeline modes and the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import (
    DEFAULT_RULES,
    DEFAULT_TREES,
    HOLDOUT_START,
    HORIZON,
    BookingRules,
    TreeSettings,
)
from panelcast.errors import PanelcastError
from panelcast.models.boosted import INCLUSIVE_MEAN, TRAILING_MEAN
from panelcast.operators.dashboard import (
    filter_rows,
    compute_monthly_totals,
    build_preview,
)
from panelcast.plans import csv_report, datasets, model_versions, modes, published_audit
from panelcast.plans.outputs import Outputs
from panelcast.queries import (
    analysis,
    audits,
    cleaning,
    corrections,
    dashboard,
    issued,
    methods,
    training,
)
from panelcast.session import build_session

SAMPLE_ROWS = 5
MAX_CHART_POINTS = 1_000


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            audits,
            corrections,
            issued,
            dashboard,
            analysis,
            training,
            methods,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Monthly revenue panels and forecasts."
    )
    subparsers = parser.add_subparsers(dest="mode", required=True)
    for mode, help_text in modes.MODES.items():
        mode_parser = subparsers.add_parser(mode, help=help_text)
        mode_parser.add_argument(
            "--output",
            required=True,
            help="folder of the published tables and the model",
        )
        if mode == "report":
            mode_parser.set_defaults(action=_report)
            mode_parser.add_argument(
                "--files",
                nargs=2,
                metavar=("HISTORY", "FORECASTS"),
                help="read these CSV files instead",
            )
            mode_parser.add_argument("--branch")
            mode_parser.add_argument("--product")
            mode_parser.add_argument(
                "--start",
                type=date.fromisoformat,
                help="filters only together with --end",
            )
            mode_parser.add_argument("--end", type=date.fromisoformat)
        else:
            mode_parser.set_defaults(action=_run_mode)
            _add_run_options(mode_parser)

    audit = subparsers.add_parser(
        "audit", help="list the figures of published panel files that no longer hold"
    )
    audit.set_defaults(action=_audit)
    audit.add_argument(
        "--published", required=True, help="a panel CSV file, or a folder of them"
    )
    audit.add_argument(
        "--output",
        required=True,
        help="the findings are stored in its reports/outdated_figures",
    )
    _add_input_options(audit)

    models = subparsers.add_parser(
        "models", help="list and check the saved versions of the model"
    )
    models.set_defaults(action=_models)
    models.add_argument(
        "--output", required=True, help="folder of the published tables and the model"
    )
    models.add_argument(
        "--restore",
        type=int,
        metavar="VERSION",
        help="first put this version back in service",
    )

    query = subparsers.add_parser(
        "query", help="answer a ready-made query over a folder of input tables"
    )
    query.set_defaults(action=_run_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    query.add_argument(
        "--output", required=True, help="the result is stored in its results/<name>"
    )
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the MMYY.xlsx workbooks, at any depth",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad file or row instead of quarantining it",
    )
    parser.add_argument(
        "--grouped-thousands", action="store_true", help="read 1.234,56 as 1234.56"
    )
    parser.add_argument(
        "--year",
        type=int,
        default=DEFAULT_RULES.naming_year,
        help="the current year of the files",
    )


def _build_booking_rules(options: argparse.Namespace) -> BookingRules:
    return BookingRules(grouped_thousands=options.grouped_thousands).through(
        options.year
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    _add_input_options(parser)
    parser.add_argument(
        "--horizon", type=int, default=HORIZON, help="months to forecast"
    )
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=HOLDOUT_START,
        help="first holdout month",
    )
    parser.add_argument("--trees", type=int, default=DEFAULT_TREES.trees)
    parser.add_argument(
        "--learning-rate", type=float, default=DEFAULT_TREES.learning_rate
    )
    parser.add_argument("--depth", type=int, default=DEFAULT_TREES.depth)
    parser.add_argument(
        "--leak-free",
        action="store_true",
        help="train with the trailing mean of the three lags",
    )
    parser.add_argument(
        "--parallelism",
        type=int,
        help="blocks to train in; changes the time, not the model",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue from the trees that a stopped run saved",
    )


def _run_mode(spark: SparkSession, options: argparse.Namespace) -> None:
    published_df = modes.run(
        spark,
        options.mode,
        options.input,
        options.output,
        options.horizon,
        rules=_build_booking_rules(options),
        settings=TreeSettings(options.trees, options.learning_rate, options.depth),
        cutoff=options.cutoff,
        mean=TRAILING_MEAN if options.leak_free else INCLUSIVE_MEAN,
        strict=options.strict,
        parallelism=options.parallelism,
        resume=options.resume,
    )
    published_df.show(SAMPLE_ROWS)
    for name in ("files", "export_rows"):
        path = Outputs(spark, options.output).path(f"quarantine/{name}")
        for reason, count in (
            spark.read.parquet(path)
            .groupBy("reason")
            .count()
            .orderBy("reason")
            .collect()
        ):
            print(f"set aside in {path}: {count} x {reason}")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.files:
        timeline_df = csv_report.load_timeline_from_csv(
            *options.files, Outputs(spark, options.output)
        )
    else:
        timeline_df = modes.run(spark, "report", None, options.output)
    filtered_df = filter_rows(
        timeline_df, options.branch, options.product, options.start, options.end
    )
    build_preview(filtered_df).orderBy("kind", "position").show(MAX_CHART_POINTS)
    compute_monthly_totals(filtered_df).orderBy("date", "kind").show(MAX_CHART_POINTS)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    panel = datasets.panel_from_workbooks(
        options.input, outputs, _build_booking_rules(options), options.strict
    )
    findings_df = outputs.report(
        "outdated_figures", published_audit.outdated_figures(options.published, panel)
    )
    findings_df.groupBy("file_path", "status").count().orderBy(
        "file_path", "status"
    ).show(MAX_CHART_POINTS, False)


def _models(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    if options.restore is not None:
        model_versions.restore(outputs, options.restore)
    model_versions.list_model_versions(outputs).orderBy(
        "version", ascending=False
    ).show(MAX_CHART_POINTS, False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, options.data, **query_kwargs)
    Outputs(spark, options.output).store(f"results/{options.name}", result_df).show(
        SAMPLE_ROWS
    )


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except PanelcastError as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return 1
    return 0
