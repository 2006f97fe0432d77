"""Command-line interface. See ``python -m claimtally --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from claimtally import catalog
from claimtally.functions.ages import AGE_RULES
from claimtally.functions.money import MONEY_RULES
from claimtally.plans.queries import run_report_batch
from claimtally.plans.refresh import load_tables, refresh
from claimtally.plans.report_batch import ALL_REPORTS, resolve_reports
from claimtally.plans.warehouse import refresh_warehouse
from claimtally.quality.profile import audit_columns, audit_row_counts
from claimtally.session import build_session
from claimtally.sinks.report_csv import write_report_csv
from claimtally.sources.schema import ExportError

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and args.out_dir and not _requires_out_dir(args.name):
        parser.error(
            f"{args.name} stores nothing in --out-dir; use --csv-dir to keep its result"
        )
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("claimtally").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (ExportError, FileNotFoundError, IsADirectoryError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimtally", description="Claims cost and utilization on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    subparser = subparsers.add_parser(
        "refresh", help="load a CSV export; write tables, reports and findings"
    )
    _add_export_arguments(subparser)
    subparser.add_argument("out_dir")
    _add_rule_arguments(subparser, money="lenient")
    subparser.set_defaults(run=_run_refresh)

    subparser = subparsers.add_parser(
        "load", help="turn a CSV export into a data folder, and audit it"
    )
    _add_export_arguments(subparser)
    subparser.add_argument("data_dir")
    subparser.set_defaults(run=_run_load)

    subparser = subparsers.add_parser(
        "warehouse", help="publish a CSV export, views and reports in a database"
    )
    _add_export_arguments(subparser)
    subparser.add_argument("database")
    subparser.add_argument("--location", help="folder for a new database")
    subparser.set_defaults(run=_run_warehouse)

    subparser = subparsers.add_parser(
        "reports", help="write reports of a data folder as CSV"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument("out_dir")
    subparser.add_argument(
        "--only", nargs="+", choices=ALL_REPORTS, default=ALL_REPORTS, metavar="REPORT"
    )
    subparser.add_argument(
        "--sql",
        nargs="+",
        type=Path,
        default=[],
        metavar="FILE",
        help="further reports, each one query over enc and patient_cost, named after its file",
    )
    _add_rule_arguments(subparser, money="safe")
    subparser.set_defaults(run=_run_reports)

    subparser = subparsers.add_parser(
        "query", help="run a named query on a data folder"
    )
    subparser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--out-dir", help="where a query that stores tables or models keeps them"
    )
    subparser.add_argument(
        "--csv-dir",
        help="write the whole result here instead of showing its first rows",
    )
    subparser.set_defaults(run=_run_query)
    return parser


def _add_export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("export_dir")
    parser.add_argument(
        "--no-multiline",
        dest="multiline",
        action="store_false",
        help="no field holds a line break, so that large files can be split",
    )


def _add_rule_arguments(parser: argparse.ArgumentParser, money: str) -> None:
    parser.add_argument(
        "--money",
        choices=MONEY_RULES,
        default=money,
        help=f"how to read amounts (default: {money})",
    )
    parser.add_argument(
        "--age",
        choices=AGE_RULES,
        default="elapsed",
        help="how to take ages (default: elapsed)",
    )


def _requires_out_dir(query_name: str) -> bool:
    return (
        "out_dir" in inspect.signature(catalog.get_all_queries()[query_name]).parameters
    )


def _list_queries() -> None:
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:33}{inspect.getdoc(query).splitlines()[0]}")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    result = refresh(
        spark, args.export_dir, args.out_dir, args.money, args.age, args.multiline
    )
    result.manifest.select("report", "row_count").show(truncate=False)
    result.findings.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = load_tables(spark, args.export_dir, args.data_dir, args.multiline).export()
    audit_columns(tables).show(
        sum(len(table.columns) for table in tables.values()), truncate=False
    )


def _run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = refresh_warehouse(
        spark, args.export_dir, args.database, args.location, args.multiline
    )
    audit_row_counts(reports).show(truncate=False)


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = {
        **resolve_reports(args.only),
        **{file.stem: file.read_text(encoding="utf-8") for file in args.sql},
    }
    manifest = run_report_batch(
        spark, args.data_dir, args.out_dir, reports, args.money, args.age
    )
    manifest.drop("header").show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog.get_all_queries()[args.name]
    result = (
        query(spark, args.data_dir, out_dir=args.out_dir)
        if args.out_dir
        else query(spark, args.data_dir)
    )
    if args.csv_dir:
        write_report_csv(result, args.csv_dir, args.name)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
