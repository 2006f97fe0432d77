"""Write selected reports as dashboard CSV and build a manifest of the output."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimtally.functions.money import MONEY_SUM, sum_or_zero
from claimtally.functions.text import quoted
from claimtally.operators.frames import union_all
from claimtally.operators.parallel import run_in_parallel
from claimtally.reports.models import ClaimsModel
from claimtally.reports.spend import REPORTS, Report
from claimtally.sinks.report_csv import (
    publish_report_files,
    read_report_csv,
    report_path,
    write_report_csv,
)

_log = logging.getLogger(__name__)

# Standard report names, or a mapping from name to report. A string value is a SQL query over the two views.
ReportSelection = Sequence[str] | Mapping[str, Report | str]

ALL_REPORTS = tuple(REPORTS)
REPORTS_WITHOUT_LEDGER = tuple(
    name for name in REPORTS if name != "top_procedures_by_charges"
)
SUMMARY_REPORTS = tuple(name for name, report in REPORTS.items() if report.single_file)

# Report names become file names, so disallow path traversal, hidden-file prefixes and glob characters.
_REPORT_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


def resolve_reports(reports: ReportSelection) -> dict[str, Report]:
    """Return the selected reports by name. Raise ValueError for an empty selection or an unknown or unsafe name."""
    registry = reports if isinstance(reports, Mapping) else REPORTS
    if not reports or not set(reports) <= set(registry):
        raise ValueError(
            f"Choose reports from {', '.join(REPORTS)}; got {', '.join(reports) or 'none'}"
        )
    for name in reports:
        if not _REPORT_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a report file")
    return {
        name: (
            Report.from_sql(registry[name])
            if isinstance(registry[name], str)
            else registry[name]
        )
        for name in reports
    }


def write_reports(
    spark: SparkSession,
    model: ClaimsModel,
    out_dir: str,
    reports: ReportSelection = ALL_REPORTS,
) -> None:
    """Overwrite the directory ``<name>.csv`` in ``out_dir`` for each report, reading only the required tables.

    All query plans are built before any report is written, so a planning error leaves existing output intact.
    """
    selected = resolve_reports(reports)
    report_dfs = {name: report.build(model) for name, report in selected.items()}

    def write_report(name: str) -> None:
        write_report_csv(
            report_dfs[name],
            out_dir,
            name,
            selected[name].single_file and not model.per,
        )
        _log.info("Wrote %s", report_path(out_dir, name))

    run_in_parallel(spark, selected, write_report)


def run_reports(
    spark: SparkSession,
    model: ClaimsModel,
    out_dir: str,
    reports: ReportSelection = ALL_REPORTS,
) -> DataFrame:
    """Run :func:`write_reports` and return a manifest computed from the written files.

    The manifest lists each ``report`` with its ``header``, ``row_count``, ``count_sum``, ``cost_sum`` and
    ``max_cost``. If a report lacks its count or cost column, that column is treated as null.
    """
    selected = resolve_reports(reports)
    write_reports(spark, model, out_dir, selected)
    return union_all(
        run_in_parallel(
            spark,
            selected,
            lambda name: _build_manifest_row(spark, out_dir, name, selected[name]),
        ).values()
    )


def publish_reports(
    model: ClaimsModel, out_dir: str, reports: ReportSelection = SUMMARY_REPORTS
) -> None:
    """Overwrite the single file ``<name>.csv`` in ``out_dir`` for each report. All must be bounded in size."""
    selected = resolve_reports(reports)
    if unbounded := [
        name for name, report in selected.items() if model.per or not report.single_file
    ]:
        raise ValueError(
            f"Too large for one file, since it grows with the data: {', '.join(unbounded)}"
        )
    publish_report_files(
        {name: report.build(model) for name, report in selected.items()}, out_dir
    )


def read_report_records(
    spark: SparkSession, out_dir: str, reports: ReportSelection
) -> DataFrame:
    """Read each written record as ``report``, ``label`` (its first field), ``items`` (its count) and ``total_cost``."""

    def read_records(name: str, report: Report) -> DataFrame:
        report_df = read_report_csv(spark, out_dir, name)
        return report_df.select(
            lit(name).alias("report"),
            col(quoted(report_df.columns[0])).alias("label"),
            _cast_column_or_null(report_df, report.count_column, "bigint").alias(
                "items"
            ),
            _cast_column_or_null(report_df, report.cost_column, "double").alias(
                "total_cost"
            ),
        )

    return union_all(
        read_records(name, report) for name, report in resolve_reports(reports).items()
    )


def _build_manifest_row(
    spark: SparkSession, out_dir: str, name: str, report: Report
) -> DataFrame:
    report_df = read_report_csv(spark, out_dir, name)
    cost = _cast_column_or_null(report_df, report.cost_column, MONEY_SUM)
    return report_df.agg(
        lit(name).alias("report"),
        lit(",".join(report_df.columns)).alias("header"),
        count("*").alias("row_count"),
        sum_or_zero(
            _cast_column_or_null(report_df, report.count_column, "bigint")
        ).alias("count_sum"),
        sum_or_zero(cost).alias("cost_sum"),
        F.max(cost).alias("max_cost"),
    )


def _cast_column_or_null(df: DataFrame, column: str, data_type: str) -> Column:
    return (col(quoted(column)) if column in df.columns else lit(None)).try_cast(
        data_type
    )
