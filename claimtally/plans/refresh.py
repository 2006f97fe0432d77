"""Full refresh pipeline: load five CSV files and produce tables, views, reports and findings.

Every step fully overwrites its output, so an interrupted run can be recovered by rerunning it.
"""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.ages import AgeRule
from claimtally.functions.money import MoneyRule
from claimtally.operators.parallel import run_in_parallel
from claimtally.plans.report_batch import ALL_REPORTS, ReportSelection, run_reports
from claimtally.quality.profile import audit_row_counts
from claimtally.reports.findings import compute_headline_findings
from claimtally.reports.models import ClaimsModel
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.csv_files import load_dataset
from claimtally.sources.schema import EXPORT_TABLES
from claimtally.sources.tables import ClaimsTables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The output of a refresh: row counts per table, the report manifest, and the findings."""

    row_counts: dict[str, int]
    manifest: DataFrame
    findings: DataFrame


def load_tables(
    spark: SparkSession, export_dir: str, data_dir: str, multiline: bool = True
) -> ClaimsTables:
    """Overwrite the five string-typed tables in ``data_dir`` with an export's CSV files, keeping extra columns.

    Nothing is written unless all five files exist, are correctly quoted and have their required columns.
    """
    export = load_dataset(spark, export_dir, multiline=multiline)
    tables = run_in_parallel(
        spark,
        EXPORT_TABLES,
        lambda name: write_parquet_table(export[name], data_dir, name),
    )
    return ClaimsTables(tables.__getitem__)


def refresh(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    money: MoneyRule = "lenient",
    age: AgeRule = "elapsed",
    multiline: bool = True,
    reports: ReportSelection = ALL_REPORTS,
) -> RefreshResult:
    """Load an export and run the analysis on it.

    Writes ``tables/`` (usable as the data directory of any other query), ``reports/`` and ``findings.parquet``
    to ``out_dir``. Registers ``enc``, ``patient_cost`` and the five tables as views in the session.
    """
    tables = load_tables(
        spark, export_dir, posixpath.join(out_dir, "tables"), multiline
    )
    row_counts = dict(audit_row_counts(tables.export()).collect())
    for name, row_count in row_counts.items():
        _log.info("Loaded %s: %d rows", name, row_count)

    model = ClaimsModel(tables, money, age, shared=True)
    model.register_views()
    manifest_df = run_reports(spark, model, posixpath.join(out_dir, "reports"), reports)
    findings_df = write_parquet_table(
        compute_headline_findings(model).repartition(1), out_dir, "findings"
    )
    return RefreshResult(row_counts, manifest_df, findings_df)
