"""Queries that generate report files from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.ages import AgeRule
from claimtally.functions.money import MoneyRule, cast_decimals_to_double
from claimtally.operators.frames import union_all
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.plans import report_batch
from claimtally.plans.report_batch import (
    REPORTS_WITHOUT_LEDGER,
    SUMMARY_REPORTS,
    ReportSelection,
)
from claimtally.plans.senders import analyze_exports
from claimtally.reports.models import ClaimsModel
from claimtally.reports.spend import REPORTS, Report, high_cost_patients
from claimtally.sinks.report_csv import (
    read_numbered_report,
    read_published_fields,
    write_report_csv,
)
from claimtally.sources.tables import open_tables

# Example batch with one standard report and two custom SQL reports.
EXAMPLE_BATCH = {
    "by_encounter_class": REPORTS["by_encounter_class"],
    "uninsured_by_year": Report.from_sql(
        "SELECT year, count(*) AS encounters, round(sum(total_cost)) AS total_cost "
        "FROM enc WHERE payer_type = 'Uninsured' GROUP BY year ORDER BY year"
    ),
    "cost_by_age": Report.from_sql(
        "SELECT age, count(*) AS patients, round(sum(total_cost)) AS total_cost "
        "FROM patient_cost GROUP BY age ORDER BY age",
        count_column="patients",
    ),
}


def run_report_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: ReportSelection = REPORTS_WITHOUT_LEDGER,
    money: MoneyRule = "safe",
    age: AgeRule = "elapsed",
) -> DataFrame:
    """Write reports as dashboard CSV and return their manifest. Defaults to the five that do not need the ledger."""
    model = ClaimsModel(open_tables(spark, data_dir), money, age, shared=True)
    manifest_df = report_batch.run_reports(
        spark, model, out_dir or new_checkpoint_path(spark, "reports"), reports
    )
    return cast_decimals_to_double(
        manifest_df.select("report", "header", "row_count", "max_cost")
    )


def write_patient_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full patient ranking as ordered CSV files, and return their numbered records."""
    out_dir = out_dir or new_checkpoint_path(spark, "reports")
    model = ClaimsModel(open_tables(spark, data_dir), shared=True)
    write_report_csv(
        high_cost_patients(model.patient_cost), out_dir, "high_cost_patients"
    )
    return read_numbered_report(spark, out_dir, "high_cost_patients")


def run_custom_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: ReportSelection = EXAMPLE_BATCH,
    money: MoneyRule = "lenient",
    age: AgeRule = "calendar_year",
) -> DataFrame:
    """Write custom and standard reports using the same money and age rules, and return their records."""
    out_dir = out_dir or new_checkpoint_path(spark, "reports")
    model = ClaimsModel(open_tables(spark, data_dir), money, age, shared=True)
    report_batch.write_reports(spark, model, out_dir, reports)
    return report_batch.read_report_records(spark, out_dir, reports)


def publish_dashboard_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: ReportSelection = SUMMARY_REPORTS,
    money: MoneyRule = "lenient",
    age: AgeRule = "elapsed",
) -> DataFrame:
    """Publish the five summary reports as single CSV files with fixed names, and return every field in them."""
    out_dir = out_dir or new_checkpoint_path(spark, "reports")
    report_batch.publish_reports(
        ClaimsModel(open_tables(spark, data_dir), money, age, shared=True),
        out_dir,
        reports,
    )
    return union_all(read_published_fields(spark, out_dir, name) for name in reports)


def analyze_delivered_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and report on each delivered export as a separate dataset, and return headline metrics per export."""
    export_files_df = open_tables(spark, data_dir).export_files
    return cast_decimals_to_double(
        analyze_exports(
            export_files_df, out_dir or new_checkpoint_path(spark, "senders")
        )
    )
