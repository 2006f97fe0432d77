"""Run the full analysis for multiple senders in one batch.

Each delivered export is a separate dataset. All exports go through the standard models and reports together,
with ``export_id`` in every key, so the number of Spark jobs does not depend on the number of senders.
"""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimtally.functions.ages import AgeRule
from claimtally.functions.money import MoneyRule, coalesce_zero
from claimtally.operators.parallel import run_in_parallel
from claimtally.plans.report_batch import ALL_REPORTS, ReportSelection, write_reports
from claimtally.reports import findings
from claimtally.reports.models import ClaimsModel
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources import deliveries
from claimtally.sources.schema import EXPORT_TABLES
from claimtally.sources.tables import ClaimsTables


def analyze_exports(
    export_files_df: DataFrame,
    out_dir: str,
    money: MoneyRule = "lenient",
    age: AgeRule = "elapsed",
    reports: ReportSelection = ALL_REPORTS,
) -> DataFrame:
    """Validate, load and report on every export, and return one row of headline metrics per export.

    An export with a missing or invalid file is rejected entirely, and its metrics are null. Each run overwrites
    these outputs in ``out_dir``, all of which have an ``export_id`` in every row:

    - ``file_checks.parquet``: the validation status of each export's five files
    - ``rejected_exports.parquet``: all files of the rejected exports, with the names of the invalid ones
    - ``tables/``: the required columns of the five tables, as strings
    - ``reports/``: the reports as CSV, ordered by export
    - ``export_figures.parquet``: the returned metrics
    """
    spark = export_files_df.sparkSession
    checks_df = write_parquet_table(
        deliveries.validate_exports_with_metadata(export_files_df).drop("row_count"),
        out_dir,
        "file_checks",
    )
    write_parquet_table(
        deliveries.rejected_exports(export_files_df, checks_df),
        out_dir,
        "rejected_exports",
    )

    def load_table(name: str) -> DataFrame:
        records_df = deliveries.parse_loadable_records(export_files_df, checks_df, name)
        return write_parquet_table(records_df, posixpath.join(out_dir, "tables"), name)

    tables = ClaimsTables(run_in_parallel(spark, EXPORT_TABLES, load_table).__getitem__)
    model = ClaimsModel(tables, money, age, shared=True, per=["export_id"])
    write_reports(spark, model, posixpath.join(out_dir, "reports"), reports)
    exports_df = checks_df.select("export_id", "loadable").distinct()
    return write_parquet_table(
        _compute_headline_metrics(exports_df, model), out_dir, "export_figures"
    )


def _compute_headline_metrics(exports_df: DataFrame, model: ClaimsModel) -> DataFrame:
    keys = list(model.per)
    counts_df = findings.dataset_counts(model.tables, keys)
    top_site_df = findings.top_sites_of_care(model.spend, 1, keys)
    concentration_df = findings.cost_concentration(model.patient_cost, per=keys)
    reconciliation_df = findings.charge_reconciliation(
        model.tables.transactions, model.money, keys
    )
    metric_dfs = [
        counts_df,
        findings.coverage_summary(model.spend, keys).drop("payer_covered"),
        top_site_df.select(*keys, col("encounter_class").alias("top_class")),
        concentration_df.select(
            *keys, col("pct_of_total_cost").alias("cohort_pct_of_cost")
        ),
        reconciliation_df.select(*keys, "total_charged", "pct_paid"),
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, keys, "left"), metric_dfs, exports_df
    )
    # An export with header-only files has no rows in any table, but its counts should be 0 rather than null.
    counts = {
        name: when(col("loadable"), coalesce_zero(name))
        for name in counts_df.columns
        if name not in keys
    }
    return joined_df.withColumns(counts)
