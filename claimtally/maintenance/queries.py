"""Apply visit changes from a data directory to stored tables. Reruns resume from the state in ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.functions.money import cast_decimals_to_double, parse_money_safe
from claimtally.maintenance.history import visit_versions
from claimtally.maintenance.summaries import PatientTotals, YearlySummary
from claimtally.maintenance.visit_store import VisitStore
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.tables import open_tables


def merge_encounter_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored visits and return the result."""
    return (
        _load_merged_visits(
            spark, data_dir, out_dir or new_checkpoint_path(spark, "visits")
        )
        .read()
        .drop("changed_at")
    )


def incremental_patient_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored totals of patients whose visits changed, and return all totals with deltas from the export."""
    out_dir = out_dir or new_checkpoint_path(spark, "visits")
    totals = PatientTotals(spark, out_dir)
    totals.update(_load_merged_visits(spark, data_dir, out_dir))
    return cast_decimals_to_double(totals.read())


def restate_changed_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored summary by year and site of care, rewriting only the affected year partitions."""
    out_dir = out_dir or new_checkpoint_path(spark, "visits")
    summary = YearlySummary(spark, out_dir)
    summary.update(_load_merged_visits(spark, data_dir, out_dir))
    return cast_decimals_to_double(summary.read())


def encounter_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every visit version with its validity period, and return the version history.

    The ``visit_versions`` table contains all visit columns. Each run rebuilds it from the export and all changes.
    """
    tables = open_tables(spark, data_dir)
    versions = visit_versions(tables.encounters, tables.encounter_changes)
    return write_parquet_table(
        versions, out_dir or new_checkpoint_path(spark, "visits"), "visit_versions"
    ).select(
        col("id").alias("encounter_id"),
        "version_no",
        "valid_from",
        "valid_to",
        col("patient").alias("patient_id"),
        col("payer").alias("payer_id"),
        col("encounterclass").alias("encounter_class"),
        parse_money_safe(col("total_claim_cost")).cast("double").alias("total_cost"),
    )


def _load_merged_visits(spark: SparkSession, data_dir: str, out_dir: str) -> VisitStore:
    tables = open_tables(spark, data_dir)
    store = VisitStore(spark, out_dir)
    store.load_export(tables.encounters)
    store.merge(tables.encounter_changes)
    return store
