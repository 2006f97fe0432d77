"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.estimates import cost_quantiles, distinct_patients
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.reports.models import patient_cost
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.tables import open_tables


def approx_condition_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a patient sketch per diagnosis and year, then estimate distinct patients per year and overall."""
    sketches = distinct_patients.condition_year_sketches(
        open_tables(spark, data_dir).conditions
    )
    stored_sketches = write_parquet_table(
        sketches,
        out_dir or new_checkpoint_path(spark, "sketches"),
        "condition_year_sketches",
    )
    return distinct_patients.estimate_condition_patients_by_period(stored_sketches)


def approx_payer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients shared by each pair of payers."""
    return distinct_patients.estimate_payer_overlap(
        open_tables(spark, data_dir).encounters
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile visit cost per encounter class."""
    return cost_quantiles.estimate_cost_percentiles(
        open_tables(spark, data_dir).encounters
    )


def approx_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost thresholds and share of spend for the top 1, 5, 10, 20 and 50 percent of patients."""
    tables = open_tables(spark, data_dir)
    return cost_quantiles.estimate_cost_thresholds(
        patient_cost(tables.patients, tables.encounters)
    )
