"""Diagnosis cost queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.diagnoses import attribution, burden
from claimtally.functions.money import cast_decimals_to_double
from claimtally.sources.tables import open_tables


def apportioned_condition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnosis cost without double counting, splitting each visit's cost equally among its diagnoses."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        attribution.apportion_condition_cost(tables.conditions, tables.encounters)
    )


def fitted_condition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnosis cost without double counting, splitting each visit's cost by fitted diagnosis weights."""
    tables = open_tables(spark, data_dir)
    return attribution.fit_condition_cost(tables.conditions, tables.encounters)


def top_conditions_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five diagnoses by cost in each age band."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        attribution.top_conditions_by_age_band(
            tables.conditions, tables.encounters, tables.patients
        )
    )


def active_condition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-cause cost per diagnosis from patients' visits while the diagnosis is active."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        burden.compute_active_condition_cost(tables.conditions, tables.encounters)
    )


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four diagnoses shared by at least 1% of diagnosed patients, with mean patient cost."""
    tables = open_tables(spark, data_dir)
    return burden.find_frequent_condition_sets(tables.conditions, tables.encounters)
