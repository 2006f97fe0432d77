"""Patient cohort queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.cohorts import (
    adjustment,
    care_management,
    concentration,
    linkage,
    primary_care,
)
from claimtally.functions.money import cast_decimals_to_double
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.reports.models import patient_cost
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.tables import open_tables


def patient_cost_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of spend: each patient's rank and the cumulative share of cost."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        concentration.compute_pareto_curve(
            patient_cost(tables.patients, tables.encounters)
        )
    )


def cost_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by patient cost decile, from highest to lowest."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        concentration.compute_cost_deciles(
            patient_cost(tables.patients, tables.encounters)
        )
    )


def concentration_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each payer's spend incurred by its top 10% of patients by cost."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        concentration.compute_concentration_by_payer(tables.encounters, tables.payers)
    )


def high_cost_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients in each year's top cost decile who remain in it the next year."""
    return cast_decimals_to_double(
        concentration.compute_high_cost_persistence(
            open_tables(spark, data_dir).encounters
        )
    )


def care_management_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients in the top cost decile with their highest-cost encounter class, last visit and diagnosis count."""
    tables = open_tables(spark, data_dir)
    flagged_patients = care_management.flag_cohort(
        patient_cost(tables.patients, tables.encounters)
    )
    return cast_decimals_to_double(
        care_management.build_roster(
            flagged_patients, tables.encounters, tables.conditions
        )
    )


def cohort_condition_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over-represented each diagnosis is among patients in the top cost decile."""
    tables = open_tables(spark, data_dir)
    flagged_patients = care_management.flag_cohort(
        patient_cost(tables.patients, tables.encounters)
    )
    return care_management.compute_condition_lift(flagged_patients, tables.conditions)


def patient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who had uninsured visits or are responsible for at least half of their cost."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        care_management.compute_patient_exposure(tables.encounters, tables.payers)
    )


def age_sex_adjusted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's observed spend with the expected spend for its age and sex mix."""
    tables = open_tables(spark, data_dir)
    costs = patient_cost(tables.patients, tables.encounters, attributes=["county"])
    return cast_decimals_to_double(
        adjustment.compute_age_sex_adjusted_cost(costs, area="county")
    )


def linked_patient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per person after linking patient records that share an ID document number."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        linkage.compute_linked_patient_cost(tables.patients, tables.encounters)
    )


def total_cost_of_care(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each patient's yearly primary care attribution and return total cost of care by year and facility."""
    attributions = primary_care.attribute_patients(
        open_tables(spark, data_dir).encounters
    )
    stored_attributions = write_parquet_table(
        attributions,
        out_dir or new_checkpoint_path(spark, "attribution"),
        "patient_facilities",
    )
    return cast_decimals_to_double(
        primary_care.aggregate_cost_of_care(stored_attributions)
    )
