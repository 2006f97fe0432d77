"""Utilization and enrollment queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.money import cast_decimals_to_double
from claimtally.sources.tables import open_tables
from claimtally.utilization import enrollment, journeys


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inpatient stay, with any 30-day readmission and its cost."""
    return cast_decimals_to_double(
        journeys.readmissions(open_tables(spark, data_dir).encounters)
    )


def length_of_stay_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's inpatient days with the days expected for its mix of admission reasons."""
    return journeys.compute_length_of_stay_by_facility(
        open_tables(spark, data_dir).encounters
    )


def frequent_emergency_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with four or more emergency visits in any 365-day window."""
    return cast_decimals_to_double(
        journeys.find_frequent_emergency_users(open_tables(spark, data_dir).encounters)
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's episodes of care and their cost, split on gaps of more than 30 days."""
    return cast_decimals_to_double(
        journeys.care_episodes(open_tables(spark, data_dir).encounters)
    )


def facility_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by PageRank over patient flows between them."""
    return journeys.compute_facility_pagerank(open_tables(spark, data_dir).encounters)


def member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per member month and visits per 1,000 members, by payer and year."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        enrollment.compute_member_month_cost(
            tables.payer_transitions, tables.encounters
        )
    )


def enrollment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the patient was enrolled with the billed payer on each visit date."""
    tables = open_tables(spark, data_dir)
    return enrollment.enrollment_check(tables.encounters, tables.payer_transitions)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between each patient's insured spans, with the utilization during each gap."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        enrollment.find_coverage_gaps(
            tables.payer_transitions, tables.payers, tables.encounters
        )
    )
