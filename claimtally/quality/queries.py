"""Entry points for running data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.functions.money import cast_decimals_to_double, parse_money_safe
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.quality import integrity, profile
from claimtally.quality.quarantine import split_encounters
from claimtally.sources.tables import open_tables


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every export column: missing count, distinct count, maximum length and most frequent value."""
    return profile.profile_columns(open_tables(spark, data_dir).export())


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing for each distinct amount string."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        profile.compare_money_parsing(tables.encounters, tables.transactions)
    )


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate."""
    return integrity.audit_foreign_keys(open_tables(spark, data_dir).export())


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and sum the amount by which they overstate totals."""
    return cast_decimals_to_double(
        integrity.audit_duplicate_rows(open_tables(spark, data_dir).export())
    )


def quarantine_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid encounters as typed rows, quarantine invalid ones as raw rows, and return the rejection reasons."""
    tables = open_tables(spark, data_dir)
    out_dir = out_dir or new_checkpoint_path(spark, "quarantine")
    _, quarantine_df = split_encounters(
        tables.encounters, tables.patients, tables.payers, out_dir
    )
    total_cost = parse_money_safe(col("total_claim_cost")).cast("double")
    return quarantine_df.select(
        col("id").alias("encounter_id"), "reasons", total_cost.alias("total_cost")
    )
