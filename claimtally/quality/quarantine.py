"""Validate encounters and split them into a clean, typed table and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from claimtally.functions.dates import parse_time
from claimtally.functions.money import parse_money_safe
from claimtally.operators.joins import HotKeys, broadcast_if_small, salted_join
from claimtally.operators.lineage import materialize
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.typed import parse_visits


def with_rejection_reasons(
    encounters: DataFrame, patients: DataFrame, payers: DataFrame
) -> DataFrame:
    """Deduplicate raw encounters and add ``reasons``: comma-separated failed checks, or an empty string if valid."""
    known_patients = patients.select(
        col("id").alias("patient"), lit(True).alias("known_patient")
    )
    known_payers = payers.select(
        col("id").alias("payer"), lit(True).alias("known_payer")
    )
    rejection_rules = {
        "bad_start": parse_time(col("start")).isNull(),
        "bad_cost": parse_money_safe(col("total_claim_cost")).isNull(),
        "bad_coverage": parse_money_safe(col("payer_coverage")).isNull(),
        "unknown_patient": col("known_patient").isNull(),
        "unknown_payer": col("known_payer").isNull(),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    joined_df = salted_join(
        encounters.distinct(),
        known_patients.distinct(),
        ["patient"],
        "left",
        spread_by=["id"],
        hot_keys=HotKeys(encounters, ["patient"]),
    ).join(broadcast_if_small(known_payers.distinct()), "payer", "left")
    return joined_df.select(*encounters.columns, reasons.alias("reasons"))


def split_encounters(
    encounters: DataFrame, patients: DataFrame, payers: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split encounters into disjoint clean and quarantine tables, overwrite both in ``out_dir`` and return them."""
    checked_df = materialize(with_rejection_reasons(encounters, patients, payers))
    is_valid = col("reasons") == ""
    clean_df = write_parquet_table(
        parse_visits(checked_df.filter(is_valid)), out_dir, "clean_encounters"
    )
    quarantine_df = write_parquet_table(
        checked_df.filter(~is_valid), out_dir, "quarantined_encounters"
    )
    return clean_df, quarantine_df
