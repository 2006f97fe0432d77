"""Select charge lines for a billing audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    least,
    lit,
    row_number,
    sha2,
    struct,
)

from claimtally.functions.ratios import ratio
from claimtally.sources.typed import deduplicate_charges


def duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find possible double billing: the same visit, procedure and amount charged under multiple line ids."""
    amount = col("amount")
    claim_lines = col("claim_lines")
    return (
        deduplicate_charges(transactions, "encounter_id", "procedure_code", "amount")
        .dropna(subset=["encounter_id", "procedure_code"])
        .filter(amount > 0)
        .groupBy(col("encounter_id").alias("appointment_id"), "procedure_code", amount)
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("claim_lines"))
        .filter(claim_lines > 1)
        .select(
            "first_line_id", "appointment_id", "procedure_code", amount, claim_lines
        )
        .withColumn("excess_amount", amount * (claim_lines - 1))
    )


def charge_audit_sample(
    transactions: DataFrame, per_procedure: int = 5, seed: str = "audit:"
) -> DataFrame:
    """Sample charges stratified by procedure, with weights that sum to the number of charge lines.

    Selects each procedure's lines with the smallest SHA-256 digest of ``seed`` followed by the line id, so the
    sample is reproducible with any tool. Each task sends only its local top-k lines to the ranking shuffle.
    """
    lines = deduplicate_charges(transactions, "procedure_code", "amount")
    stratum = struct("procedure_code").alias("stratum")
    digest_window = Window.partitionBy("procedure_code").orderBy(
        sha2(concat(lit(seed), "line_id"), 256)
    )
    sampled = lines.withColumn("place", row_number().over(digest_window)).filter(
        col("place") <= per_procedure
    )
    stratum_counts = lines.groupBy(stratum).agg(count("*").alias("stratum_lines"))
    size = col("stratum_lines")
    return (
        sampled.select("*", stratum)
        .join(stratum_counts, "stratum")
        .select(
            *lines.columns,
            size,
            ratio(size, least(size, lit(per_procedure))).alias("weight")
        )
    )
