"""Audit constraints that an export does not enforce: referential integrity and row uniqueness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from claimtally.functions.money import (
    MONEY,
    coalesce_zero,
    parse_money_safe,
    sum_or_zero,
)
from claimtally.functions.text import blank_to_null, quoted
from claimtally.operators.frames import union_all
from claimtally.sources.typed import is_charge

# Maps each foreign key column to the parent table whose id it references.
FOREIGN_KEYS = {
    "encounters.patient": "patients",
    "encounters.payer": "payers",
    "conditions.patient": "patients",
    "conditions.encounter": "encounters",
    "claims_transactions.patientid": "patients",
    "claims_transactions.appointmentid": "encounters",
}


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count child rows whose key is missing or matches zero, one or multiple parent rows."""
    return union_all(
        _audit_foreign_key(foreign_key, tables, parent)
        for foreign_key, parent in FOREIGN_KEYS.items()
    )


def _audit_foreign_key(
    foreign_key: str, tables: Mapping[str, DataFrame], parent: str
) -> DataFrame:
    """Audit one foreign key. Both sides are pre-aggregated by key, so the join is one-to-one regardless of skew."""
    child, column = foreign_key.split(".")
    child_counts = (
        tables[child]
        .groupBy(blank_to_null(col(column)).alias("id"))
        .agg(count("*").alias("rows"))
    )
    parent_counts = tables[parent].groupBy("id").agg(count("*").alias("targets"))
    is_missing = col("id").isNull()
    match_count = col("targets")
    is_orphan = ~is_missing & match_count.isNull()
    checks = {
        "missing": is_missing,
        "orphan": is_orphan,
        "matched": match_count == 1,
        "multiplied": match_count > 1,
    }
    return child_counts.join(parent_counts, "id", "left").agg(
        lit(foreign_key).alias("link"),
        sum_or_zero("rows").alias("child_rows"),
        *(
            sum_or_zero(when(condition, col("rows"))).alias(f"{name}_rows")
            for name, condition in checks.items()
        ),
        count_if(is_orphan).alias("orphan_keys"),
    )


def audit_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each table, count duplicate rows and sum the amount by which they overstate totals."""
    amounts = {
        "encounters": parse_money_safe(col("total_claim_cost")),
        "claims_transactions": when(is_charge(), parse_money_safe(col("amount"))),
    }
    null_amount = lit(None).cast(MONEY)
    return union_all(
        _audit_table_duplicates(name, df, amounts.get(name, null_amount))
        for name, df in tables.items()
    )


def _audit_table_duplicates(
    table_name: str, df: DataFrame, amount: Column
) -> DataFrame:
    """Audit one table for duplicates, comparing rows by SHA-256 hash to avoid shuffling long notes."""
    values = [coalesce(quoted(name), lit("")) for name in df.columns]
    # Prefix the value lengths so that different rows cannot serialize to the same string.
    row_hash = unhex(sha2(concat_ws(",", *map(octet_length, values), *values), 256))
    occurrences = col("count")
    return (
        df.groupBy(row_hash.alias("digest"), amount.alias("amount"))
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            sum_or_zero(occurrences).alias("row_count"),
            count("*").alias("distinct_rows"),
            count_if(occurrences > 1).alias("repeated_rows"),
            coalesce_zero(F.max(occurrences)).alias("max_copies"),
            sum_or_zero(col("amount") * (occurrences - 1)).alias("excess_amount"),
        )
    )
