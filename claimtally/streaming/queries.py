"""Run a streaming job over all available files in a data directory and return its stored result.

A later run with the same ``out_dir`` processes only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimtally.functions.money import (
    cast_decimals_to_double,
    parse_money_safe,
    sum_or_zero,
)
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.sources.tables import open_tables
from claimtally.streaming.ledger import (
    ChargePaymentJoin,
    DailyReconciliation,
    LedgerIngest,
)
from claimtally.streaming.visits import HighCostAlerts, PayerSpend, VisitUpserts


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated ledger lines into a typed table partitioned by posting month, and summarize it."""
    lines = LedgerIngest(
        spark, out_dir or new_checkpoint_path(spark, "stream")
    ).catch_up(data_dir)
    summary = lines.groupBy("posting_month", "type").agg(
        count("*").alias("claim_lines"),
        sum_or_zero("amount").alias("total_amount"),
        sum_or_zero("payments").alias("total_payments"),
    )
    return cast_decimals_to_double(summary)


def stream_charge_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily charge and payment totals as ledger lines arrive."""
    return cast_decimals_to_double(
        DailyReconciliation(
            spark, out_dir or new_checkpoint_path(spark, "stream")
        ).catch_up(data_dir)
    )


def stream_charge_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally join charges to their payments posted within 60 days."""
    return cast_decimals_to_double(
        ChargePaymentJoin(
            spark, out_dir or new_checkpoint_path(spark, "stream")
        ).catch_up(data_dir)
    )


def stream_payer_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly spend and coverage by payer type as visits arrive."""
    job = PayerSpend(
        spark,
        out_dir or new_checkpoint_path(spark, "stream"),
        open_tables(spark, data_dir).payers,
    )
    return cast_decimals_to_double(job.catch_up(data_dir))


def stream_high_cost_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a patient's year-to-date cost reaches 25,000, and update alerts as late visits arrive."""
    return cast_decimals_to_double(
        HighCostAlerts(spark, out_dir or new_checkpoint_path(spark, "stream")).catch_up(
            data_dir
        )
    )


def stream_encounter_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply out-of-order updates and deletes to the stored visits."""
    job = VisitUpserts(
        spark,
        out_dir or new_checkpoint_path(spark, "stream"),
        open_tables(spark, data_dir).encounters,
    )
    return job.catch_up(data_dir).select(
        col("id").alias("encounter_id"),
        col("patient").alias("patient_id"),
        col("encounterclass").alias("encounter_class"),
        parse_money_safe(col("total_claim_cost")).cast("double").alias("total_cost"),
        "changed_at",
    )
