"""Ledger charges, payments, write-offs and outstanding balances. Transfers only move money and do not affect totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from claimtally.functions.ages import age_band
from claimtally.functions.dates import month_label, month_number, utc_day
from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.functions.ratios import rounded_percent
from claimtally.operators.joins import HotKeys
from claimtally.operators.ordered import running_sum, with_window_measures
from claimtally.sources.typed import (
    deduplicate_charges,
    deduplicate_ledger_lines,
    is_charge,
    parse_ledger_lines,
    deduplicate_and_partition_visits,
    with_payer,
)

# Payment method used by insurers. All other payments are attributed to the patient.
INSURER_METHOD = "ECHECK"

# Inclusive lower bound, in days, of each aging bucket after the first.
AGING_EDGES = (31, 61, 91, 181)

_MONEY_COLUMNS = ("type", "amount", "payments", "adjustments")


def charged_amount() -> Column:
    """Return the amount of a parsed ledger line if it is a charge, otherwise null."""
    return when(is_charge(), col("amount"))


def balance_effect() -> Column:
    """Return the net change a parsed ledger line makes to the outstanding balance."""
    return (
        coalesce_zero(charged_amount())
        - coalesce_zero("payments")
        - coalesce_zero("adjustments")
    )


def compute_claim_balances(transactions: DataFrame) -> DataFrame:
    """Aggregate the ledger by claim and classify each claim as open, overpaid or settled."""
    balance = F.sum(balance_effect())
    return (
        deduplicate_ledger_lines(transactions, "claim_id", "posted_at", *_MONEY_COLUMNS)
        .dropna(subset="claim_id")
        .groupBy("claim_id")
        .agg(
            count("*").alias("claim_lines"),
            sum_or_zero(charged_amount()).alias("charged"),
            sum_or_zero("payments").alias("paid"),
            sum_or_zero("adjustments").alias("adjusted"),
            balance.alias("balance"),
            when(balance > 0, "open")
            .when(balance < 0, "overpaid")
            .otherwise("settled")
            .alias("status"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def compute_receivables_aging(
    transactions: DataFrame, bucket_edges: Sequence[int] = AGING_EDGES
) -> DataFrame:
    """Bucket open claims by days since their first charge, as of the ledger's latest posting rather than today."""
    is_open = col("claim_id").isNotNull() & (col("balance") > 0)
    by_billing_day = (
        deduplicate_ledger_lines(transactions, "claim_id", "posted_at", *_MONEY_COLUMNS)
        .groupBy("claim_id")
        .agg(
            F.sum(balance_effect()).alias("balance"),
            F.min(when(is_charge(), col("posted_at"))).alias("billed_at"),
            F.max("posted_at").alias("last_posted"),
        )
        .groupBy(utc_day(col("billed_at")).alias("billed_on"))
        .agg(
            count_if(is_open).alias("claims"),
            F.sum(when(is_open, col("balance"))).alias("balance"),
            F.max("last_posted").alias("last_posted"),
        )
    )
    # The unpartitioned window covers only one row per day and avoids a second scan of the ledger.
    latest_posting = F.max("last_posted").over(Window.partitionBy())
    days = col("days")
    return (
        by_billing_day.withColumn(
            "days", datediff(utc_day(latest_posting), "billed_on")
        )
        .filter(col("claims") > 0)
        .groupBy(
            when(days.isNull(), "unknown")
            .otherwise(age_band(days, bucket_edges))
            .alias("age_bucket")
        )
        .agg(F.sum("claims").alias("claims"), F.sum("balance").alias("balance"))
    )


def build_payment_lag_triangle(transactions: DataFrame) -> DataFrame:
    """Compute incremental and cumulative payments against each service month's charges, by lag in months.

    Recent months are understated because their payments are incomplete. The percentage paid for older months
    at the same ``lag_months`` indicates by how much. Every lag up to the ledger's last posting month gets a row,
    even if it has no postings. Lines need both a service and a posting timestamp; those posted before their
    service date count at lag 0.
    """
    service_month = col("served")
    posting_month = col("posted")
    lag = col("lag_months")
    by_month = (
        deduplicate_ledger_lines(
            transactions, "served_at", "posted_at", "type", "amount", "payments"
        )
        .dropna(subset="posted_at")
        .groupBy(
            *(
                month_number(utc_day(col(f"{name}_at"))).alias(name)
                for name in ("served", "posted")
            )
        )
        .agg(
            sum_or_zero(charged_amount()).alias("charged"),
            sum_or_zero("payments").alias("paid"),
        )
        # The unpartitioned window covers only one row per (service month, posting month) pair.
        .withColumn("last_posted", F.max(posting_month).over(Window.partitionBy()))
        .dropna(subset="served")
        .groupBy(
            service_month,
            "last_posted",
            greatest(posting_month - service_month, lit(0)).alias("lag_months"),
        )
        .agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))
        .groupBy(service_month, "last_posted")
        .agg(
            F.sum("charged").alias("month_charged"),
            map_from_entries(collect_list(struct(lag, "paid"))).alias("paid_by_lag"),
        )
    )
    paid = coalesce_zero(try_element_at("paid_by_lag", lag))
    all_lags = sequence(lit(0), greatest(col("last_posted") - service_month, lit(0)))
    return (
        by_month.withColumn("lag_months", explode(all_lags))
        .select(
            month_label(service_month).alias("service_month"),
            lag.cast("bigint"),
            "month_charged",
            paid.alias("paid"),
            F.sum(paid)
            .over(Window.partitionBy(service_month).orderBy(lag))
            .alias("cumulative_paid"),
        )
        .withColumn(
            "pct_paid", rounded_percent(col("cumulative_paid"), col("month_charged"), 1)
        )
    )


def patient_running_balance(transactions: DataFrame) -> DataFrame:
    """Return each dated ledger line with the patient's running balance, accumulated by posting time, then line id."""
    lines = (
        parse_ledger_lines(
            transactions, "line_id", "patient_id", "posted_at", *_MONEY_COLUMNS
        )
        .select("line_id", "patient_id", "posted_at", balance_effect().alias("effect"))
        .dropna(subset=["patient_id", "posted_at"])
        .distinct()
    )
    hot_keys = HotKeys(transactions, ["patientid"])
    order_by = ["posted_at", "line_id"]
    return with_window_measures(
        lines,
        ["patient_id"],
        order_by,
        hot_keys=hot_keys,
        balance=running_sum(col("effect")),
    )


def reconcile_encounters_with_ledger(
    encounters: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return visits whose stated cost is missing or differs from their charges, or that appear in only one table."""
    visits = deduplicate_and_partition_visits(encounters, "total_cost").withColumn(
        "is_visit", lit(True)
    )
    charges = (
        deduplicate_charges(transactions, "encounter_id", "amount")
        .dropna(subset="encounter_id")
        .groupBy("encounter_id")
        .agg(sum_or_zero("amount").alias("total_charged"))
    )
    difference = col("total_charged") - col("total_cost")
    status = (
        when(col("is_visit").isNull(), "no_encounter")
        .when(col("total_charged").isNull(), "no_charges")
        .when(col("total_cost").isNull(), "no_cost")
        .when(difference != 0, "differs")
    )
    return (
        visits.join(charges, "encounter_id", "full")
        .select(
            "encounter_id",
            status.alias("status"),
            "total_cost",
            "total_charged",
            difference.alias("difference"),
        )
        .dropna(subset="status")
    )


def aggregate_collections_by_payer(
    transactions: DataFrame, encounters: DataFrame, payers: DataFrame
) -> DataFrame:
    """Sum charges, insurer payments, patient payments and write-offs over each payer's visits."""
    is_insurer_payment = col("method").eqNullSafe(INSURER_METHOD)
    amounts = {
        "charged": charged_amount(),
        "insurer_paid": when(is_insurer_payment, col("payments")),
        "patient_paid": when(~is_insurer_payment, col("payments")),
        "written_off": col("adjustments"),
    }
    totals = [sum_or_zero(name).alias(name) for name in amounts]
    per_payer_id = (
        deduplicate_ledger_lines(
            transactions, "encounter_id", "method", *_MONEY_COLUMNS
        )
        .withColumns(amounts)
        .groupBy("encounter_id")
        .agg(*totals)
        .join(deduplicate_and_partition_visits(encounters, "payer_id"), "encounter_id")
        .groupBy("payer_id")
        .agg(*totals)
    )
    collected = col("insurer_paid") + col("patient_paid")
    return (
        with_payer(per_payer_id, payers)
        .groupBy("payer_name", "payer_type")
        .agg(*totals)
        .withColumn("pct_collected", rounded_percent(collected, col("charged"), 1))
    )
