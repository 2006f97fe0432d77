"""The five headline findings reported after a refresh. With ``per``, they are computed for each non-empty dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    when,
)

from claimtally.functions.money import MONEY_RULES, MoneyRule, sum_or_zero
from claimtally.functions.ratios import rounded_percent
from claimtally.operators.frames import union_all
from claimtally.operators.ranking import top_n_per_group, compute_top_fraction_totals
from claimtally.reports.models import ClaimsModel, aggregate_spend
from claimtally.reports.spend import by_encounter_class
from claimtally.sources.tables import ClaimsTables
from claimtally.sources.typed import is_charge

# Fraction of patients in the high-cost cohort.
COHORT_FRACTION = 0.10


def dataset_counts(tables: ClaimsTables, per: Sequence[str] = ()) -> DataFrame:
    """Return one row with the patient, encounter and transaction row counts, including duplicates."""
    tables_by_name = {
        "patients": tables.patients,
        "encounters": tables.encounters,
        "claim_transactions": tables.transactions,
    }
    row_counts = union_all(
        df.groupBy(*per).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name, df in tables_by_name.items()
    )
    return row_counts.groupBy(*per).agg(
        *(
            sum_or_zero(when(col("table_name") == name, col("row_count"))).alias(name)
            for name in tables_by_name
        )
    )


def coverage_summary(enc: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the total billed, with the payer and patient shares as whole percentages.

    Percentages are computed from the rounded totals, so they can be verified from the same row.
    """
    total_cost = F.round("total_cost")
    payer_covered = F.round("payer_coverage")
    return aggregate_spend(enc, *per).select(
        *per,
        total_cost.alias("total_cost"),
        payer_covered.alias("payer_covered"),
        rounded_percent(payer_covered, total_cost, 0, halves_to_even=True).alias(
            "pct_payer"
        ),
        rounded_percent(
            total_cost - payer_covered, total_cost, 0, halves_to_even=True
        ).alias("pct_patient"),
    )


def top_sites_of_care(enc: DataFrame, n: int = 3, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` sites of care by cost, with their shares of total spend."""
    top_sites = top_n_per_group(
        by_encounter_class(enc, per), per, [desc("total_cost"), "encounter_class"], n
    )
    return top_sites.select(*per, "encounter_class", "total_cost", "pct_of_total_cost")


def cost_concentration(
    patient_cost: DataFrame, fraction: float = COHORT_FRACTION, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the number of patients in the top ``fraction`` by cost and their share of total cost."""
    population_size = col("population")
    cohort_size = col("cohort")
    return compute_top_fraction_totals(
        patient_cost, per, "total_cost", fraction
    ).select(
        *per,
        population_size.alias("patients"),
        cohort_size.alias("cohort_patients"),
        call_function("div", cohort_size * 100, nullif(population_size, lit(0))).alias(
            "pct_of_patients"
        ),
        rounded_percent(col("cohort_total"), col("total"), 1).alias(
            "pct_of_total_cost"
        ),
    )


def charge_reconciliation(
    transactions: DataFrame, money: MoneyRule = "safe", per: Sequence[str] = ()
) -> DataFrame:
    """Return one row comparing total charges with total payments from all transaction types."""
    parse_money = MONEY_RULES[money]
    totals = transactions.groupBy(*per).agg(
        count_if(is_charge()).alias("charge_lines"),
        F.sum(when(is_charge(), parse_money(col("amount"))).otherwise(0)).alias(
            "total_charged"
        ),
        F.sum(parse_money(col("payments"))).alias("total_paid"),
    )
    pct_paid = rounded_percent(
        col("total_paid"), col("total_charged"), 0, halves_to_even=True
    )
    return totals.withColumn("pct_paid", pct_paid)


def compute_headline_findings(model: ClaimsModel) -> DataFrame:
    """Return all five findings in long format, with one row per metric value."""
    per = model.per
    return union_all(
        [
            _unpivot_metrics("dataset_counts", dataset_counts(model.tables, per), per),
            _unpivot_metrics(
                "coverage_summary", coverage_summary(model.spend, per), per
            ),
            _unpivot_metrics(
                "top_sites_of_care",
                top_sites_of_care(model.spend, per=per),
                per,
                subject="encounter_class",
            ),
            _unpivot_metrics(
                "cost_concentration",
                cost_concentration(model.patient_cost, per=per),
                per,
            ),
            _unpivot_metrics(
                "charge_reconciliation",
                charge_reconciliation(model.tables.transactions, model.money, per),
                per,
            ),
        ]
    )


def _unpivot_metrics(
    finding_name: str, df: DataFrame, per: Sequence[str], subject: str | None = None
) -> DataFrame:
    measures = [
        col(name).cast("double") for name in df.columns if name not in (subject, *per)
    ]
    subject_col = col(subject) if subject else lit(None).cast("string")
    return (
        df.select(*per, subject_col.alias("subject"), *measures)
        .unpivot([*per, "subject"], None, "measure", "value")
        .select(*per, lit(finding_name).alias("finding"), "measure", "subject", "value")
    )
