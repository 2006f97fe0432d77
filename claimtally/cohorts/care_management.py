"""Identify and profile patients for care management outreach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from claimtally.cohorts.concentration import cost_desc_order
from claimtally.functions.money import patient_responsibility, sum_or_zero
from claimtally.functions.payers import UNINSURED
from claimtally.functions.ratios import ratio
from claimtally.operators.lineage import materialize
from claimtally.operators.ranking import flag_top_fraction
from claimtally.reports.findings import COHORT_FRACTION
from claimtally.sources.typed import (
    deduplicate_diagnoses,
    deduplicate_visits,
    parse_visits,
    with_payer,
)


def flag_cohort(
    patient_cost: DataFrame, fraction: float = COHORT_FRACTION
) -> DataFrame:
    """Return each patient's cost, flagging the top ``fraction`` as ``in_cohort``. Ties are broken by patient ID."""
    return flag_top_fraction(
        patient_cost.select("patient_id", "total_cost"), [], cost_desc_order(), fraction
    )


def build_roster(
    flagged_patients: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """List the :func:`flag_cohort` members with their highest-cost encounter class, last visit and diagnosis count."""
    encounter_class = col("encounter_class")
    highest_cost_class = F.min(
        when(encounter_class.isNotNull(), struct(-col("cost"), encounter_class))
    )
    visit_summary = (
        parse_visits(
            encounters, "patient_id", "encounter_class", "started_at", "total_cost"
        )
        .groupBy("patient_id", encounter_class)
        .agg(
            sum_or_zero("total_cost").alias("cost"),
            F.max("started_at").alias("last_visit"),
        )
        .groupBy("patient_id")
        .agg(
            highest_cost_class["encounter_class"].alias("main_class"),
            F.max("last_visit").alias("last_visit"),
        )
    )
    diagnosis_counts = (
        deduplicate_diagnoses(conditions, "patient_id")
        .groupBy("patient_id")
        .agg(count("*").alias("condition_codes"))
    )
    return (
        flagged_patients.filter("in_cohort")
        .drop("in_cohort")
        .join(visit_summary, "patient_id", "left")
        .join(diagnosis_counts, "patient_id", "left")
        .fillna({"condition_codes": 0})
    )


def compute_condition_lift(
    flagged_patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute lift per diagnosis: prevalence in the :func:`flag_cohort` cohort divided by overall prevalence."""
    flagged_patients = materialize(flagged_patients.select("patient_id", "in_cohort"))
    in_cohort = col("in_cohort")
    cohort_count = col("cohort_patients")
    other_count = col("other_patients")
    cohort_share = flagged_patients.agg(ratio(count_if(in_cohort), count("*"))).scalar()
    return (
        deduplicate_diagnoses(conditions, "patient_id")
        .join(flagged_patients, "patient_id")
        .groupBy("code")
        .agg(
            count_if(in_cohort).alias("cohort_patients"),
            count_if(~in_cohort).alias("other_patients"),
        )
        .withColumn(
            "lift", ratio(ratio(cohort_count, cohort_count + other_count), cohort_share)
        )
    )


def compute_patient_exposure(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Find patients at risk of bad debt: those with an uninsured visit or patient responsibility of 50% or more."""
    cost = col("total_cost")
    is_uninsured = col("payer_type") == UNINSURED
    segment = when(col("uninsured_encounters") > 0, "uninsured").when(
        (cost > 0) & (col("patient_resp") * 2 >= cost), "high_share"
    )
    required_cols = ["patient_id", "total_cost", "payer_coverage"]
    totals = (
        with_payer(
            deduplicate_visits(encounters, "payer_id", *required_cols).dropna(
                subset=required_cols
            ),
            payers,
        )
        .groupBy("patient_id")
        .agg(
            F.sum(cost).alias("total_cost"),
            F.sum(patient_responsibility(cost, col("payer_coverage"))).alias(
                "patient_resp"
            ),
            count_if(is_uninsured).alias("uninsured_encounters"),
            sum_or_zero(when(is_uninsured, cost)).alias("uninsured_cost"),
        )
    )
    return totals.select(
        "patient_id", segment.alias("segment"), *totals.columns[1:]
    ).dropna(subset="segment")
