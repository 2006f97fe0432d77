"""Reconcile the additive reports against their source encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimtally.functions.money import MONEY_RULES, sum_or_zero
from claimtally.functions.text import blank_to_null
from claimtally.operators.frames import union_all
from claimtally.reports.models import ClaimsModel, aggregate_spend
from claimtally.reports.spend import REPORTS
from claimtally.sources.typed import deduplicate_patients

_VISIT_REPORTS = ("by_encounter_class", "by_payer")
_PATIENT_REPORTS = ("high_cost_patients", "cost_by_age_sex")


def report_tie_out(model: ClaimsModel) -> DataFrame:
    """Reconcile each additive report's total against the total encounter cost.

    The patient reports exclude encounters of unknown patients. Any remaining difference should be rounding
    error, which is at most half a unit per report row.
    """
    report_totals = union_all(
        REPORTS[name]
        .build(model)
        .agg(
            lit(name).alias("report"), sum_or_zero("total_cost").alias("reported_cost")
        )
        for name in _VISIT_REPORTS + _PATIENT_REPORTS
    )
    source_cost = aggregate_spend(model.spend).agg(sum_or_zero("total_cost")).scalar()
    excluded_cost = when(
        col("report").isin(*_PATIENT_REPORTS), _unknown_patient_cost(model).scalar()
    )
    return report_totals.withColumns(
        {"source_cost": source_cost, "excluded_cost": excluded_cost.otherwise(0)}
    ).withColumn(
        "rounding_gap", col("reported_cost") + col("excluded_cost") - col("source_cost")
    )


def _unknown_patient_cost(model: ClaimsModel) -> DataFrame:
    """Sum the encounter cost of unknown patients from the raw tables, so that model bugs surface as discrepancies."""
    cost = MONEY_RULES[model.money](col("total_claim_cost"))
    return (
        model.tables.encounters.groupBy(
            blank_to_null(col("patient")).alias("patient_id")
        )
        .agg(F.sum(cost).alias("total_cost"))
        .join(deduplicate_patients(model.tables.patients), "patient_id", "left_anti")
        .agg(sum_or_zero("total_cost"))
    )
