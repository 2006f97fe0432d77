"""The six standard spend reports.

Each amount column is rounded to whole units independently after aggregation, while percentages use the
unrounded sums. Rows are sorted by the rounded output values, with ties broken by key.
With ``per``, rows, percentages and top-N lists are computed for each dataset, and output is sorted by dataset first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from claimtally.functions.ages import age_band
from claimtally.functions.money import MONEY_RULES, MoneyRule
from claimtally.functions.ratios import rounded_percent, rounded_ratio
from claimtally.functions.text import blank_to_null
from claimtally.operators.joins import salted_join, with_group_value
from claimtally.operators.ranking import top_n_per_group
from claimtally.reports.models import ClaimsModel, aggregate_spend
from claimtally.sources.typed import is_charge, parse_conditions


def by_encounter_class(encounters: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate encounters, cost, coverage and share of total spend by encounter class, highest cost first."""
    cost = col("total_cost")
    # The window runs over just one row per encounter class and avoids a second scan of the encounters.
    grand_total = F.sum(cost).over(Window.partitionBy(*per))
    return (
        aggregate_spend(encounters, *per, "encounter_class")
        .select(
            *per,
            "encounter_class",
            "encounters",
            F.round(cost).alias("total_cost"),
            rounded_ratio(cost, col("costed_encounters")).alias("avg_cost"),
            *_cost_split_columns(),
            rounded_percent(cost, grand_total, 1).alias("pct_of_total_cost"),
        )
        .orderBy(*per, desc("total_cost"), "encounter_class")
    )


def by_payer(encounters: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate coverage and patient responsibility by payer name and type (not ID), highest cost first."""
    return (
        aggregate_spend(encounters, *per, "payer_name", "payer_type")
        .select(
            *per,
            "payer_name",
            "payer_type",
            "encounters",
            F.round("total_cost").alias("total_cost"),
            *_cost_split_columns(),
            rounded_percent(col("payer_coverage"), col("total_cost"), 1).alias(
                "pct_covered"
            ),
        )
        .orderBy(*per, desc("total_cost"), "payer_name", "payer_type")
    )


def top_conditions_by_cost(
    conditions: DataFrame, encounters: DataFrame, n: int = 20, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` conditions by encounter cost.

    Each condition is attributed the full cost of its encounter, so costs are not additive across conditions.
    """
    condition_records = parse_conditions(
        conditions, "encounter_id", "patient_id", "code", "description", per=per
    )
    encounter_spend = aggregate_spend(encounters, *per, "encounter_id")
    condition_costs = (
        salted_join(
            condition_records,
            encounter_spend,
            [*per, "encounter_id"],
            spread_by=["patient_id", "code"],
        )
        .groupBy(
            *per,
            col("description").alias("condition"),
            col("code").alias("snomed_code"),
        )
        .agg(
            count_distinct("patient_id").alias("patients"),
            F.sum("encounters").alias("condition_records"),
            F.round(F.sum("total_cost")).alias("encounter_cost"),
        )
    )
    return top_n_per_group(
        condition_costs, per, [desc("encounter_cost"), "condition", "snomed_code"], n
    )


def high_cost_patients(patient_cost: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return every patient with their share of total patient cost, highest cost first."""
    cost_pct = rounded_percent(col("total_cost"), col("all_cost"), 2)
    grand_totals = patient_cost.groupBy(*per).agg(F.sum("total_cost").alias("all_cost"))
    return (
        with_group_value(patient_cost, grand_totals, per, spread_by=["patient_id"])
        .select(
            *per,
            "patient_id",
            "gender",
            "age",
            "encounters",
            F.round("total_cost").alias("total_cost"),
            cost_pct.alias("pct_of_total_cost"),
        )
        .orderBy(*per, desc("total_cost"), "patient_id", "gender", "age")
    )


def top_procedures_by_charges(
    transactions: DataFrame,
    n: int = 20,
    money: MoneyRule = "safe",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` procedure codes by total charges, using the lexicographic max note as the description."""
    procedures = (
        transactions.filter(is_charge() & (col("procedurecode") != ""))
        .groupBy(*per, col("procedurecode").alias("procedure_code"))
        .agg(
            F.max(blank_to_null(col("notes"))).alias("description"),
            count("*").alias("claim_lines"),
            F.round(F.sum(MONEY_RULES[money](col("amount")))).alias("total_charged"),
        )
    )
    return top_n_per_group(
        procedures, per, [desc("total_charged"), "procedure_code"], n
    )


def cost_by_age_sex(patient_cost: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate patient count, total cost and mean cost by age band and sex, including patients with no encounters."""
    return (
        patient_cost.groupBy(*per, age_band(col("age")).alias("age_band"), "gender")
        .agg(
            count("*").alias("patients"),
            F.round(F.sum("total_cost")).alias("total_cost"),
            rounded_ratio(F.sum("total_cost"), count("*")).alias(
                "avg_cost_per_patient"
            ),
        )
        .orderBy(*per, "age_band", "gender")
    )


def _cost_split_columns() -> list[Column]:
    return [
        F.round("payer_coverage").alias("payer_covered"),
        F.round("patient_resp").alias("patient_responsibility"),
    ]


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, the columns that audits sum, and whether it is small enough for one file."""

    build: Callable[[ClaimsModel], DataFrame]
    count_column: str = "encounters"
    cost_column: str = "total_cost"
    single_file: bool = True

    @classmethod
    def from_sql(
        cls,
        query: str,
        count_column: str = "encounters",
        cost_column: str = "total_cost",
    ) -> "Report":
        """Create a report of unbounded size from a SQL query over the ``enc`` and ``patient_cost`` views."""
        return cls(
            lambda model: model.sql(query), count_column, cost_column, single_file=False
        )


REPORTS = {
    "by_encounter_class": Report(
        lambda model: by_encounter_class(model.spend, model.per)
    ),
    "by_payer": Report(lambda model: by_payer(model.spend, model.per)),
    "top_conditions_by_cost": Report(
        lambda model: top_conditions_by_cost(
            model.tables.conditions, model.enc, per=model.per
        ),
        count_column="condition_records",
        cost_column="encounter_cost",
    ),
    "high_cost_patients": Report(
        lambda model: high_cost_patients(model.patient_cost, model.per),
        single_file=False,
    ),
    "top_procedures_by_charges": Report(
        lambda model: top_procedures_by_charges(
            model.tables.transactions, money=model.money, per=model.per
        ),
        count_column="claim_lines",
        cost_column="total_charged",
    ),
    "cost_by_age_sex": Report(
        lambda model: cost_by_age_sex(model.patient_cost, model.per),
        count_column="patients",
    ),
}
