"""Measures of cost concentration across patients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from claimtally.functions.dates import utc_year
from claimtally.functions.money import sum_or_zero
from claimtally.functions.ratios import percent, rounded_percent
from claimtally.operators.ordered import group_sum, running_sum, with_window_measures
from claimtally.operators.ranking import (
    flag_top_fraction,
    count_ranks_between,
    compute_top_fraction_totals,
    compute_rank_ranges,
)
from claimtally.reports.findings import COHORT_FRACTION
from claimtally.sources.typed import deduplicate_visits, with_payer


def cost_desc_order() -> list[Column]:
    """Return the sort order for cohort selection: descending cost, then patient ID."""
    return [desc("total_cost"), asc("patient_id")]


def compute_pareto_curve(patient_cost: DataFrame) -> DataFrame:
    """Rank patients by cost and compute the cumulative percentages of cost and patients."""
    cost, one = col("total_cost"), lit(1)
    ranked_patients = with_window_measures(
        patient_cost.select("patient_id", "total_cost"),
        [],
        cost_desc_order(),
        cost_rank=running_sum(one),
        cumulative_cost=running_sum(cost),
        all_patients=group_sum(one),
        all_cost=group_sum(cost),
    )
    return ranked_patients.withColumns(
        {
            "cumulative_pct": percent(col("cumulative_cost"), col("all_cost")),
            "pct_of_patients": percent(col("cost_rank"), col("all_patients")),
        }
    ).drop("all_patients", "all_cost")


def compute_cost_deciles(patient_cost: DataFrame) -> DataFrame:
    """Aggregate spend by patient cost decile, highest first. Ties are split to keep decile sizes even."""
    cost = col("total_cost")
    population = col("population")
    decile = col("decile")

    def rank_to_decile(rank_col: str) -> Column:
        return call_function("div", 10 * (col(rank_col) - 1), population) + 1

    def get_max_rank(decile_number: Column) -> Column:
        return call_function("div", decile_number * population + 9, lit(10))

    return (
        compute_rank_ranges(patient_cost, [], "total_cost", descending=True)
        .withColumn(
            "decile",
            explode(
                sequence(rank_to_decile("first_place"), rank_to_decile("last_place"))
            ),
        )
        .withColumn(
            "patients",
            count_ranks_between(get_max_rank(decile - 1) + 1, get_max_rank(decile)),
        )
        .filter(col("patients") > 0)
        .groupBy(decile)
        .agg(
            F.sum("patients").alias("patients"),
            F.sum(cost * col("patients")).alias("total_cost"),
            F.min(cost).alias("min_cost"),
            F.max(cost).alias("max_cost"),
        )
        .withColumn(
            "pct_of_total_cost",
            rounded_percent(cost, F.sum(cost).over(Window.partitionBy()), 1),
        )
        .orderBy(decile)
    )


def compute_concentration_by_payer(
    encounters: DataFrame, payers: DataFrame, fraction: float = COHORT_FRACTION
) -> DataFrame:
    """Compute the share of each payer's spend incurred by the top ``fraction`` of its patients by cost."""
    payer_cols = ["payer_name", "payer_type"]
    visits = deduplicate_visits(
        encounters, "patient_id", "payer_id", "total_cost"
    ).dropna(subset="patient_id")
    costs = (
        with_payer(visits, payers)
        .groupBy(*payer_cols, "patient_id")
        .agg(sum_or_zero("total_cost").alias("cost"))
    )
    return compute_top_fraction_totals(costs, payer_cols, "cost", fraction).select(
        *payer_cols,
        col("population").alias("patients"),
        col("total").alias("total_cost"),
        col("cohort").alias("cohort_patients"),
        rounded_percent(col("cohort_total"), col("total"), 1).alias(
            "pct_of_total_cost"
        ),
    )


def compute_high_cost_persistence(
    encounters: DataFrame, fraction: float = COHORT_FRACTION
) -> DataFrame:
    """For each year's high-cost cohort, count members retained the next year and sum all members' next-year cost."""
    yearly_costs = (
        deduplicate_visits(encounters, "patient_id", "started_at", "total_cost")
        .dropna(subset=["patient_id", "started_at"])
        .groupBy(utc_year(col("started_at")).alias("year"), "patient_id")
        .agg(sum_or_zero("total_cost").alias("total_cost"))
    )
    next_year_window = (
        Window.partitionBy("patient_id").orderBy("year").rangeBetween(1, 1)
    )
    in_cohort = col("in_cohort")
    return (
        flag_top_fraction(yearly_costs, ["year"], cost_desc_order(), fraction)
        .withColumn("in_next_cohort", F.max(in_cohort).over(next_year_window))
        .withColumn("next_cost", F.sum("total_cost").over(next_year_window))
        .groupBy("year")
        .agg(
            count("*").alias("patients"),
            count_if(in_cohort).alias("cohort_patients"),
            sum_or_zero(when(in_cohort, col("total_cost"))).alias("cohort_cost"),
            count_if(in_cohort & col("in_next_cohort")).alias("retained"),
            sum_or_zero(when(in_cohort, col("next_cost"))).alias("next_year_cost"),
        )
    )
