"""Estimate cost quantiles without sorting. Each estimate is an actual value from the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from claimtally.functions.ratios import percent
from claimtally.operators.lineage import materialize
from claimtally.sources.typed import deduplicate_visits

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 10_000


def estimate_cost_percentiles(
    encounters: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate visit cost percentiles per encounter class, since the mean alone hides the median and tail."""
    quantiles = percentile_approx(
        "total_cost", [p / 100 for p in percentiles], ACCURACY
    )
    return (
        deduplicate_visits(encounters, "encounter_class", "total_cost")
        .dropna(subset="total_cost")
        .withColumn("total_cost", col("total_cost").cast("double"))
        .groupBy("encounter_class")
        .agg(
            count("*").alias("encounters"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_cost_thresholds(
    patient_cost: DataFrame, top_percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Estimate the cost threshold for each top percentage, with the exact patient count and cost share it yields."""
    costs = materialize(patient_cost.select("total_cost"))
    cost = col("total_cost")
    thresholds = percentile_approx(
        cost.cast("double"), [1 - p / 100 for p in top_percents], ACCURACY
    )
    meets_threshold = cost.cast("double") >= col("threshold")
    return (
        costs.withColumn("thresholds", costs.agg(thresholds).scalar())
        .select(cost, posexplode("thresholds").alias("index", "threshold"))
        .groupBy(lit(list(top_percents))[col("index")].cast("bigint").alias("top_pct"))
        .agg(
            count("*").alias("patients"),
            F.max("threshold").alias("threshold"),
            count_if(meets_threshold).alias("cohort_patients"),
            percent(F.sum(when(meets_threshold, cost)), F.sum(cost)).alias(
                "pct_of_total_cost"
            ),
        )
    )
