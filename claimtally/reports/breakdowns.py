"""Multidimensional spend breakdowns and year-over-year trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from claimtally.functions.ages import age_band
from claimtally.functions.dates import utc_year
from claimtally.functions.money import sum_or_zero
from claimtally.functions.ratios import rounded_ratio
from claimtally.reports.models import aggregate_spend
from claimtally.sources.typed import deduplicate_visits

CUBE_DIMENSIONS = ("year", "encounter_class", "payer_type")

_PATIENT_SPEND_BY_PAYER_TYPE = """
    SELECT spend.payer_type, patient_cost.age, spend.encounters, spend.total_cost
    FROM (
        SELECT patient_id, payer_type, count(*) AS encounters, sum(total_cost) AS total_cost
        FROM enc
        GROUP BY patient_id, payer_type
    ) AS spend
    JOIN patient_cost USING (patient_id)
"""


def spend_by_payer_type_and_age(spark: SparkSession) -> DataFrame:
    """Aggregate registered patients' spend by payer type and age band, using the session's two model views."""
    return (
        spark.sql(_PATIENT_SPEND_BY_PAYER_TYPE)
        .groupBy("payer_type", age_band(col("age")).alias("age_band"))
        .agg(
            F.sum("encounters").alias("encounters"),
            count("*").alias("patients"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def spend_cube(enc: DataFrame) -> DataFrame:
    """Aggregate spend by year, site of care and payer type, including all subtotals.

    ``level`` is a grouping ID bitmask that distinguishes subtotals from actual nulls. Each rolled-up dimension
    sets one bit: 4 for year, 2 for site of care and 1 for payer type.

    ``cube`` with a distinct count would shuffle each patient once per subtotal. Instead, the pre-aggregated rows
    are repartitioned by patient, so the subtotals are expanded and counted within each partition.
    """
    masked_dimensions = {
        name: when(col("level").bitwiseAND(bit) == 0, col(name))
        for name, bit in zip(CUBE_DIMENSIONS, (4, 2, 1))
    }
    expanded_df = (
        aggregate_spend(enc, *CUBE_DIMENSIONS, "patient_id")
        .repartition("patient_id")
        .withColumn("level", explode(sequence(lit(0), lit(7).cast("bigint"))))
        .withColumns(masked_dimensions)
    )
    return (
        aggregate_spend(expanded_df, "level", *CUBE_DIMENSIONS, "patient_id")
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(
            F.sum("encounters").alias("encounters"),
            count("patient_id").alias("patients"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("payer_coverage").alias("payer_covered"),
        )
    )


def compute_yearly_cost_trend(encounters: DataFrame) -> DataFrame:
    """Compute the year-over-year change in spend per site of care, split into volume and price effects.

    The volume effect is the change in encounter count times the prior year's mean cost; the remainder is price.
    """
    prior_year_window = (
        Window.partitionBy("encounter_class").orderBy("year").rangeBetween(-1, -1)
    )
    prior_encounters = col("earlier_visits")
    prior_cost = col("earlier_cost")
    volume_effect = rounded_ratio(
        (col("encounters") - prior_encounters) * prior_cost, prior_encounters, 2
    )
    return (
        deduplicate_visits(encounters, "encounter_class", "started_at", "total_cost")
        .dropna(subset="started_at")
        .groupBy("encounter_class", utc_year(col("started_at")).alias("year"))
        .agg(
            count("*").alias("encounters"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
        .withColumn("earlier_visits", F.sum("encounters").over(prior_year_window))
        .withColumn("earlier_cost", F.sum("total_cost").over(prior_year_window))
        .withColumn("cost_change", col("total_cost") - prior_cost)
        .withColumn("volume_effect", volume_effect)
        .withColumn("price_effect", col("cost_change") - col("volume_effect"))
        .drop("earlier_visits", "earlier_cost")
    )
