"""Adjust costs for age and sex (indirect standardization) so that populations are comparable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimtally.functions.ages import age_band
from claimtally.functions.ratios import ratio


def compute_age_sex_adjusted_cost(patient_cost: DataFrame, area: str) -> DataFrame:
    """Compare observed and expected cost per ``area``, using the mean cost of each age-sex stratum."""
    # Aggregate first so each window partition has one row per area rather than one per patient.
    stratum_window = Window.partitionBy("age_band", "gender")
    stratum_mean = ratio(
        F.sum("cost").over(stratum_window), F.sum("patients").over(stratum_window)
    )
    return (
        patient_cost.groupBy(area, age_band(col("age")).alias("age_band"), "gender")
        .agg(count("*").alias("patients"), F.sum("total_cost").alias("cost"))
        .withColumn("expected_cost", stratum_mean * col("patients"))
        .groupBy(area)
        .agg(
            F.sum("patients").alias("patients"),
            F.sum("cost").alias("observed_cost"),
            F.sum("expected_cost").alias("expected_cost"),
        )
        .withColumn("cost_ratio", ratio(col("observed_cost"), col("expected_cost")))
    )
