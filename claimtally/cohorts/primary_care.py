"""Total cost of care, across all facilities, for the patients attributed to each primary care facility.

Both steps use only aggregations. Visits are never joined or sorted, so a catch-all account does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_seconds, when

from claimtally.functions.dates import utc_year
from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.functions.ratios import ratio
from claimtally.sources.typed import deduplicate_visits

# Encounter classes that count as primary care.
PRIMARY_CLASSES = ("wellness", "ambulatory")


def attribute_patients(
    encounters: DataFrame, primary_classes: Sequence[str] = PRIMARY_CLASSES
) -> DataFrame:
    """Attribute each patient-year to an ``organization`` and compute its visit count, cost and ``outside_cost``.

    Selects the facility with the most primary care visits, breaking ties by the latest such visit, then the
    smallest ID. Patients with no primary care visits get a null organization, and all their cost counts as
    ``outside_cost``. Visits with a null patient ID or start time are dropped.
    """
    visits = deduplicate_visits(
        encounters,
        "patient_id",
        "started_at",
        "organization",
        "encounter_class",
        "total_cost",
    )
    is_primary = col("organization").isNotNull() & col("encounter_class").isin(
        *primary_classes
    )
    facility_totals = (
        visits.dropna(subset=["patient_id", "started_at"])
        .groupBy(
            "patient_id", utc_year(col("started_at")).alias("year"), "organization"
        )
        .agg(
            count("*").alias("encounters"),
            sum_or_zero("total_cost").alias("cost"),
            count_if(is_primary).alias("primary_visits"),
            F.max(when(is_primary, unix_seconds("started_at"))).alias("latest_primary"),
        )
    )
    sort_key = struct(
        -col("primary_visits"), -col("latest_primary"), "organization", "cost"
    )
    attributed_facility = F.min(when(col("primary_visits") > 0, sort_key))
    return facility_totals.groupBy("patient_id", "year").agg(
        attributed_facility["organization"].alias("organization"),
        F.sum("encounters").alias("encounters"),
        F.sum("cost").alias("total_cost"),
        (F.sum("cost") - coalesce_zero(attributed_facility["cost"])).alias(
            "outside_cost"
        ),
    )


def aggregate_cost_of_care(attributions: DataFrame) -> DataFrame:
    """Aggregate :func:`attribute_patients` output by year and facility. Unattributed patients form one row per year."""
    return (
        attributions.groupBy("year", "organization")
        .agg(
            count("*").alias("patients"),
            *(
                F.sum(name).alias(name)
                for name in ("encounters", "total_cost", "outside_cost")
            ),
        )
        .withColumn("cost_per_patient", ratio(col("total_cost"), col("patients")))
    )
