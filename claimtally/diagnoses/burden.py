"""All-cause cost of patients with a given diagnosis, regardless of the reason for each visit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size

from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.functions.ratios import ratio
from claimtally.operators.itemsets import find_frequent_itemsets
from claimtally.operators.joins import HotKeys
from claimtally.operators.lineage import materialize
from claimtally.operators.spans import merge_spans, sum_within_spans
from claimtally.sources.typed import (
    deduplicate_diagnoses,
    deduplicate_visits,
    parse_conditions,
)
from claimtally.utilization.journeys import aggregate_daily_utilization


def compute_active_condition_cost(
    conditions: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Aggregate patients' visits and cost while each diagnosis was active, counting a visit once per diagnosis."""
    records = parse_conditions(
        conditions, "patient_id", "code", "first_day", "last_day"
    )
    spans = merge_spans(
        records.dropna(subset=["patient_id", "code"]), ["patient_id", "code"]
    )
    return (
        sum_within_spans(
            spans,
            aggregate_daily_utilization(encounters),
            "patient_id",
            by=["code"],
            hot_keys=HotKeys(records, ["patient_id"]),
        )
        .filter(col("encounters") > 0)
        .groupBy("code")
        .agg(
            count("*").alias("patients"),
            F.sum("encounters").alias("encounters"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def find_frequent_condition_sets(
    conditions: DataFrame,
    encounters: DataFrame,
    min_support: float = 0.01,
    min_patients: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent diagnosis itemsets and the mean total cost of the patients who have each one.

    An itemset must occur in at least a ``min_support`` fraction of diagnosed patients, and in at least
    ``min_patients`` patients.
    """
    patient_codes = materialize(
        deduplicate_diagnoses(conditions, "patient_id").toDF("holder", "item")
    )
    patient_count = patient_codes.select("holder").distinct().count()
    min_support_count = max(
        min_patients, math.ceil(patient_count * Fraction(str(min_support)))
    )
    costs = (
        deduplicate_visits(encounters, "patient_id", "total_cost")
        .groupBy(col("patient_id").alias("holder"))
        .agg(sum_or_zero("total_cost").alias("value"))
    )
    return find_frequent_itemsets(
        patient_codes, costs, min_support_count, max_size
    ).select(
        array_join("items", "|").alias("codes"),
        size("items").cast("bigint").alias("set_size"),
        col("holders").alias("patients"),
        ratio(coalesce_zero("value"), col("holders")).alias("avg_cost"),
    )
