"""Estimate distinct patient counts. Only sketches are shuffled, never patient IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from claimtally.operators.ordered import group_sum, running_sum, with_window_measures
from claimtally.sources.typed import parse_conditions, parse_visits

# Log2 of the sketch sizes. The standard errors are about 0.8% (HLL) and 0.55% (theta).
HLL_SIZE = 14
THETA_SIZE = 15

_MERGE_BUCKETS = 256


def condition_year_sketches(conditions: DataFrame) -> DataFrame:
    """Compute an exact record count and a HyperLogLog sketch of patient IDs per code and onset year."""
    return (
        parse_conditions(conditions, "code", "first_day", "patient_id")
        .dropna()
        .groupBy("code", year("first_day").alias("year"))
        .agg(
            count("*").alias("condition_records"),
            hll_sketch_agg("patient_id", HLL_SIZE).alias("sketch"),
        )
    )


def estimate_condition_patients(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge any subset of :func:`condition_year_sketches` to estimate distinct patients per code and ``group_cols``."""
    return sketches.groupBy("code", *group_cols).agg(
        F.sum("condition_records").alias("condition_records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )


def estimate_condition_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per code for each year and for ``all`` years combined."""
    periods = array(format_string("%04d", "year"), lit("all"))
    return estimate_condition_patients(
        sketches.withColumn("period", explode(periods)), "period"
    )


def estimate_payer_overlap(encounters: DataFrame) -> DataFrame:
    """Estimate per-payer and shared patient counts for each pair of payers, using one theta sketch per payer."""
    sketches = (
        parse_visits(encounters, "payer_id", "patient_id")
        .dropna()
        # Merge in two stages so that no task receives a payer's sketch from every input partition.
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("payer_id", "lane")
        .agg(theta_sketch_agg("patient_id", THETA_SIZE).alias("sketch"))
        .groupBy("payer_id")
        .agg(theta_union_agg("sketch", THETA_SIZE).alias("sketch"))
    )
    payers = with_window_measures(
        sketches, [], ["payer_id"], place=running_sum(lit(1)), payers=group_sum(lit(1))
    )
    subsequent_ranks = sequence(col("place") + 1, col("payers"))
    left_sketches = payers.filter(col("place") < col("payers")).select(
        col("payer_id").alias("payer_a"),
        col("sketch").alias("a"),
        explode(subsequent_ranks).alias("place"),
    )
    right_sketches = payers.select(
        col("payer_id").alias("payer_b"), col("sketch").alias("b"), "place"
    )
    # Avoid a broadcast join: sketches are far larger than Spark's size estimate for a binary column.
    return left_sketches.join(right_sketches.hint("shuffle_hash"), "place").select(
        "payer_a",
        "payer_b",
        theta_sketch_estimate("a").alias("patients_a"),
        theta_sketch_estimate("b").alias("patients_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared_patients"),
    )
