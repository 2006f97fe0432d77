"""Attribute the cost of each visit to its recorded diagnoses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    row_number,
    sha2,
    sort_array,
    to_json,
    unhex,
)

from claimtally.functions.ages import age_band, age_elapsed
from claimtally.functions.money import sum_or_zero
from claimtally.functions.ratios import ratio
from claimtally.operators.joins import make_lookup_joiner
from claimtally.operators.lineage import cached, materialize
from claimtally.reports.models import get_as_of_time
from claimtally.sources.typed import (
    deduplicate_patients,
    parse_conditions,
    deduplicate_and_partition_visits,
)

_ITERATIONS_PER_CHECKPOINT = 5


def collect_visit_codes(conditions: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``codes`` per ``encounter_id``. Array size is bounded by the size of the code set."""
    return (
        parse_conditions(conditions, "encounter_id", "code")
        .dropna()
        .groupBy("encounter_id")
        .agg(sort_array(collect_set("code")).alias("codes"))
    )


def apportion_condition_cost(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute cost per diagnosis, splitting each visit's cost equally among its codes to avoid double counting.

    Visits without a diagnosis are grouped under a null code.
    """
    return (
        deduplicate_and_partition_visits(encounters, "total_cost")
        .dropna(subset="total_cost")
        .join(collect_visit_codes(conditions), "encounter_id", "left")
        .select(
            explode_outer("codes").alias("code"),
            coalesce(array_size("codes"), lit(1)).alias("sharers"),
            "total_cost",
        )
        # Sum costs with the same divisor first; the sums are exact, leaving only a few divisions per code.
        .groupBy("code", "sharers")
        .agg(count("*").alias("encounters"), F.sum("total_cost").alias("cost"))
        .groupBy("code")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.sum("cost").alias("full_cost"),
            F.sum(ratio(col("cost"), col("sharers"))).alias("apportioned_cost"),
        )
    )


def fit_condition_cost(
    conditions: DataFrame, encounters: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute cost per diagnosis, splitting each visit's cost by fitted weights to avoid double counting.

    All codes start with equal weights. Each iteration allocates every positive visit cost in proportion to
    the weights, then updates each code's weight to its mean allocated cost per visit.
    """
    # Visits with the same codes split in the same proportions, so iterate on one row per combination and code.
    combination_codes = materialize(
        deduplicate_and_partition_visits(encounters, "total_cost")
        .filter(col("total_cost") > 0)
        .join(collect_visit_codes(conditions), "encounter_id")
        .groupBy("codes")
        .agg(
            count("*").alias("visits"), F.sum("total_cost").cast("double").alias("cost")
        )
        .select(
            unhex(sha2(to_json("codes"), 256)).alias("combination"),
            "codes",
            "visits",
            "cost",
        )
        .select("combination", explode("codes").alias("code"), "visits", "cost")
    )
    # Partition by combination and cache, so each iteration shuffles only one partial sum per code and partition.
    with cached(combination_codes.repartition("combination")) as partitioned_codes:
        weights = _fit_weights(partitioned_codes, iterations)
    return weights.select(
        "code",
        "encounters",
        col("weight").alias("cost_per_visit"),
        (col("weight") * col("encounters")).alias("attributed_cost"),
    )


def _fit_weights(combination_codes: DataFrame, iterations: int) -> DataFrame:
    encounter_count = F.sum("visits").alias("encounters")
    weights = materialize(
        combination_codes.groupBy("code").agg(encounter_count, lit(1.0).alias("weight"))
    )
    join_weights = make_lookup_joiner(
        combination_codes, weights, ["code"], spread_by=["combination"]
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy("combination"))
    for remaining in reversed(range(iterations)):
        weights = (
            join_weights(weights)
            .withColumn("received", col("cost") * share)
            .groupBy("code")
            .agg(encounter_count, (F.sum("received") / F.sum("visits")).alias("weight"))
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            weights = materialize(weights)
    return weights


def top_conditions_by_age_band(
    conditions: DataFrame, encounters: DataFrame, patients: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` diagnoses by cost per age band. Each diagnosis is assigned its visit's full cost."""
    age = age_elapsed(col("birthdate"), get_as_of_time(encounters).scalar())
    ages = deduplicate_patients(patients, "birthdate").select(
        "patient_id", age.alias("age")
    )
    rank_window = Window.partitionBy("age_band").orderBy(desc("encounter_cost"), "code")
    return (
        deduplicate_and_partition_visits(encounters, "patient_id", "total_cost")
        .join(collect_visit_codes(conditions), "encounter_id")
        .withColumn("code", explode("codes"))
        # Pre-aggregate to one row per patient and code so patients with many visits do not skew the join.
        .groupBy("patient_id", "code")
        .agg(count("*").alias("encounters"), F.sum("total_cost").alias("cost"))
        .join(ages, "patient_id")
        .groupBy(age_band(col("age")).alias("age_band"), "code")
        .agg(
            F.sum("encounters").alias("encounters"),
            sum_or_zero("cost").alias("encounter_cost"),
        )
        .withColumn("cost_rank", row_number().over(rank_window))
        .filter(col("cost_rank") <= n)
        .select(
            "age_band",
            "code",
            col("cost_rank").cast("bigint"),
            "encounters",
            "encounter_cost",
        )
    )
