"""Risk adjustment: estimate each diagnosis's incremental cost per patient, controlling for other diagnoses."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_set,
    count,
    explode,
    lit,
    size,
)

from claimtally.functions.money import coalesce_zero
from claimtally.learning.regression import fit_token_ridge
from claimtally.operators.lineage import materialize
from claimtally.sources.typed import (
    deduplicate_patients,
    deduplicate_visits,
    parse_conditions,
)


def fit_condition_cost_weights(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    penalty: float = 10,
) -> DataFrame:
    """Return the ridge ``weight`` and ``patients`` count for each ``code``. The null-code row holds the intercept."""
    examples = materialize(_build_patient_examples(patients, encounters, conditions))
    code_counts = (
        examples.select(explode("tokens").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("patients"))
    )
    baseline = examples.agg(
        lit(None).cast("string").alias("code"),
        count("*").alias("patients"),
        coalesce_zero(avg("label")).alias("weight"),
    )
    if examples.filter(size("tokens") > 0).isEmpty():
        return baseline

    vectorizer, regression = fit_token_ridge(examples, penalty).stages
    coefficients = pa.table(
        {"code": vectorizer.vocabulary, "weight": regression.coefficients.toArray()}
    )
    weights = examples.sparkSession.createDataFrame(coefficients)
    intercept = baseline.withColumn("weight", lit(regression.intercept))
    return code_counts.join(weights, "code").unionByName(intercept)


def _build_patient_examples(
    patients: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    costs = (
        deduplicate_visits(encounters, "patient_id", "total_cost")
        .groupBy("patient_id")
        .agg(F.sum("total_cost").alias("cost"))
    )
    codes = (
        parse_conditions(conditions, "patient_id", "code")
        .dropna()
        .groupBy("patient_id")
        .agg(collect_set("code").alias("codes"))
    )
    return (
        deduplicate_patients(patients)
        .join(costs, "patient_id", "left")
        .join(codes, "patient_id", "left")
        .select(
            coalesce("codes", array()).alias("tokens"),
            coalesce_zero("cost").cast("double").alias("label"),
        )
    )
