"""Fit models on the tables in a data directory and apply them to the holdout period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimtally.functions.money import cast_decimals_to_double
from claimtally.learning import (
    billing_patterns,
    condition_weights,
    forecast,
    high_cost_risk,
    segments,
    visit_cost,
)
from claimtally.learning.regression import save_model
from claimtally.operators.lineage import materialize, new_checkpoint_path
from claimtally.reports.findings import COHORT_FRACTION
from claimtally.sources.tables import open_tables


def predict_high_cost_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Score the patients seen in ``year`` for risk of being in the next year's top cost decile, and save the model.

    The model is trained on earlier years only. If there are none, every patient is assigned the base rate.
    """
    tables = open_tables(spark, data_dir)
    examples = materialize(
        high_cost_risk.build_patient_year_features(
            tables.encounters, tables.patients, tables.conditions, year
        )
    )
    training = examples.filter(col("year") < year)
    holdout = examples.filter(col("year") == year)
    if training.isEmpty():
        scored = holdout.withColumn("score", lit(COHORT_FRACTION))
    else:
        model = high_cost_risk.fit_high_cost_risk(training)
        save_model(
            model, out_dir or new_checkpoint_path(spark, "models"), "high_cost_risk"
        )
        scored = high_cost_risk.with_risk_score(model, holdout)
    return cast_decimals_to_double(
        scored.select("patient_id", "prior_cost", "high_cost", "score")
    )


def expected_encounter_cost(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Benchmark visits from ``year`` onward against a cost model trained on earlier visits, and save the model.

    The result is empty if there are no earlier visits to train on.
    """
    tables = open_tables(spark, data_dir)
    examples = materialize(
        visit_cost.build_visit_examples(
            tables.encounters, tables.patients, tables.conditions
        )
    )
    training = examples.filter(col("year") < year)
    holdout = examples.filter(col("year") >= year)
    if training.isEmpty():
        scored = holdout.limit(0).withColumn("expected_cost", col("actual_cost"))
    else:
        model = visit_cost.fit_visit_cost(training)
        model.store(out_dir or new_checkpoint_path(spark, "models"))
        scored = model.transform(holdout)
    return scored.select("encounter_id", "actual_cost", "expected_cost")


def condition_cost_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each diagnosis's incremental cost per patient, controlling for other diagnoses."""
    tables = open_tables(spark, data_dir)
    return condition_weights.fit_condition_cost_weights(
        tables.patients, tables.encounters, tables.conditions
    )


def utilization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by healthcare utilization."""
    return segments.segment_patients_by_utilization(
        open_tables(spark, data_dir).encounters
    )


def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return forecast and actual spend per site of care for the first six months of ``year``."""
    return cast_decimals_to_double(
        forecast.forecast_monthly_spend(open_tables(spark, data_dir).encounters, year)
    )


def unusual_billing_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by how anomalous their prices and procedures are for their case mix."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        billing_patterns.rank_facilities_by_billing_anomaly(
            tables.transactions, tables.encounters, tables.conditions
        )
    )
