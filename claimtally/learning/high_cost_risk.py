"""Predict which patients will be in next year's high-cost cohort.

Each year's population is all patients with a visit in that year. Features use no data dated after the end of
the year, and the label is whether the patient's next-year cost is in the population's top decile.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    when,
    year,
)

from claimtally.functions.dates import utc_year
from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.learning.segments import VISIT_COUNT_COLUMNS, visit_counts
from claimtally.operators.ranking import flag_top_fraction
from claimtally.reports.findings import COHORT_FRACTION
from claimtally.sources.typed import (
    deduplicate_patients,
    deduplicate_visits,
    parse_conditions,
)

# Amounts and counts are long-tailed, so they are log-transformed.
_LONG_TAILED_FEATURES = (
    "prior_cost",
    "visits",
    *VISIT_COUNT_COLUMNS,
    "cost_per_year",
    "visits_per_year",
    "diagnoses_per_year",
)
_FEATURES = (
    *(f"log_{name}" for name in _LONG_TAILED_FEATURES),
    "age",
    "age_unknown",
    "deceased",
)


def build_patient_year_features(
    encounters: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    last_year: int,
    fraction: float = COHORT_FRACTION,
) -> DataFrame:
    """Return ``prior_cost``, features and ``high_cost`` for each patient-year with a visit, through ``last_year``."""
    yearly_visits = (
        deduplicate_visits(
            encounters, "patient_id", "started_at", "encounter_class", "total_cost"
        )
        .dropna(subset=["patient_id", "started_at"])
        .groupBy("patient_id", utc_year(col("started_at")).alias("year"))
        .agg(
            sum_or_zero("total_cost").alias("prior_cost"),
            count("*").alias("visits"),
            *visit_counts(),
        )
    )
    new_diagnoses = (
        parse_conditions(conditions, "patient_id", "code", "first_day")
        .dropna()
        .groupBy("patient_id", "code")
        .agg(year(F.min("first_day")).alias("year"))
    )
    history = _with_history_features(
        yearly_visits.unionByName(new_diagnoses, allowMissingColumns=True)
    )
    enriched = history.join(
        deduplicate_patients(patients, "born_on", "died_on"), "patient_id", "left"
    )
    age = when(year("born_on") <= col("year"), col("year") - year("born_on"))
    features = enriched.filter(col("year") <= last_year).select(
        "patient_id",
        "year",
        "prior_cost",
        "next_cost",
        *(_log_transform(name).alias(f"log_{name}") for name in _LONG_TAILED_FEATURES),
        coalesce_zero(age).alias("age"),
        age.isNull().alias("age_unknown"),
        coalesce(year("died_on") <= col("year"), lit(False)).alias("deceased"),
    )
    flagged = flag_top_fraction(
        features, ["year"], [desc("next_cost"), "patient_id"], fraction
    )
    return flagged.withColumnRenamed("in_cohort", "high_cost").drop("next_cost")


def _with_history_features(events: DataFrame) -> DataFrame:
    """Add running annual averages and ``next_cost``, keeping only the yearly visit rows.

    Window partitions are bounded because each patient has one row per year and one per diagnosis code.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("year")
    years_observed = col("year") - F.min("year").over(patient_window) + 1
    return events.withColumns(
        {
            "cost_per_year": F.sum("prior_cost").over(patient_window) / years_observed,
            "visits_per_year": F.sum("visits").over(patient_window) / years_observed,
            "diagnoses_per_year": count("code").over(patient_window) / years_observed,
            "next_cost": coalesce_zero(
                F.sum("prior_cost").over(patient_window.rangeBetween(1, 1))
            ),
        }
    ).dropna(subset="visits")


def _log_transform(name: str) -> Column:
    return log1p(greatest(col(name).cast("double"), lit(0.0)))


def fit_high_cost_risk(examples: DataFrame, penalty: float = 0.05) -> PipelineModel:
    """Fit a logistic regression on rows from :func:`build_patient_year_features` whose outcome is known."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    classifier = LogisticRegression(family="binomial", regParam=penalty)
    training = examples.withColumn("label", col("high_cost").cast("int"))
    return Pipeline(stages=[assembler, classifier]).fit(training)


def with_risk_score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that the patient is high-cost in the following year."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )
