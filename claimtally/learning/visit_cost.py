"""Predict a visit's expected cost from its care setting, diagnoses and patient demographics.

Costs span orders of magnitude and effects are multiplicative, so the model is linear in log cost.
Facilities, sites and diagnoses not seen in training have no effect on the prediction.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    datediff,
    exp,
    floor,
    lit,
    log,
    log2,
    lower,
    size,
    trim,
    unix_seconds,
    upper,
    when,
)

from claimtally.diagnoses.attribution import collect_visit_codes
from claimtally.functions.dates import utc_day, utc_year
from claimtally.functions.money import coalesce_zero
from claimtally.learning.regression import fit_token_ridge, load_model, save_model
from claimtally.operators.joins import HotKeys, lookup_join, salted_join
from claimtally.operators.lineage import materialize_as_table
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.tables import open_tables
from claimtally.sources.typed import (
    deduplicate_patients,
    parse_visits,
    deduplicate_and_partition_visits,
)

# Repeating a token n times divides its ridge penalty by n squared. The site of care sets the scale of a
# visit's cost, so even rare sites should get very little shrinkage toward the mean.
_SITE_OCCURRENCES = 5

_MODEL_NAME = "visit_cost"
_FACILITY_TABLE = "facility_cost_effects"


@dataclass(frozen=True)
class VisitCostModel:
    """A token-based case-mix model of ``log_cost``, plus a table of ``facility_effect`` per ``organization``.

    The number of facilities grows with the data, so their effects stay in a DataFrame and are joined when scoring.
    """

    case_mix: PipelineModel
    facility_effects: DataFrame

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``expected_cost`` to rows from :func:`build_visit_examples`."""
        enriched = lookup_join(
            examples,
            self.facility_effects,
            ["organization"],
            "left",
            spread_by=["encounter_id"],
        )
        log_cost = col("log_cost") + coalesce_zero("facility_effect")
        return self.case_mix.transform(enriched).withColumn(
            "expected_cost", exp(log_cost)
        )

    def store(self, out_dir: str) -> None:
        """Save the model to ``out_dir``, overwriting any existing version."""
        save_model(self.case_mix, out_dir, _MODEL_NAME)
        write_parquet_table(self.facility_effects, out_dir, _FACILITY_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> "VisitCostModel":
        """Load a model saved by :meth:`store`."""
        return cls(
            load_model(out_dir, _MODEL_NAME),
            open_tables(spark, out_dir)[_FACILITY_TABLE],
        )


def build_visit_examples(
    encounters: DataFrame, patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return ``year``, ``organization`` and ``tokens`` for each dated visit with a positive ``actual_cost``."""
    columns = (
        "patient_id",
        "started_at",
        "stopped_at",
        "organization",
        "encounter_class",
        "reason_code",
    )
    visits = (
        deduplicate_and_partition_visits(encounters, *columns, "total_cost")
        .filter(col("started_at").isNotNull() & (col("total_cost") > 0))
        .join(collect_visit_codes(conditions), "encounter_id", "left")
    )
    enriched = salted_join(
        visits,
        deduplicate_patients(patients, "gender", "born_on"),
        ["patient_id"],
        "left",
        spread_by=["encounter_id"],
        hot_keys=HotKeys(parse_visits(encounters, "patient_id"), ["patient_id"]),
    )
    return enriched.select(
        "encounter_id",
        utc_year(col("started_at")).alias("year"),
        "organization",
        col("total_cost").cast("double").alias("actual_cost"),
        _feature_tokens().alias("tokens"),
    )


def _feature_tokens() -> Column:
    codes = coalesce("codes", array())
    duration_hours = (unix_seconds("stopped_at") - unix_seconds("started_at")) / 3600
    features = {
        "reason": col("reason_code"),
        "diagnoses": size(codes),
        "length": when(duration_hours >= 0, floor(log2(duration_hours + 1))),
        "decade": floor(datediff(utc_day(col("started_at")), "born_on") / 3652.5),
        "sex": upper(trim("gender")),
    }
    site_token = _feature_token("site", lower(trim("encounter_class")))
    return array_compact(
        concat(
            array_repeat(site_token, _SITE_OCCURRENCES),
            array(*(_feature_token(name, value) for name, value in features.items())),
            F.transform(codes, lambda code: _feature_token("diagnosis", code)),
        )
    )


def _feature_token(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value.cast("string"))


def fit_visit_cost(examples: DataFrame, penalty: float = 20) -> VisitCostModel:
    """Fit the cost model on rows from :func:`build_visit_examples`, at the latest year's price level.

    Each earlier year gets its own token to absorb its lower price level. Case-mix predictions are clipped to
    the cost range seen in training. A facility's effect is its mean case-mix residual, shrunk toward zero
    as if it had ``penalty`` additional visits with zero residual.
    """
    last_year, min_log_cost, max_log_cost = examples.agg(
        F.max("year"), F.min(log("actual_cost")), F.max(log("actual_cost"))
    ).first()
    year_token = _feature_token("year", when(col("year") < last_year, col("year")))
    training = examples.select(
        "organization",
        array_compact(array_append("tokens", year_token)).alias("tokens"),
        log("actual_cost").alias("label"),
    )
    clip_sql = f"least(greatest(prediction, {min_log_cost!r}D), {max_log_cost!r}D)"
    clip_stage = SQLTransformer(
        statement=f"SELECT *, {clip_sql} AS log_cost FROM __THIS__"
    )
    case_mix = PipelineModel([*fit_token_ridge(training, penalty).stages, clip_stage])
    facility_effects = (
        case_mix.transform(training.dropna(subset="organization"))
        .groupBy("organization")
        .agg(
            (F.sum(col("label") - col("log_cost")) / (count("*") + penalty)).alias(
                "facility_effect"
            )
        )
    )
    return VisitCostModel(case_mix, materialize_as_table(facility_effects))
