"""Link patient records that belong to the same person to avoid understating per-person cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from claimtally.functions.money import coalesce_zero
from claimtally.operators.graphs import connected_components
from claimtally.operators.joins import salted_join
from claimtally.operators.lineage import materialize
from claimtally.sources.typed import (
    deduplicate_patients,
    deduplicate_visits,
    parse_patients,
)

_ID_DOCUMENT_COLUMNS = ("licence", "passport")


def link_patients(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to a ``person_id``: the smallest ID transitively linked by shared ID documents."""
    document_key = ["kind", "number"]
    documents = (
        parse_patients(patients, *_ID_DOCUMENT_COLUMNS)
        .unpivot("patient_id", None, *document_key)
        .dropna()
    )
    # Link each record only to the document's smallest patient ID, so n records sharing it produce n edges.
    shared_docs = (
        documents.groupBy(*document_key)
        .agg(F.min("patient_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_join(
        documents, shared_docs, document_key, spread_by=["patient_id"]
    ).select("patient_id", "first_holder")
    components = connected_components(edges).withColumnRenamed("node", "patient_id")
    return (
        deduplicate_patients(patients)
        .join(components, "patient_id", "left")
        .select("patient_id", coalesce("component", "patient_id").alias("person_id"))
    )


def compute_linked_patient_cost(
    patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return each patient record's cost, along with the linked person's record count and total cost."""
    costs = (
        deduplicate_visits(encounters, "patient_id", "total_cost")
        .groupBy("patient_id")
        .agg(F.sum("total_cost").alias("own_cost"))
    )
    records = materialize(
        link_patients(patients)
        .join(costs, "patient_id", "left")
        .withColumn("own_cost", coalesce_zero("own_cost"))
    )
    person_totals = records.groupBy("person_id").agg(
        count("*").alias("records"), F.sum("own_cost").alias("person_cost")
    )
    return salted_join(
        records, person_totals, ["person_id"], spread_by=["patient_id"]
    ).select("patient_id", "person_id", "records", "own_cost", "person_cost")
