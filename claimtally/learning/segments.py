"""Segment patients by healthcare utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count_if,
    desc,
    get,
    lit,
    log1p,
    sqrt,
    when,
    zip_with,
)

from claimtally.learning.regression import ConvergenceError
from claimtally.operators.joins import lookup_join
from claimtally.operators.lineage import materialize
from claimtally.sources.typed import deduplicate_visits

# Maps each care category to its sites of care. Unlisted sites are counted under other_visits.
CARE_CATEGORIES = {
    "wellness_visits": ("wellness",),
    "office_visits": ("ambulatory", "outpatient", "virtual"),
    "acute_visits": ("emergency", "urgentcare"),
    "stay_visits": ("inpatient", "snf", "hospice"),
}
VISIT_COUNT_COLUMNS = (*CARE_CATEGORIES, "other_visits")


def visit_counts() -> list[Column]:
    """Return aggregates that count parsed visits per care category, aliased to :data:`VISIT_COUNT_COLUMNS`."""
    counts = {
        name: count_if(col("encounter_class").isin(*sites))
        for name, sites in CARE_CATEGORIES.items()
    }
    counts["other_visits"] = F.count("*") - sum(counts.values())
    return [count.alias(name) for name, count in counts.items()]


def segment_patients_by_utilization(
    encounters: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each patient's visit counts, k-means ``segment`` and ``distance`` from the segment's centroid.

    Features are ln(1 + count). Segments are numbered from lowest to highest utilization.
    Many patients have identical counts, so k-means runs on the distinct profiles, weighted by patient count.
    """
    patients = materialize(
        deduplicate_visits(encounters, "patient_id", "encounter_class")
        .dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(*visit_counts())
    )
    profiles = materialize(
        patients.groupBy(*VISIT_COUNT_COLUMNS)
        .agg(F.count("*").alias("patients"))
        .withColumn("point", array(*(log1p(name) for name in VISIT_COUNT_COLUMNS)))
        .orderBy(*VISIT_COUNT_COLUMNS)
    )
    segmented_profiles = _with_segments(
        _cluster_profiles(profiles, num_segments, seed, max_iterations), num_segments
    )
    segment_lookup = segmented_profiles.select(
        *VISIT_COUNT_COLUMNS, "segment", "distance"
    )
    segmented_patients = lookup_join(
        patients, segment_lookup, VISIT_COUNT_COLUMNS, spread_by=["patient_id"]
    )
    return segmented_patients.select("patient_id", *segment_lookup.columns)


def _cluster_profiles(
    profiles: DataFrame, k: int, seed: int, max_iterations: int
) -> DataFrame:
    """Assign each profile a ``cluster`` using weighted k-means.

    MLlib fails unless it finds ``k`` distinct initial centroids, hence the row count check and ``initSteps``.
    """
    if profiles.count() <= k:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=k,
        seed=seed,
        initSteps=k,
        maxIter=max_iterations,
        weightCol="patients",
        predictionCol="cluster",
    ).fit(points)
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"The segments did not converge in {max_iterations} iterations"
        )
    return model.transform(points).drop("features")


def _with_segments(clustered: DataFrame, num_segments: int) -> DataFrame:
    """Assign segment numbers, filling each empty segment with the profile farthest from its centroid, if any."""
    while True:
        centroids = _cluster_means(clustered)
        segmented = _with_segment_and_distance(clustered, centroids)
        if len(centroids) == num_segments:
            return segmented
        farthest = (
            segmented.filter(col("distance") > 1e-9)
            .orderBy(desc("distance"), "point")
            .first()
        )
        if farthest is None:
            return segmented
        cluster = when(
            col("point") == lit(farthest.point), max(centroids) + 1
        ).otherwise(col("cluster"))
        clustered = clustered.withColumn("cluster", cluster)


def _cluster_means(clustered: DataFrame) -> dict[int, list[float]]:
    """Return each cluster's patient-weighted centroid, in ascending order of utilization."""
    weight = col("patients")
    centroid = array(
        *(
            F.sum(col("point")[i] * weight) / F.sum(weight)
            for i in range(len(VISIT_COUNT_COLUMNS))
        )
    )
    centroids = clustered.groupBy("cluster").agg(centroid.alias("mean")).collect()
    return dict(sorted(centroids, key=lambda row: (sum(row.mean), row.mean)))


def _with_segment_and_distance(
    clustered: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    segment = array_position(lit(list(centroids)).cast("array<int>"), col("cluster"))
    centroid = get(
        lit(list(centroids.values())).cast("array<array<double>>"),
        segment.cast("int") - 1,
    )
    squared_diffs = zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.withColumns({"segment": segment, "distance": distance})
