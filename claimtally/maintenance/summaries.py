"""Incrementally maintained summaries of a :class:`~claimtally.maintenance.visit_store.VisitStore`.

Each summary records the version of the visits table that it reflects. An update subtracts the changed visits
as of that version and adds their current values, so no change is double-counted, even if a run fails
between the merge and the update.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from claimtally.functions.dates import service_year
from claimtally.functions.money import (
    MONEY_SUM,
    coalesce_zero,
    parse_money_safe,
    sum_or_zero,
)
from claimtally.maintenance.visit_store import EXPORT_VERSION, VisitStore
from claimtally.operators.lineage import materialize
from claimtally.sinks.upsert_table import NO_VERSION, UpsertTable


class VisitSummary(ABC):
    """Base class for grouped visit counts and costs stored in ``table``."""

    table: UpsertTable

    def update(self, store: VisitStore) -> None:
        """Initialize the summary from the export if needed, then apply any changes merged since the last update."""
        if self.table.version() == NO_VERSION:
            export = store.read(EXPORT_VERSION).withColumn("sign", lit(1))
            self.table.replace(self._initial(self._totals(export)), EXPORT_VERSION)
        summary_version = self.table.version()
        store_version = store.version()
        if summary_version < store_version:
            deltas = materialize(
                self._totals(store.moves_between(summary_version, store_version))
            )
            self.table.upsert(
                self._revised(self.table.rows_of(deltas), deltas),
                store_version,
                clear=deltas,
            )

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self.table.read()

    def _totals(self, signed_visits: DataFrame) -> DataFrame:
        return self._group(signed_visits).agg(*self._measures())

    def _measures(self) -> list[Column]:
        signed_cost = parse_money_safe(col("total_claim_cost")) * col("sign")
        return [
            F.sum("sign").alias("encounters"),
            sum_or_zero(signed_cost).alias("total_cost"),
        ]

    @abstractmethod
    def _group(self, visits: DataFrame) -> GroupedData:
        """Group raw visits by the summary's grouping columns."""

    @abstractmethod
    def _initial(self, totals: DataFrame) -> DataFrame:
        """Build the initial summary rows from the export totals."""

    @abstractmethod
    def _revised(self, stored: DataFrame, deltas: DataFrame) -> DataFrame:
        """Apply ``deltas`` to the stored rows of the affected keys and return the updated rows."""


class PatientTotals(VisitSummary):
    """Visit count and cost per patient, with the change in each since the export.

    A patient has a row if they had a visit in the export or have one now. Patients who appear only in
    intermediate versions are excluded.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = StructType.fromDDL(
            f"patient_id string, encounters long, total_cost {MONEY_SUM},"
            f" encounters_change long, cost_change {MONEY_SUM}"
        )
        self.table = UpsertTable(
            spark, posixpath.join(out_dir, "patient_totals"), schema, ["patient_id"]
        )

    def _group(self, visits: DataFrame) -> GroupedData:
        return visits.dropna(subset="patient").groupBy(
            col("patient").alias("patient_id")
        )

    def _initial(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns({"encounters_change": lit(0), "cost_change": lit(0)})

    def _revised(self, stored: DataFrame, deltas: DataFrame) -> DataFrame:
        deltas = deltas.withColumns(
            {"encounters_change": col("encounters"), "cost_change": col("total_cost")}
        )
        sums = (
            F.sum(name).alias(name) for name in stored.columns if name != "patient_id"
        )
        totals = stored.unionByName(deltas).groupBy("patient_id").agg(*sums)
        return totals.filter((col("encounters") != 0) | (col("encounters_change") != 0))


class YearlySummary(VisitSummary):
    """Visit count and cost by service year and site of care.

    A year is ``restated`` if a changed visit belonged to it in the export or belongs to it now. Its stored rows
    count both cases in ``changed_visits``, so intermediate versions of a visit have no effect. Only affected
    year partitions are rewritten, and a year with no remaining visits is removed.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = StructType.fromDDL(
            f"year string, encounter_class string, encounters long, total_cost {MONEY_SUM}, changed_visits long"
        )
        path = posixpath.join(out_dir, "yearly_summary")
        self.table = UpsertTable(spark, path, schema, ["year"], partition_by=["year"])

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("restated", col("changed_visits") > 0)
            .drop("changed_visits")
        )

    def _measures(self) -> list[Column]:
        # An exported row (no change metadata) counts once it is retracted; a changed row counts while it is current.
        sign = col("sign")
        changed_visits_delta = when(
            isnull("last_change_id"), (sign < 0).cast("int")
        ).otherwise(sign)
        return [
            *super()._measures(),
            F.sum(changed_visits_delta).alias("changed_visits"),
        ]

    def _group(self, visits: DataFrame) -> GroupedData:
        year = service_year(col("start")).alias("year")
        return visits.groupBy(year, col("encounterclass").alias("encounter_class"))

    def _initial(self, totals: DataFrame) -> DataFrame:
        return totals

    def _revised(self, stored: DataFrame, deltas: DataFrame) -> DataFrame:
        year_window = Window.partitionBy("year")
        changed_visits = coalesce_zero(
            F.max("changed_before").over(year_window)
        ) + coalesce_zero(F.sum("changed_visits").over(year_window))
        return (
            stored.withColumnRenamed("changed_visits", "changed_before")
            .unionByName(deltas, allowMissingColumns=True)
            .withColumn("changed_visits", changed_visits)
            .groupBy("year", "encounter_class", "changed_visits")
            .agg(
                F.sum("encounters").alias("encounters"),
                F.sum("total_cost").alias("total_cost"),
            )
            .filter(col("encounters") > 0)
        )
