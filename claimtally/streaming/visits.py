"""Streaming jobs for visits and their change records.

A visit may be redelivered at any time, so the jobs that deduplicate visits keep every id they have seen
in state. The id is the only per-visit state, and it is stored on disk rather than in memory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, pmod, when, xxhash64
from pyspark.sql.types import StructType

from claimtally.functions.dates import utc_day, utc_month, utc_year
from claimtally.functions.money import MONEY_SUM, patient_responsibility, sum_or_zero
from claimtally.maintenance.visit_store import VisitStore
from claimtally.operators.lineage import cached
from claimtally.sinks.upsert_table import UpsertTable
from claimtally.sources.typed import parse_visits, with_payer
from claimtally.streaming.runtime import (
    StreamJob,
    StreamAggregationJob,
    deduplicate_stream,
)


class PayerSpend(StreamAggregationJob):
    """Maintain spend and coverage totals by service month and payer type."""

    name = "payer_spend"
    source_table = "encounters"
    has_large_state = True

    def __init__(self, spark: SparkSession, out_dir: str, payers: DataFrame):
        self._payers = payers
        super().__init__(spark, out_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped = deduplicate_stream(
            stream.select("id", "start", "payer", "total_claim_cost", "payer_coverage"),
            "id",
        )
        visits = parse_visits(
            deduped, "started_at", "payer_id", "total_cost", "payer_coverage"
        )
        cost = col("total_cost")
        covered = col("payer_coverage")
        return (
            with_payer(visits, self._payers)
            .groupBy(utc_month(col("started_at")).alias("service_month"), "payer_type")
            .agg(
                count("*").alias("encounters"),
                sum_or_zero(cost).alias("total_cost"),
                sum_or_zero(covered).alias("payer_covered"),
                sum_or_zero(patient_responsibility(cost, covered)).alias(
                    "patient_responsibility"
                ),
            )
        )


class HighCostAlerts(StreamJob):
    """Maintain an alert for each patient and year whose year-to-date cost reached ``limit`` on any day.

    A late visit or a reversal can move an alert's date or retract it, so daily costs are stored for every patient.
    Each micro-batch is pre-aggregated by day before the shuffle by patient, and updates only the affected patient-years.
    Both tables are partitioned by year and patient hash bucket, and each batch reads only the partitions it needs.
    """

    name = "alerts"
    source_table = "encounters"
    has_large_state = True

    _BUCKETS = 16
    _LAYOUT = ("year", "bucket")
    _KEYS = ("patient_id", *_LAYOUT)

    def __init__(self, spark: SparkSession, out_dir: str, limit: int = 25_000):
        super().__init__(spark, out_dir)
        self._limit = limit
        key_ddl = "patient_id string, year long, bucket int"
        cost_schema = StructType.fromDDL(f"{key_ddl}, day date, cost {MONEY_SUM}")
        alert_schema = StructType.fromDDL(
            f"{key_ddl}, alert_day date, cost_at_alert {MONEY_SUM}, year_cost {MONEY_SUM}"
        )
        self._costs = UpsertTable(
            spark, self.path("daily_costs"), cost_schema, self._KEYS, self._LAYOUT
        )
        self._alerts = UpsertTable(
            spark, self.path(self.name), alert_schema, self._KEYS, self._LAYOUT
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped = deduplicate_stream(
            stream.select("id", "patient", "start", "total_claim_cost"), "id"
        )
        start = col("started_at")
        return (
            parse_visits(deduped, "patient_id", "started_at", "total_cost")
            .dropna(subset=["patient_id", "started_at"])
            .select(
                "patient_id",
                utc_year(start).alias("year"),
                pmod(xxhash64("patient_id"), self._BUCKETS).cast("int").alias("bucket"),
                utc_day(start).alias("day"),
                col("total_cost").alias("cost"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._by_day(batch)) as new_costs:
            partition_key = col("year") * self._BUCKETS + col("bucket")
            partition_filter = partition_key.isin(
                [key for (key,) in new_costs.select(partition_key).distinct().collect()]
            )
            existing_costs = self._costs.rows_of(new_costs, where=partition_filter)
            self._costs.upsert(
                self._by_day(existing_costs.unionByName(new_costs)), batch_id
            )

        updated_costs = self._costs.rows_written_since(self._alerts.version())
        self._alerts.upsert(
            self._alerts_of(updated_costs),
            batch_id,
            clear=self._alerts.rows_of(updated_costs, where=partition_filter),
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("bucket")

    def _by_day(self, costs: DataFrame) -> DataFrame:
        return costs.groupBy(*self._KEYS, "day").agg(sum_or_zero("cost").alias("cost"))

    def _alerts_of(self, daily_costs: DataFrame) -> DataFrame:
        running_total = F.sum("cost").over(
            Window.partitionBy(*self._KEYS).orderBy("day")
        )
        day_over_limit = when(col("to_date") >= self._limit, col("day"))
        return (
            daily_costs.withColumn("to_date", running_total)
            .groupBy(*self._KEYS)
            .agg(
                F.min(day_over_limit).alias("alert_day"),
                min_by("to_date", day_over_limit).alias("cost_at_alert"),
                F.sum("cost").alias("year_cost"),
            )
            .dropna(subset="alert_day")
        )


class VisitUpserts(StreamJob):
    """Merge incoming updates and deletes into the stored visits, which are initialized from ``encounters``."""

    name = "visits"
    source_table = "encounter_changes"

    def __init__(self, spark: SparkSession, out_dir: str, encounters: DataFrame):
        super().__init__(spark, out_dir)
        self._visits = VisitStore(spark, out_dir)
        self._visits.load_export(encounters)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._visits.merge(batch)

    def read(self) -> DataFrame:
        return self._visits.read()
