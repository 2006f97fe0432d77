"""Streaming jobs for the ledger.

The ledger is too large to keep in streaming state indefinitely. Jobs that need earlier lines persist them
in a table partitioned by posting time, and each micro-batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, unix_seconds, when
from pyspark.sql.types import StructType

from claimtally.functions.dates import (
    SECONDS_PER_DAY,
    period_number,
    utc_day,
    utc_month,
)
from claimtally.functions.money import MONEY, sum_or_zero
from claimtally.ledger.balances import charged_amount
from claimtally.operators.joins import salted_join
from claimtally.sinks.append_table import AppendOnceTable
from claimtally.sources.typed import CHARGE, PAYMENT, is_charge, parse_ledger_lines
from claimtally.streaming.runtime import StreamJob, StreamAggregationJob


class LedgerIngest(StreamJob):
    """Ingest ledger lines into a typed table partitioned by posting month, deduplicated by id."""

    name = "ledger"
    source_table = "claims_transactions"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = self.batch_schema()
        self._lines = AppendOnceTable(
            spark, self.path(self.name), schema, ["line_id"], "posting_month"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_ledger_lines(stream).withColumn(
            "posting_month", utc_month(col("posted_at"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._lines.append(batch)

    def read(self) -> DataFrame:
        return self._lines.read()


class DailyReconciliation(StreamAggregationJob):
    """Maintain charge and payment totals per posting day. Lines are not deduplicated."""

    name = "daily_totals"
    source_table = "claims_transactions"

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_ledger_lines(stream, "posted_at", "type", "amount", "payments")
            .groupBy(utc_day(col("posted_at")).alias("posting_day"))
            .agg(
                count_if(is_charge()).alias("charge_lines"),
                sum_or_zero(charged_amount()).alias("total_charged"),
                sum_or_zero("payments").alias("total_paid"),
            )
        )


class ChargePaymentJoin(StreamJob):
    """Join each charge to the payments with the same charge id posted up to ``within_days`` days after it.

    Either side may arrive first, with any delay. Lines are buffered in periods of ``within_days`` days, so a
    match can only be in the same or an adjacent period. Each line is tagged with the batch that first
    ingested it, and a batch emits only the pairs that include at least one of its own lines.
    """

    name = "charge_payments"
    source_table = "claims_transactions"

    def __init__(self, spark: SparkSession, out_dir: str, within_days: int = 60):
        super().__init__(spark, out_dir)
        self._within_days = within_days
        line_schema = self.batch_schema().add("first_batch", "long")
        pair_schema = StructType.fromDDL(
            f"charge_line_id string, payment_line_id string, charged {MONEY}, paid {MONEY},"
            " lag_seconds long, period int"
        )
        pair_keys = ["charge_line_id", "payment_line_id"]
        self._lines = AppendOnceTable(
            spark, self.path("waiting_lines"), line_schema, ["line_id"], "period"
        )
        self._pairs = AppendOnceTable(
            spark, self.path(self.name), pair_schema, pair_keys, "period"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        transactions = stream.filter(col("type").isin(CHARGE, PAYMENT))
        lines = parse_ledger_lines(
            transactions,
            "line_id",
            "charge_id",
            "type",
            "amount",
            "payments",
            "posted_at",
        )
        return lines.dropna(subset=["charge_id", "posted_at"]).select(
            "line_id",
            "charge_id",
            "type",
            when(is_charge(), col("amount")).otherwise(col("payments")).alias("money"),
            unix_seconds("posted_at").alias("second"),
            period_number(col("posted_at"), self._within_days).alias("period"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        periods = self._lines.append(batch.withColumn("first_batch", lit(batch_id)))
        candidates = self._lines.read(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        charges = candidates.filter(is_charge())
        payments = candidates.filter(~is_charge())
        is_new = col("first_batch") == batch_id
        new_charge_pairs = self._match(charges.filter(is_new), payments)
        new_payment_pairs = self._match(
            charges.filter(~is_new), payments.filter(is_new)
        )
        self._pairs.append(new_charge_pairs.unionByName(new_payment_pairs))

    def read(self) -> DataFrame:
        return self._pairs.read().drop("period")

    def _match(self, charges: DataFrame, payments: DataFrame) -> DataFrame:
        period = col("period")
        exploded_charges = charges.select(
            "charge_id",
            explode(array(period, period + 1)).alias("period"),
            col("line_id").alias("charge_line_id"),
            col("money").alias("charged"),
            col("second").alias("charged_at"),
        )
        return (
            salted_join(
                payments,
                exploded_charges,
                ["charge_id", "period"],
                spread_by=["line_id"],
            )
            .withColumnsRenamed({"line_id": "payment_line_id", "money": "paid"})
            .withColumn("lag_seconds", col("second") - col("charged_at"))
            .filter(col("lag_seconds").between(0, self._within_days * SECONDS_PER_DAY))
        )
