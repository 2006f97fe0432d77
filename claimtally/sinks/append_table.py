"""Append-only Parquet tables, deduplicated by key."""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from claimtally.operators.frames import empty_frame
from claimtally.operators.lineage import cached
from claimtally.sources.files import glob

Period = str | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendOnceTable:
    """A Parquet table, partitioned by a calendar ``period``, that skips existing keys on append.

    Rows with the same keys must be exact duplicates. They then fall in the same partition, so incoming rows are
    checked against only the affected partitions rather than the full table. Deduplication needs no separate state:
    retrying an append, even after a partial write, inserts only the missing rows. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: str

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table. If ``periods`` is given, only those partitions are scanned."""
        partition_dirs = self._folders()
        if periods is not None:
            partition_values = {
                _NULL_PARTITION if period is None else str(period) for period in periods
            }
            partition_dirs = [
                path
                for path in partition_dirs
                if path.rpartition("=")[2] in partition_values
            ]
        if not partition_dirs:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_dirs).select(self.schema.names)

    def append(self, df: DataFrame) -> set[Period]:
        """Append the rows of ``df`` with new keys, and return the periods of all input rows, new or not."""
        keys = list(self.keys)
        distinct_df = df.to(self.schema).distinct()
        if not self._folders():
            # The table is empty, so one pass is enough: write the rows and get the periods from the partition paths.
            self._write(distinct_df)
            return {self._period_of(partition_dir) for partition_dir in self._folders()}
        with cached(distinct_df) as incoming_df:
            periods = {
                period
                for (period,) in incoming_df.select(self.period).distinct().collect()
            }
            # Semi-join with the table on the left, so that a small batch is broadcast and the table is not shuffled.
            existing_df = self.read(periods).join(incoming_df, keys, "left_semi")
            self._write(incoming_df.join(existing_df, keys, "left_anti"))
        return periods

    def _folders(self) -> list[str]:
        return glob(self.spark, f"{self.path}/{self.period}=*")

    def _period_of(self, partition_dir: str) -> Period:
        value = unquote(partition_dir.rpartition("=")[2])
        if value == _NULL_PARTITION:
            return None
        return (
            int(value)
            if isinstance(self.schema[self.period].dataType, IntegralType)
            else value
        )

    def _write(self, df: DataFrame) -> None:
        # Hadoop commits everything in the staging directory for its attempt ID. With the default ID, that would
        # include files left by a killed write, duplicating the rows being rewritten here.
        attempt_id = secrets.randbits(31)
        writer = df.hint("rebalance", self.period).write.option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.path, mode="append", partitionBy=self.period)
