"""File source and base classes shared by all streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimtally.operators.frames import empty_frame
from claimtally.sinks.upsert_table import UpsertTable
from claimtally.sources.schema import STREAM_SCHEMAS
from claimtally.sources.tables import find_table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = find_table(spark, data_dir, table)
    reader = spark.readStream.schema(STREAM_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the file source skips files over a week older than the newest one, which could drop copied files.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file, rather than a directory, only when the path is a glob pattern.
    return reader.parquet(posixpath.join(data_dir, f"{{{posixpath.basename(path)}}}"))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late the duplicates arrive.

    Streaming deduplication shuffles all rows with the same key to one task. To limit skew, duplicates are first
    dropped within each Arrow batch, which leaves few rows even for a hot key that makes up a third of the input.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """A streaming job that maintains tables under ``out_dir`` and resumes from its checkpoint there on restart."""

    name: str
    source_table: str
    output_mode = "append"
    has_large_state = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan from the raw rows of the source table."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Spark may replay the same batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result stored so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available files and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", self.path(f"checkpoints/{self.name}"))
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _apply_default_settings(
            self.spark, _ROCKSDB_STATE_CONF if self.has_large_state else {}
        ):
            return writer.start()

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all new files in ``data_dir`` and return the stored result."""
        self.start(
            read_table_stream(self.spark, data_dir, self.source_table)
        ).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        """Return a path under the job's output directory."""
        return posixpath.join(self.out_dir, name)

    def batch_schema(self) -> StructType:
        """Return the schema of the micro-batches passed to :meth:`store`."""
        return self.transform(
            empty_frame(self.spark, STREAM_SCHEMAS[self.source_table])
        ).schema.toNullable()


class StreamAggregationJob(StreamJob):
    """A streaming aggregation by calendar period, small enough to overwrite in full on every micro-batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.totals = UpsertTable(
            spark, self.path(self.name), self.batch_schema(), keys=()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch instead of skipping it, because state is committed only when the batch is computed.
        self.totals.replace(batch.repartition(1), self.totals.version() + 1)

    def read(self) -> DataFrame:
        return self.totals.read()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session, so a streaming query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
