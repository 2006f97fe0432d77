"""Checkpointing and caching of intermediate results that tolerate executor loss."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from claimtally.session import is_local
from claimtally.sources.files import is_within, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtally-"))
    return sc.getCheckpointDir()


def is_in_checkpoint_dir(spark: SparkSession, path: str) -> bool:
    """Return whether the session has a checkpoint directory that contains ``path``."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return bool(checkpoint_dir) and is_within(spark, path, checkpoint_dir)


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return posixpath.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed, and no files are left behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but round-trip through Parquet so Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and iterative self-joins square it on every iteration.
    """
    return _round_trip_parquet(rows, new_checkpoint_path(rows.sparkSession, "stage"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize_as_table` variant for large data. Files use zstd and are deleted on exit."""
    with temporary_folder(spark, shared_folder(spark)) as temp_dir:
        yield lambda rows: _round_trip_parquet(
            rows, posixpath.join(temp_dir, uuid.uuid4().hex), compression="zstd"
        )


def store_and_summarize(
    rows: DataFrame, store: Materializer, summary: Column
) -> tuple[DataFrame, dict | None]:
    """Return ``store(rows)`` and the value of ``summary``, a struct of aggregates observed while storing the rows.

    The value is None if no rows were observed. Spark evaluates these aggregates in interpreted mode, without
    subexpression elimination.
    """
    spark = rows.sparkSession
    # In Spark 4.1 an Observation makes the session unserializable, which breaks MLlib models used afterwards.
    # As a workaround, pass the observed plan's output to `store` and read the metrics directly from that plan.
    observed_jdf = rows.observe(
        "stored", count("*").alias("row_count"), summary.alias("summary")
    )._jdf
    execution = observed_jdf.queryExecution()
    output_jdf = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), observed_jdf.schema(), False
    )
    stored_df = store(DataFrame(output_jdf, spark))
    metrics = json.loads(execution.observedMetrics().apply("stored").json())
    return stored_df, metrics["summary"] if metrics["row_count"] else None


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _round_trip_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
