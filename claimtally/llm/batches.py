"""Run NumPy code over a column in size-bounded slices."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimtally.llm.columns import text_or_empty
from claimtally.session import is_local

# Intermediate arrays are tens of times larger than their slice. At this size they still fit in the CPU cache.
_SLICE_SIZE = 256 * 1024


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def slices(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices without splitting values. Only a slice's last value can take it over ``_SLICE_SIZE``."""
    weights = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(weights) - weights) // _SLICE_SIZE)) + 1
    )
    for start, end in zip([0, *split_points], [*split_points, len(values)]):
        yield values.slice(start, end - start)


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Iterate over the :func:`slices` of a non-null binary column as Python lists."""
    return (chunk.to_pylist() for chunk in slices(texts, pc.binary_length(texts)))


def text_bytes() -> Column:
    """Return the text as binary, so that invalid UTF-8 cannot fail Python tasks."""
    return text_or_empty().cast("binary")


def map_texts(
    spark: SparkSession, batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to the text column in an Arrow UDF, streaming the results slice by slice."""
    add_library_to_worker_path(spark)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, iter_text_slices(texts))
        # Workers are reused across tasks, so release the memory allocated for the batches.
        pa.default_memory_pool().release_unused()

    return process_batches(text_bytes())


def struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: object, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)
