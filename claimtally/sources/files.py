"""List, rename and copy files on any file system that Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col, desc


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    matches = (
        _get_file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern)) or []
    )
    return sorted(match.getPath().toString() for match in matches)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to ``new_path``, which must not already exist."""
    if not _get_file_system(spark, path).rename(
        _hadoop_path(spark, path), _hadoop_path(spark, new_path)
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a small file to ``new_path``, overwriting any existing file and writing no checksum sidecar file."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    target = _hadoop_path(spark, new_path)
    # Use an uncached FileSystem instance so that checksums stay enabled for the session's other jobs.
    target_fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").newInstance(
        target.toUri(), hadoop_conf
    )
    try:
        target_fs.setWriteChecksum(False)
        copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            _get_file_system(spark, path),
            _hadoop_path(spark, path),
            target_fs,
            target,
            False,
            hadoop_conf,
        )
    finally:
        target_fs.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    return _get_file_system(spark, path).isDirectory(_hadoop_path(spark, path))


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether Spark resolves ``path`` to the local file system of whichever node opens it."""
    return _get_file_system(spark, path).getUri().getScheme() == "file"


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or a descendant of it, comparing fully qualified paths."""
    child, parent = (
        _get_file_system(spark, p).makeQualified(_hadoop_path(spark, p))
        for p in (path, directory)
    )
    return posixpath.join(child.toString(), "").startswith(
        posixpath.join(parent.toString(), "")
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    path = posixpath.join(parent, f"temporary-{uuid.uuid4().hex}")
    fs = _get_file_system(spark, path)
    temp_dir = _hadoop_path(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)


def find_largest_file(spark: SparkSession, path: str) -> Row | None:
    """Return the ``path`` and ``length`` of the largest data file at ``path``, or None if all are empty."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return files.filter(col("length") > 0).orderBy(desc("length"), "path").first()


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
