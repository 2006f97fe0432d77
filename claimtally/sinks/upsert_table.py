"""Upserts and deletes on plain Parquet."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from claimtally.operators.frames import empty_frame, union_all
from claimtally.sources.files import glob

NO_VERSION = -1

_DELTA, _SNAPSHOT = "delta", "snapshot"
_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)-({_DELTA}|{_SNAPSHOT})-[0-9a-f]+")
_VERSION_DIGITS = 10
# Commits are stored in nested directories named after version prefixes of these lengths.
_FOLDER_DIGITS = (5, 7, 9)
_VERSION = "_version"
_REMOVED = "_removed"
_KEY = "_key"


@dataclass(frozen=True, order=True)
class _Commit:
    """A table commit, ordered by version. A delta sorts before the snapshot that compacts it."""

    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as a snapshot plus deltas, so that write cost scales with the size of the change.

    Each commit is a new directory that becomes visible once Spark writes its ``_SUCCESS`` marker. Files are never
    modified or deleted, so a crash at any point leaves either the old or the new version readable. A delta replaces
    all rows for the keys it contains; a key may have multiple rows, and key matching is null-safe. Commits are
    stored in a directory tree, so the latest can be found without listing the table's full history.

    The caller assigns version numbers, usually from the batch ID or the source version. A commit that is not
    newer than the current version is skipped, which makes replays idempotent. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_after: int = 32

    def version(self) -> int:
        """Return the latest committed version, or :data:`NO_VERSION` if there is none."""
        return next(
            (commit.version for commit in self._newest_first(self.path)), NO_VERSION
        )

    def read(
        self, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``where`` is a predicate on key columns, and is also used for partition pruning.
        """
        predicate = lit(True) if where is None else where
        snapshots, deltas = self._live_commits(version)
        snapshot_df = self._read(snapshots, self.schema).filter(predicate)
        if not deltas:
            return snapshot_df
        changes_df = self._read(deltas, self._delta_schema()).filter(predicate)
        return self._match_keys(snapshot_df, changes_df, "left_anti").unionByName(
            self._newest(changes_df)
        )

    def rows_of(
        self, keys: DataFrame, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the rows from :meth:`read` whose key appears in ``keys``."""
        return self._match_keys(self.read(version, where), keys, "left_semi")

    def keys_changed_since(
        self, version: int, end_version: int | None = None
    ) -> DataFrame:
        """Return the keys upserted or deleted after ``version``. The result may contain duplicates."""
        return self._changes_since(version, end_version).select(*self.keys)

    def rows_written_since(
        self, version: int, end_version: int | None = None
    ) -> DataFrame:
        """Return the latest rows for the keys upserted after ``version``, without reading a snapshot."""
        return self._newest(self._changes_since(version, end_version))

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as a full snapshot that replaces the table's contents."""
        if version > self.version():
            self._write_snapshot(df, version)

    def upsert(
        self, df: DataFrame, version: int, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key. Keys that appear in ``clear`` but not in ``df`` are deleted."""
        if version <= self.version():
            return
        delta_df = df.withColumn(_REMOVED, lit(False))
        if clear is not None:
            tombstones = (
                clear.select(*self.keys).distinct().withColumn(_REMOVED, lit(True))
            )
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        delta_df = delta_df.withColumn(_VERSION, lit(version)).to(self._delta_schema())
        self._write(delta_df.hint("rebalance", *self.partition_by), version, _DELTA)
        _, deltas = self._live_commits()
        if len(deltas) >= self.compact_after:
            self._write_snapshot(self.read(), version)

    def superseded(self) -> list[str]:
        """List the directories only older versions need. Delete them all together, once no consumer is lagging."""
        snapshots, deltas = self._live_commits()
        return sorted(
            commit.path
            for commit in self._newest_first(self.path)
            if commit not in snapshots + deltas
        )

    def _newest_first(
        self, directory: str, depth: int = len(_FOLDER_DIGITS)
    ) -> Iterator[_Commit]:
        """Yield the commits under ``directory``, newest first. Older directories are listed lazily."""
        if depth:
            for child in reversed(glob(self.spark, f"{directory}/*")):
                if posixpath.basename(child).isdigit():
                    yield from self._newest_first(child, depth - 1)
        commit_dirs = (
            posixpath.dirname(marker)
            for marker in glob(self.spark, f"{directory}/*-*/_SUCCESS")
        )
        matches = (
            (path, _COMMIT_NAME_PATTERN.fullmatch(posixpath.basename(path)))
            for path in commit_dirs
        )
        yield from sorted(
            (
                _Commit(int(match[1]), match[2], path)
                for path, match in matches
                if match
            ),
            reverse=True,
        )

    def _back_from(self, version: int | None) -> Iterator[_Commit]:
        """Yield the commits at or before ``version``, newest first. Raise ``LookupError`` if it does not exist."""
        if version == NO_VERSION:
            return
        commits = (
            commit
            for commit in self._newest_first(self.path)
            if version is None or commit.version <= version
        )
        if version is not None:
            latest_commit = next(commits, None)
            if latest_commit is None or latest_commit.version != version:
                raise LookupError(f"{self.path} does not hold version {version}")
            yield latest_commit
        yield from commits

    def _live_commits(
        self, version: int | None = None
    ) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot as of ``version``, if any, and the deltas after it."""
        deltas = []
        for commit in self._back_from(version):
            if commit.kind == _SNAPSHOT:
                return [commit], deltas
            deltas.append(commit)
        return [], deltas

    def _changes_since(self, version: int, end_version: int | None) -> DataFrame:
        baseline = next(self._back_from(version), None)
        newer_commits = takewhile(
            lambda commit: baseline is None or commit > baseline,
            self._back_from(end_version),
        )
        return self._read(
            [commit for commit in newer_commits if commit.kind == _DELTA],
            self._delta_schema(),
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_version = F.max(_VERSION).over(Window.partitionBy(*self.keys))
        flagged_df = changes_df.withColumn(
            "_current", (col(_VERSION) == latest_version) & ~col(_REMOVED)
        )
        return flagged_df.filter("_current").select(self.schema.names)

    def _delta_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(_VERSION, "long").add(_REMOVED, "boolean")
        )

    def _match_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys).alias(_KEY)
        return (
            df.select("*", join_key).join(keys.select(join_key), _KEY, how).drop(_KEY)
        )

    def _read(self, commits: Sequence[_Commit], schema: StructType) -> DataFrame:
        if not commits:
            return empty_frame(self.spark, schema)
        # Spark's partition discovery supports only one root path per read.
        roots = (
            [[commit.path] for commit in commits]
            if self.partition_by
            else [[commit.path for commit in commits]]
        )
        return union_all(
            self.spark.read.schema(schema).parquet(*paths).select(schema.names)
            for paths in roots
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        df = df.to(self.schema)
        self._write(
            df.hint("rebalance", *self.partition_by) if self.partition_by else df,
            version,
            _SNAPSHOT,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self._new_folder(version, kind), partitionBy=list(self.partition_by)
        )

    def _new_folder(self, version: int, kind: str) -> str:
        padded_version = f"{version:0{_VERSION_DIGITS}d}"
        parent_dirs = (padded_version[:digits] for digits in _FOLDER_DIGITS)
        return posixpath.join(
            self.path, *parent_dirs, f"{padded_version}-{kind}-{uuid.uuid4().hex[:12]}"
        )
