"""The stored visits table and the logic for merging changes into it."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from claimtally.functions.text import blank_to_null
from claimtally.operators.lineage import cached
from claimtally.sinks.upsert_table import UpsertTable
from claimtally.sources.schema import ENCOUNTER_COLUMNS, build_string_schema

EXPORT_VERSION = 0
DELETE = "DELETE"

_CHANGE_METADATA_COLUMNS = ("changed_at", "last_change_id")
_SCHEMA = (
    build_string_schema(ENCOUNTER_COLUMNS)
    .add("changed_at", "timestamp")
    .add("last_change_id", "long")
    .add("deleted", "boolean")
)


class VisitStore:
    """Stores one raw row per visit, with the metadata of the last change applied to it.

    For each visit, the latest change by ``changed_at`` and then ``change_id`` wins, regardless of arrival
    order or duplicates. A deleted visit is kept as a tombstone, so that a late-arriving older change
    cannot restore it.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = UpsertTable(
            spark, posixpath.join(out_dir, "visits"), _SCHEMA, ["id"]
        )

    def version(self) -> int:
        """Return the table version: :data:`EXPORT_VERSION` plus one for each merge that applied changes."""
        return self._table.version()

    def load_export(self, encounters: DataFrame) -> None:
        """Initialize the table from the deduplicated visits of an export, unless it is already initialized."""
        visits = encounters.select(*raw_values()).distinct()
        initial_rows = visits.withColumns(
            {
                **dict.fromkeys(_CHANGE_METADATA_COLUMNS, lit(None)),
                "deleted": lit(False),
            }
        )
        self._table.replace(initial_rows, EXPORT_VERSION)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of upserts and deletes in a single commit containing only the changed visits."""
        change = struct(
            col("changed_at").cast("timestamp").alias("changed_at"),
            col("change_id").alias("last_change_id"),
            (col("change_type") == DELETE).alias("deleted"),
            *raw_values(),
        )
        latest_changes = (
            changes.groupBy("id").agg(F.max(change).alias("change")).select("change.*")
        )
        applied_changes = self._table.read().filter(col("changed_at").isNotNull())
        applied_changes = applied_changes.select(
            "id", struct(*_CHANGE_METADATA_COLUMNS).alias("applied")
        )
        is_newer = col("applied").isNull() | (
            struct(*_CHANGE_METADATA_COLUMNS) > col("applied")
        )
        with cached(
            latest_changes.join(applied_changes, "id", "left")
            .filter(is_newer)
            .drop("applied")
        ) as new_changes:
            if new_changes.count():
                self._table.upsert(new_changes, self.version() + 1)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted visits at ``version`` (default: latest). Unchanged ones have null change metadata."""
        return _exclude_deleted(self._table.read(version))

    def moves_between(self, from_version: int, to_version: int) -> DataFrame:
        """Return the visits changed between two versions, as pre-images (``sign`` -1) and post-images (``sign`` 1)."""
        changed_keys = self._table.keys_changed_since(from_version, to_version)
        before = self._table.rows_of(changed_keys, from_version).withColumn(
            "sign", lit(-1)
        )
        after = self._table.rows_written_since(from_version, to_version).withColumn(
            "sign", lit(1)
        )
        return _exclude_deleted(before.unionByName(after))


def raw_values() -> list[Column]:
    """Return the visit columns as raw strings, with empty strings converted to null."""
    return [blank_to_null(col(name)).alias(name) for name in ENCOUNTER_COLUMNS]


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("deleted")).drop("deleted")
