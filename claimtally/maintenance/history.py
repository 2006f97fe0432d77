"""Visit version history (SCD Type 2), for reproducing a report as it was before later corrections."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from claimtally.maintenance.visit_store import DELETE, raw_values
from claimtally.operators.joins import HotKeys
from claimtally.operators.ordered import (
    group_sum,
    preceding_max,
    preceding_min,
    running_sum,
    with_window_measures,
)
from claimtally.sources.schema import ENCOUNTER_COLUMNS


def visit_versions(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per visit version, with the raw columns, ``version_no``, ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for the exported row, and ``valid_to`` is null for the current version. A delete closes
    a version without opening a new one, and no-op changes are ignored. Among changes with the same timestamp,
    the highest ``change_id`` wins. Duplicates and row order do not affect the result.

    Unchanged visits are shuffled once and skip the window functions. Visits with very many changes are split
    into slices to limit skew.
    """
    exported = encounters.select(*raw_values()).dropDuplicates(["id"])
    changed_ids = changes.select("id").distinct()
    unchanged = exported.join(changed_ids, "id", "left_anti").withColumn(
        "version_no", lit(1).cast("bigint")
    )
    initial_states = exported.join(changed_ids, "id", "left_semi").select(
        "id", struct(*ENCOUNTER_COLUMNS).alias("visit")
    )
    states = _get_states_after_changes(changes).unionByName(
        initial_states, allowMissingColumns=True
    )
    hot_ids = HotKeys(changes, ["id"])
    return _build_versions(
        _drop_unchanged_states(states, hot_ids), hot_ids
    ).unionByName(unchanged, allowMissingColumns=True)


def visits_as_of(
    versions: DataFrame, timestamp: datetime.datetime | Column
) -> DataFrame:
    """Return a snapshot of the encounters table as of ``timestamp``, including changes made at exactly that time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return versions.filter(has_started & not_expired).select(*ENCOUNTER_COLUMNS)


def _get_states_after_changes(changes: DataFrame) -> DataFrame:
    """Return the resulting ``visit`` state for each id and change timestamp, or a null state for a delete."""
    visit = when(~col("change_type").eqNullSafe(DELETE), struct(*raw_values()))
    valid_from = col("changed_at").cast("timestamp").alias("valid_from")
    return changes.groupBy("id", valid_from).agg(
        max_by(visit, "change_id").alias("visit")
    )


def _drop_unchanged_states(states: DataFrame, hot_ids: HotKeys) -> DataFrame:
    previous_state = preceding_max(struct("valid_from", "visit"))
    with_previous = with_window_measures(
        states, ["id"], ["valid_from"], hot_keys=hot_ids, earlier=previous_state
    )
    return with_previous.filter(~col("visit").eqNullSafe(col("earlier.visit"))).drop(
        "earlier"
    )


def _build_versions(transitions: DataFrame, hot_ids: HotKeys) -> DataFrame:
    visit_exists = col("visit").isNotNull()
    latest_first = with_window_measures(
        transitions,
        ["id"],
        [desc("valid_from")],
        hot_keys=hot_ids,
        valid_to=preceding_min(col("valid_from")),
        versions=group_sum(visit_exists.cast("int")),
        place=running_sum(visit_exists.cast("int")),
    )
    version_no = col("versions") - col("place") + 1
    return latest_first.filter(visit_exists).select(
        "visit.*", version_no.alias("version_no"), "valid_from", "valid_to"
    )
