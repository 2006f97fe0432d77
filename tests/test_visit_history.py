"""Test SCD Type 2 visit history and point-in-time queries on synthetic data."""

import datetime

from claimtally.maintenance import queries
from claimtally.maintenance.history import visit_versions, visits_as_of
from claimtally.sources.schema import ENCOUNTER_COLUMNS
from claimtally.sources.tables import open_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    rows_of,
    write_tables,
)


def at(hour: int) -> datetime.datetime:
    return datetime.datetime(
        2025, 7, 1, tzinfo=datetime.timezone.utc
    ) + datetime.timedelta(hours=hour)


def to_naive_timestamp(hour: int | None) -> datetime.datetime | None:
    return None if hour is None else at(hour).replace(tzinfo=None)


def change(
    change_id: int, hour: int, visit_id: str, cost: str | None = None, **columns: str
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": at(hour),
        "change_type": "UPSERT" if cost else "DELETE",
    }
    return {**metadata, "id": visit_id, "total_claim_cost": cost, **columns}


VISITS = [
    {"id": "a", "total_claim_cost": "10"},
    {"id": "quiet", "total_claim_cost": "N/A"},
] * 2
CHANGES = [
    change(9, 1, "a", "10", payer=""),
    change(2, 2, "a", "20"),
    change(1, 2, "a"),
    change(3, 3, "a"),
    change(4, 4, "a"),
    change(5, 5, "a", "20"),
    change(6, 6, "a", "20.0"),
    change(7, 1, "new"),
    change(8, 2, "new", "5"),
    change(10, 1, "unknown"),
] * 2


def test_history_skips_noop_changes_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", encounters=VISITS, encounter_changes=CHANGES
    )
    expected = [
        ("a", 1, None, to_naive_timestamp(2), 10),
        ("a", 2, to_naive_timestamp(2), to_naive_timestamp(3), 20),
        ("a", 3, to_naive_timestamp(5), to_naive_timestamp(6), 20),
        ("a", 4, to_naive_timestamp(6), None, 20),
        ("new", 1, to_naive_timestamp(2), None, 5),
        ("quiet", 1, None, None, None),
    ]
    for _ in range(2):
        history = queries.encounter_history(spark, data_dir, str(tmp_path))
        assert_same_rows(
            rows_of(history.drop("patient_id", "payer_id", "encounter_class")), expected
        )

    stored_versions = open_tables(spark, str(tmp_path))["visit_versions"]
    for hour, expected_costs in {
        0: {"a": "10"},
        2: {"a": "20", "new": "5"},
        3: {"new": "5"},
    }.items():
        visits = visits_as_of(stored_versions, at(hour)).select(
            "id", "total_claim_cost"
        )
        assert_same_rows(rows_of(visits), {**expected_costs, "quiet": "N/A"}.items())


def test_skewed_visit_versions_are_sequential_across_slices(spark, as_if_large):
    changes = [change(hour, hour, "a", str(hour // 2)) for hour in range(600)]
    versions = visit_versions(
        make_raw_df(spark, "encounters", []),
        make_raw_df(spark, "encounter_changes", changes),
    )
    assert "_slice" in get_physical_plan(versions)
    expected = [
        (
            n + 1,
            to_naive_timestamp(2 * n),
            to_naive_timestamp(2 * n + 2 if n < 299 else None),
        )
        for n in range(300)
    ]
    assert_same_rows(
        rows_of(versions.select("version_no", "valid_from", "valid_to")), expected
    )


def test_current_versions_match_merged_visits(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    current = visit_versions(tables.encounters, tables.encounter_changes).filter(
        "valid_to IS NULL"
    )
    merged = queries.merge_encounter_changes(spark, awkward_dir)
    assert_same_rows(
        rows_of(current.select(*ENCOUNTER_COLUMNS)),
        rows_of(merged.select(*ENCOUNTER_COLUMNS)),
    )
