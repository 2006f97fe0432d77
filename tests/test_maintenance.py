"""Applying visit changes in several batches, twice over, and after a stop."""

import datetime

import pytest
from pyspark.sql.functions import col

from claimtally import plain_sql
from claimtally.maintenance import queries
from claimtally.maintenance.summaries import PatientTotals, YearlySummary
from claimtally.maintenance.visit_store import VisitStore
from claimtally.sinks.upsert_table import UpsertTable
from claimtally.sources.tables import open_tables
from tests.support import assert_matches_sql, assert_same_rows, make_raw_df, rows_of


def test_changes_in_any_batches_give_the_result_of_one_merge(
    spark, awkward_dir, tmp_path
):
    tables = open_tables(spark, awkward_dir)
    out_dir = str(tmp_path)
    visits = VisitStore(spark, out_dir)
    totals = PatientTotals(spark, out_dir)
    years = YearlySummary(spark, out_dir)
    visits.load_export(tables.encounters)
    for batch in (2, 0, 2, 1):
        visits.merge(tables.encounter_changes.filter(col("change_id") % 3 == batch))
        totals.update(visits)
    years.update(visits)

    assert visits.version() == 3
    assert_matches_sql(
        visits.read().drop("changed_at"),
        awkward_dir,
        plain_sql.build_statement("merge_encounter_changes"),
    )
    assert_matches_sql(
        totals.read(),
        awkward_dir,
        plain_sql.build_statement("incremental_patient_totals"),
    )
    assert_matches_sql(
        years.read(), awkward_dir, plain_sql.build_statement("restate_changed_years")
    )


@pytest.mark.parametrize(
    "query", [queries.incremental_patient_totals, queries.restate_changed_years]
)
def test_a_run_that_stops_between_its_commits_applies_no_change_twice(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    upsert = UpsertTable.upsert

    def upsert_and_stop(*args, **kwargs):
        upsert(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", upsert_and_stop)
        query(spark, awkward_dir, str(tmp_path))

    query(spark, awkward_dir, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        plain_sql.build_statement(query.__name__),
    )
    assert set(tmp_path.rglob("*")) == files


def test_only_touched_years_are_rewritten_and_an_emptied_year_goes(spark, tmp_path):
    def visit(visit_id, year, cost):
        return {
            "id": visit_id,
            "start": year,
            "encounterclass": "home",
            "total_claim_cost": cost,
        }

    stamp = {"changed_at": datetime.datetime(2025, 7, 1), "change_type": "UPSERT"}
    export = [
        visit("a", "2020", "1"),
        visit("b", "2021", "2"),
        visit("c", "2022", "4"),
        visit("d", None, "8"),
    ]
    changes = [
        {**visit("b", "2022", "16"), **stamp, "change_id": 1},
        {"id": "d", **stamp, "change_id": 2, "change_type": "DELETE"},
    ]
    visits = VisitStore(spark, str(tmp_path))
    years = YearlySummary(spark, str(tmp_path))
    visits.load_export(make_raw_df(spark, "encounters", export))
    visits.merge(make_raw_df(spark, "encounter_changes", changes))
    years.update(visits)

    assert_same_rows(
        rows_of(years.read()),
        [("2020", "home", 1, 1, False), ("2022", "home", 2, 20, True)],
    )
    assert set(rows_of(years.table.keys_changed_since(0))) == {
        ("2021",),
        ("2022",),
        (None,),
    }


@pytest.mark.parametrize(
    "batches", [[[0, 1]], [[0], [1]], [[0], [1], [0, 1]], [[1], [0]]]
)
def test_a_visit_that_passes_through_a_patient_and_a_year_leaves_no_mark(
    spark, tmp_path, batches
):
    def visit(visit_id, patient, year):
        return {
            "id": visit_id,
            "patient": patient,
            "start": year,
            "encounterclass": visit_id,
            "total_claim_cost": "5",
        }

    stamp = {"changed_at": datetime.datetime(2025, 7, 1), "change_type": "UPSERT"}
    moves = [visit("v", "b", "2021"), visit("v", "c", "2022")]
    changes = [
        {**move, **stamp, "change_id": number} for number, move in enumerate(moves)
    ]
    export = [visit("v", "a", "2020"), visit("w", "z", "2020"), visit("x", "z", "2021")]
    visits, totals, years = (
        kind(spark, str(tmp_path))
        for kind in (VisitStore, PatientTotals, YearlySummary)
    )
    visits.load_export(make_raw_df(spark, "encounters", export))
    for batch in batches:
        visits.merge(
            make_raw_df(spark, "encounter_changes", [changes[index] for index in batch])
        )
        totals.update(visits)
        years.update(visits)

    assert_same_rows(
        rows_of(totals.read()),
        [("a", 0, 0, -1, -5), ("c", 1, 5, 1, 5), ("z", 2, 10, 0, 0)],
    )
    assert_same_rows(
        rows_of(years.read()),
        [
            ("2020", "w", 1, 5, True),
            ("2021", "x", 1, 5, False),
            ("2022", "v", 1, 5, True),
        ],
    )
