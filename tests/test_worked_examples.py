"""Test edge cases of the analyses against hand-calculated results on small datasets."""

import datetime

import pytest

from claimtally.cohorts import concentration, linkage
from claimtally.diagnoses import attribution, burden
from claimtally.ledger import balances, prices
from claimtally.reports import models, spend
from claimtally.utilization import enrollment, journeys
from tests.support import assert_same_rows, make_df, make_raw_df, rows_of


def time(days, seconds=0):
    """Return an ISO 8601 timestamp string at the given offset from 2024-01-01."""
    return f"{datetime.datetime(2024, 1, 1) + datetime.timedelta(days, seconds):%Y-%m-%dT%H:%M:%SZ}"


def day(days):
    return time(days)[:10]


@pytest.fixture
def table(spark):
    """Return a factory that builds a raw DataFrame from column names and rows, applying ``defaults`` to each row."""

    def make_table(name, columns, rows, **defaults):
        return make_raw_df(
            spark,
            name,
            [{**defaults, **dict(zip(columns.split(), row))} for row in rows],
        )

    return make_table


def test_duplicate_patient_row_double_counts_visits(table):
    patients = table("patients", "id", ["a", "a", "b"])
    encounters = table(
        "encounters", "id patient total_claim_cost", [("1", "a", "10"), ("2", "x", "1")]
    )
    payers = table("payers", "id", [])
    for build_model in (models.enrich_encounters, models.counted_encounters):
        totals = models.aggregate_spend(
            build_model(encounters, payers, patients)
        ).first()
        assert (totals.encounters, totals.total_cost) == (3, 21)
    costs = models.patient_cost(patients, encounters).select(
        "patient_id", "encounters", "total_cost"
    )
    assert_same_rows(rows_of(costs), [("a", 2, 20), ("b", 0, 0)])


def test_top_procedures_rank_by_rounded_total_then_code(table):
    charges = [("c", "10.49"), ("b", "9.50"), ("a", None), ("d", "10.50")]
    ledger = table(
        "claims_transactions", "procedurecode amount", charges, type="CHARGE"
    )
    assert [
        row.procedure_code
        for row in spend.top_procedures_by_charges(ledger, n=3).collect()
    ] == ["d", "b", "c"]


def test_readmission_starts_after_discharge_and_within_window(table):
    stays = [
        ("first", time(0), time(2)),
        ("back to back", time(2), time(2, 1)),
        ("on the limit b", time(9, 1), time(10)),
        ("on the limit a", time(9, 1), time(10)),
        ("reversed", time(12), time(11)),
    ]
    encounters = table(
        "encounters", "id start stop", stays, patient="p", encounterclass="inpatient"
    )
    readmissions = journeys.readmissions(encounters, within_days=7).dropna(
        subset="readmission_id"
    )
    assert rows_of(readmissions) == [("back to back", "p", "on the limit a", 7, None)]


def test_emergency_visit_rolling_window_excludes_lower_bound(table):
    starts = [time(0), time(10), time(10), time(20, -1)]
    encounters = table(
        "encounters",
        "id start",
        zip("abcd", starts),
        patient="p",
        encounterclass="emergency",
    )
    users = journeys.find_frequent_emergency_users(
        encounters, min_visits=3, within_days=10
    )
    assert rows_of(users) == [
        ("p", 3, datetime.datetime(2024, 1, 20, 23, 59, 59), 4, 0)
    ]


def test_long_stay_extends_care_episode(table):
    visits = [
        ("stay", time(0), time(100)),
        ("b", time(50), None),
        ("c", time(130), None),
        ("d", time(160, 1), None),
    ]
    episodes = journeys.care_episodes(
        table("encounters", "id start stop", visits, patient="p")
    )
    assert_same_rows(
        rows_of(episodes.select("episode_no", "encounters")), [(1, 3), (2, 1)]
    )


def test_enrollment_bounds_are_inclusive_and_overlaps_count_once(table):
    plans = [
        ("y", "2024-01-02", "2024-03-01"),
        ("y", "2024-02-01", "2024-02-10"),
        ("z", "2024-04-01", None),
    ]
    spans = table("payer_transitions", "payer start_date end_date", plans, patient="p")
    visits = [
        ("before", time(0)),
        ("last day", time(60, 86_399)),
        ("in the gap", time(61)),
        ("moved on", time(91)),
    ]
    encounters = table(
        "encounters", "id start", visits, patient="p", payer="y", total_claim_cost="30"
    )

    statuses = dict(
        rows_of(enrollment.enrollment_check(encounters, spans).drop("covering_payers"))
    )
    assert [statuses[visit_id] for visit_id, _ in visits] == [
        "not_enrolled",
        "enrolled",
        "not_enrolled",
        "other_payer",
    ]
    assert_same_rows(
        rows_of(enrollment.compute_member_month_cost(spans, encounters)),
        [("y", 2024, 2, 2, 60, 30, 12_000), ("z", 2024, 1, 0, 0, 0, 0)],
    )
    gaps = enrollment.find_coverage_gaps(spans, table("payers", "id", []), encounters)
    assert rows_of(gaps) == [
        ("p", datetime.date(2024, 3, 2), datetime.date(2024, 3, 31), 1, 30, 30)
    ]


def test_overlapping_condition_records_count_visit_once(table):
    condition_spans = [
        ("a", day(0), day(5)),
        ("a", day(3), None),
        ("b", day(6), day(4)),
    ]
    conditions = table("conditions", "code start stop", condition_spans, patient="p")
    visits = [("1", time(0, -1), "1"), ("2", time(5), "2"), ("3", time(900), "4")]
    encounters = table("encounters", "id start total_claim_cost", visits, patient="p")
    assert rows_of(burden.compute_active_condition_cost(conditions, encounters)) == [
        ("a", 1, 2, 6)
    ]


def test_fit_attributes_more_shared_cost_to_higher_cost_diagnosis(table):
    conditions = table(
        "conditions", "encounter code", [("1", "dear"), ("2", "dear"), ("2", "cheap")]
    )
    encounters = table(
        "encounters", "id total_claim_cost", [("1", "100"), ("2", "100")]
    )
    fitted_costs = attribution.fit_condition_cost(conditions, encounters, iterations=2)
    assert_same_rows(
        rows_of(fitted_costs), [("dear", 2, 80, 160), ("cheap", 1, 40, 40)]
    )


def test_tied_costs_are_split_across_deciles(spark):
    costs = make_df(spark, "total_cost long", [(90,)] + [(1,)] * 24)
    deciles = concentration.compute_cost_deciles(costs).select("patients", "total_cost")
    assert rows_of(deciles) == [(3, 92), (2, 2)] + [(3, 3), (2, 2)] * 4


def test_record_linkage_is_transitive_and_requires_same_document_type(table):
    # The document numbers are synthetic.
    records = [("d", "L1", None), ("c", "L1", "P1"), ("b", "", "P1"), ("a", "", "L1")]
    linked_patients = linkage.link_patients(
        table("patients", "id drivers passport", records)
    )
    assert dict(rows_of(linked_patients)) == {"a": "a", "b": "b", "c": "b", "d": "b"}


def test_outlier_unit_price_is_strictly_above_threshold(table):
    lines = [(str(n), "10" if n < 10 else "12", None) for n in range(20)]
    lines += [("on the limit", "36", "2"), ("above", "36.01", "2")]
    ledger = table(
        "claims_transactions",
        "id amount units",
        lines,
        type="CHARGE",
        procedurecode="9",
    )
    assert rows_of(prices.find_outlier_charges(ledger)) == [("above", "9", 18.01, 18)]


def test_balance_ignores_transfers_and_duplicates(table):
    lines = [
        ("b", "CHARGE", "100", "20", time(0)),
        ("b", "CHARGE", "100", "20", time(0)),
        ("a", "PAYMENT", "100", "30", time(0)),
        ("c", "TRANSFEROUT", "50", None, time(31)),
    ]
    ledger = table(
        "claims_transactions",
        "id type amount payments todate",
        lines,
        patientid="p",
        claimid="k",
    )
    running_balances = balances.patient_running_balance(ledger).orderBy("line_id")
    assert [row.balance for row in running_balances.collect()] == [-30, 50, 50]
    assert rows_of(balances.compute_receivables_aging(ledger)) == [("31-60", 1, 50)]


def test_lag_triangle_forward_fills_paid_share_for_months_without_postings(table):
    january = time(0)
    february = time(31)
    march = time(60)
    april = time(91)
    lines = [
        ("1", "CHARGE", january, january, "100", None),
        ("2", "PAYMENT", january, march, None, "40"),
        ("3", "CHARGE", february, march, "10", "10"),
        ("4", "PAYMENT", None, april, None, "1"),
    ]
    ledger = table(
        "claims_transactions", "id type fromdate todate amount payments", lines
    )
    assert sorted(rows_of(balances.build_payment_lag_triangle(ledger))) == [
        ("2024-01", 0, 100, 0, 0, 0),
        ("2024-01", 1, 100, 0, 0, 0),
        ("2024-01", 2, 100, 40, 40, 40),
        ("2024-01", 3, 100, 0, 40, 40),
        ("2024-02", 0, 10, 0, 0, 0),
        ("2024-02", 1, 10, 10, 10, 100),
        ("2024-02", 2, 10, 0, 10, 100),
    ]


def test_cost_per_day_excludes_stays_with_missing_cost(table):
    stays = [
        ("1", "a", time(1), "1000"),
        ("2", "a", time(9), "N/A"),
        ("3", "b", time(2), None),
    ]
    columns = "id organization stop total_claim_cost"
    encounters = table(
        "encounters",
        columns,
        stays,
        patient="p",
        start=time(0),
        encounterclass="inpatient",
    )
    result = journeys.compute_length_of_stay_by_facility(encounters).select(
        "organization", "bed_days", "cost_per_day"
    )
    assert_same_rows(rows_of(result), [("a", 10, 1000), ("b", 2, None)])
