"""Test patient-to-facility attribution on synthetic data against hand-computed results."""

from claimtally.cohorts.queries import total_cost_of_care
from claimtally.sources.tables import open_tables
from tests.support import assert_same_rows, rows_of, write_tables

VISITS = [
    ("most", "2021-01-01", "B", "wellness", "10"),
    ("most", "2021-02-01", "B", "ambulatory", "N/A"),
    ("most", "2021-03-01", "A", "wellness", "20"),
    ("most", "2021-04-01", "B", "inpatient", "100"),
    ("most", "2021-12-31", None, "wellness", "5"),
    ("most", "2022-01-01", "A", "emergency", "7"),
    ("latest", "2021-01-01", "A", "wellness", "1"),
    ("latest", "2021-02-01", "B", "wellness", "2"),
    ("latest", "2021-03-01", "A", "Wellness", "4"),
    ("least", "2021-01-01", "B", "wellness", "30"),
    ("least", "2021-01-01", "A", "wellness", "40"),
    ("least", "2021-02-30", "B", "wellness", "999"),
    ("", "2021-01-01", "A", "wellness", "999"),
]


def test_attribution_ranks_facilities_by_visit_count_then_recency_then_lowest_id(
    spark, tmp_path
):
    columns = (
        "id",
        "patient",
        "start",
        "organization",
        "encounterclass",
        "total_claim_cost",
    )
    encounters = [
        dict(zip(columns, (str(encounter_id), patient, f"{day}T23:00:00Z", *rest)))
        for encounter_id, (patient, day, *rest) in enumerate(VISITS)
    ]
    data_dir = write_tables(
        tmp_path / "data", encounters=encounters + [encounters[2]] * 3
    )
    assert_same_rows(
        rows_of(total_cost_of_care(spark, data_dir, str(tmp_path))),
        [
            (2021, "A", 1, 2, 70, 30, 70),
            (2021, "B", 2, 8, 142, 30, 71),
            (2022, None, 1, 1, 7, 7, 7),
        ],
    )
    attribution_df = open_tables(spark, str(tmp_path))["patient_facilities"].select(
        "patient_id", "year", "organization"
    )
    expected = [
        ("most", 2021, "B"),
        ("most", 2022, None),
        ("latest", 2021, "B"),
        ("least", 2021, "A"),
    ]
    assert_same_rows(rows_of(attribution_df), expected)
