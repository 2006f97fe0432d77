"""Tests of estimates against exact results, on edge cases and on enough rows to make the sketches approximate."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from claimtally.estimates import cost_quantiles, distinct_patients, queries
from tests.support import rows_of, select


def assert_near_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.001) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.001) * len(
        values
    )


def test_patients_per_diagnosis(spark, data_dir):
    patients = defaultdict(list)
    for code, year, patient in select(
        data_dir, "code, year(first_day), patient_id", "condition_rows"
    ):
        if code and year and patient:
            patients[code, str(year)].append(patient)
            patients[code, "all"].append(patient)
    rows = rows_of(queries.approx_condition_patients(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(patients)
    for code, period, record_count, estimate in rows:
        assert record_count == len(patients[code, period])
        assert estimate == pytest.approx(len(set(patients[code, period])), rel=0.03)


def test_payer_overlap(spark, data_dir):
    patients = defaultdict(set)
    for payer, patient in select(data_dir, "payer_id, patient_id", "visits"):
        if payer and patient:
            patients[payer].add(patient)
    payer_pairs = itertools.combinations(sorted(patients), 2)
    expected = [
        (a, b, len(patients[a]), len(patients[b]), len(patients[a] & patients[b]))
        for a, b in payer_pairs
    ]
    assert sorted(rows_of(queries.approx_payer_overlap(spark, data_dir))) == expected


def test_visit_cost_percentiles(spark, data_dir):
    costs = defaultdict(list)
    for site, cost in select(data_dir, "encounter_class, cost / 100", "visits"):
        if cost is not None:
            costs[site].append(cost)
    rows = rows_of(queries.approx_cost_percentiles(spark, data_dir))
    assert {site: count for site, count, *_ in rows} == {
        site: len(values) for site, values in costs.items()
    }
    for site, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, costs[site], quantile)


def test_patient_cost_thresholds(spark, data_dir):
    costs = [cost for (cost,) in select(data_dir, "total_cost", "patient_cost")]
    rows = sorted(rows_of(queries.approx_cost_concentration(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (top_pct, len(costs)) for top_pct in (1, 5, 10, 20, 50) if costs
    ]
    for top_pct, _, threshold, cohort_size, share in rows:
        cohort_costs = [cost for cost in costs if cost >= threshold]
        assert_near_quantile(threshold, costs, 1 - top_pct / 100)
        assert (cohort_size, share) == (
            len(cohort_costs),
            pytest.approx(100 * sum(cohort_costs) / sum(costs)),
        )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    row_id = col("id")
    is_first_half = row_id < 200_000
    df = spark.range(400_000).select(
        row_id.cast("string"),
        when(is_first_half, row_id)
        .otherwise(row_id - 50_000)
        .cast("string")
        .alias("patient"),
        when(is_first_half, "a").otherwise("b").alias("payer"),
        when(is_first_half, "2020-01-01").otherwise("2021-01-01").alias("start"),
        lit("home").alias("encounterclass"),
        lit("7").alias("code"),
        row_id.cast("string").alias("total_claim_cost"),
    )
    overlap = distinct_patients.estimate_payer_overlap(df).first()
    diagnosis_row = distinct_patients.estimate_condition_patients(
        distinct_patients.condition_year_sketches(df)
    ).first()
    percentiles = cost_quantiles.estimate_cost_percentiles(df).first()

    assert overlap[2:] == pytest.approx((200_000, 200_000, 50_000), abs=5000)
    assert diagnosis_row.patients == pytest.approx(350_000, rel=0.03)
    assert percentiles[2:] == pytest.approx((200_000, 360_000, 396_000), abs=400)
