"""Tests of the models for out-of-time accuracy, data leakage and, where it can be computed, optimality."""

import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimtally import catalog
from claimtally.learning import (
    high_cost_risk,
    queries,
    regression,
    segments,
    visit_cost,
)
from claimtally.sources.tables import open_tables
from tests.support import (
    SCHEMAS,
    make_df,
    make_raw_df,
    rows_of,
    sample_dir,
    select,
    write_tables,
)


def copy_with_altered_future_data(data_dir, out_dir, year):
    """Copy a dataset, altering visit costs, death dates and conditions from ``year`` onward to expose leakage."""
    tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }
    for visit in tables["encounters"]:
        if (visit["start"] or "") >= str(year):
            visit.update(
                total_claim_cost=f"{int(visit['id'][1:]) + 1}77", payer_coverage="1"
            )
    for patient in tables["patients"]:
        if (patient["deathdate"] or "") >= str(year):
            patient["deathdate"] = None
    tables["conditions"] += [
        {"patient": f"p{n}", "code": "future", "start": f"{year}-01-01"}
        for n in range(9)
    ]
    return write_tables(out_dir, **tables)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_high_cost_labels_match_reference(spark, data_dir):
    yearly_costs = select(
        data_dir, "year, patient_id, cost / 100", "patient_year_costs"
    )
    costs = {(year, patient): cost for year, patient, cost in yearly_costs}
    ranked_patients = sorted(
        (p for year, p in costs if year == 2023),
        key=lambda p: (-costs.get((2024, p), 0), p),
    )
    cohort = ranked_patients[: max(1, round(len(ranked_patients) / 10))]
    rows = sorted(rows_of(queries.predict_high_cost_patients(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (p, costs[2023, p], p in cohort) for p in sorted(ranked_patients)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)


def test_risk_scores_beat_prior_cost_baseline_and_match_saved_model(spark, tmp_path):
    rows = rows_of(
        queries.predict_high_cost_patients(spark, sample_dir("sf0.1"), str(tmp_path))
    )
    patients, prior_costs, labels, scores = zip(*rows)
    assert area_under_curve(scores, labels) > area_under_curve(prior_costs, labels)

    tables = open_tables(spark, sample_dir("sf0.1"))
    examples = high_cost_risk.build_patient_year_features(
        tables.encounters, tables.patients, tables.conditions, 2023
    )
    rescored_df = high_cost_risk.with_risk_score(
        regression.load_model(str(tmp_path), "high_cost_risk"), examples
    )
    assert dict(
        rows_of(rescored_df.filter("year = 2023").select("patient_id", "score"))
    ) == pytest.approx(dict(zip(patients, scores)))


def test_every_holdout_visit_has_positive_expected_cost(spark, data_dir):
    visits = select(
        data_dir,
        "encounter_id, cost / 100, year(started_at) >= 2024 AND cost > 0",
        "visits",
    )
    rows = rows_of(queries.expected_encounter_cost(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (visit, cost) for visit, cost, is_holdout in visits if is_holdout
    )
    assert all(0 < predicted < math.inf for *_, predicted in rows)


def test_expected_costs_beat_site_median_baseline_and_match_saved_model(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.1")
    sites, training_costs = {}, defaultdict(list)
    for visit, site, cost, is_training in select(
        data_dir,
        "encounter_id, encounter_class, cost / 100, year(started_at) < 2024 AND cost > 0",
        "visits",
    ):
        sites[visit] = site
        if is_training:
            training_costs[site].append(cost)
    global_median = statistics.median(
        cost for costs in training_costs.values() for cost in costs
    )
    medians = {site: statistics.median(costs) for site, costs in training_costs.items()}

    rows = rows_of(queries.expected_encounter_cost(spark, data_dir, str(tmp_path)))
    model_error = sum(
        math.log(predicted / actual) ** 2 for _, actual, predicted in rows
    )
    assert model_error < sum(
        math.log(medians.get(sites[visit], global_median) / actual) ** 2
        for visit, actual, _ in rows
    )

    tables = open_tables(spark, data_dir)
    examples = visit_cost.build_visit_examples(
        tables.encounters, tables.patients, tables.conditions
    )
    rescored_df = visit_cost.VisitCostModel.load(spark, str(tmp_path)).transform(
        examples.filter("year >= 2024")
    )
    assert dict(
        rows_of(rescored_df.select("encounter_id", "expected_cost"))
    ) == pytest.approx({r[0]: r[2] for r in rows})


def test_models_fall_back_without_training_data(spark, awkward_dir):
    assert queries.expected_encounter_cost(spark, awkward_dir, year=2022).isEmpty()
    assert {
        row.score
        for row in queries.predict_high_cost_patients(
            spark, awkward_dir, year=2022
        ).collect()
    } == {0.1}


@pytest.mark.parametrize(
    ("query", "year", "keys", "prediction"),
    [
        (queries.predict_high_cost_patients, 2024, ["patient_id"], "score"),
        (queries.expected_encounter_cost, 2024, ["encounter_id"], "expected_cost"),
        (
            queries.forecast_monthly_spend,
            2025,
            ["encounter_class", "service_month"],
            "forecast_cost",
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, year, keys, prediction
):
    original, altered = (
        {
            row[:-1]: row[-1]
            for row in rows_of(query(spark, data_dir).select(*keys, prediction))
        }
        for data_dir in (
            awkward_dir,
            copy_with_altered_future_data(awkward_dir, tmp_path, year),
        )
    )
    assert len(set(original.values())) > 5
    assert original == pytest.approx({key: altered[key] for key in original}, rel=1e-9)


def test_learns_facility_effects_without_growing_vocabulary(spark):
    def fit_model(num_facilities):
        rows = [
            (
                f"{facility}-{n}",
                2023,
                str(facility),
                100.0 * (1 + facility % 2) * (1 + n % 2),
                [f"site={n % 2}"],
            )
            for facility in range(num_facilities)
            for n in range(20)
        ]
        schema = "encounter_id string, year long, organization string, actual_cost double, tokens array<string>"
        examples = make_df(spark, schema, rows)
        return visit_cost.fit_visit_cost(examples), examples

    (model_2, _), (model_500, examples) = fit_model(2), fit_model(500)
    assert (
        len(model_2.case_mix.stages[0].vocabulary)
        == len(model_500.case_mix.stages[0].vocabulary)
        == 2
    )
    predictions = dict(
        rows_of(model_500.transform(examples).select("encounter_id", "expected_cost"))
    )
    assert predictions["1-0"] / predictions["0-0"] == pytest.approx(math.sqrt(2))


def test_raises_convergence_error_at_max_iterations(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    examples = visit_cost.build_visit_examples(
        tables.encounters, tables.patients, tables.conditions
    )
    with pytest.raises(regression.ConvergenceError):
        regression.fit_token_ridge(
            examples.withColumnRenamed("actual_cost", "label"),
            penalty=1,
            max_iterations=2,
        )
    with pytest.raises(regression.ConvergenceError):
        segments.segment_patients_by_utilization(tables.encounters, max_iterations=1)


def test_diagnosis_weights_minimize_ridge_loss(spark, data_dir):
    patients = [patient for (patient,) in select(data_dir, "patient_id", "ages")]
    diagnoses = set(select(data_dir, "patient_id, code", "condition_rows"))
    codes = [
        None,
        *sorted({code for patient, code in diagnoses if code and patient in patients}),
    ]
    costs = Counter()
    for patient, cost in select(
        data_dir, "patient_id, coalesce(cost, 0) / 100", "visits"
    ):
        costs[patient] += cost
    indicators = [
        [code is None or (patient, code) in diagnoses for code in codes]
        for patient in patients
    ]
    x = np.array(indicators, float).reshape(-1, len(codes))
    y = np.array([costs[patient] for patient in patients])
    penalty = np.diag([0] + [10] * (len(codes) - 1))

    def ridge_loss(weights):
        return ((x @ weights - y) ** 2).sum() + weights @ penalty @ weights

    rows_by_code = {
        code: rest
        for code, *rest in rows_of(queries.condition_cost_weights(spark, data_dir))
    }
    assert {
        code: patient_count for code, (patient_count, _) in rows_by_code.items()
    } == dict(zip(codes, x.sum(axis=0)))
    optimal_weights = np.linalg.lstsq(x.T @ x + penalty, x.T @ y)[0]
    assert (
        ridge_loss(np.array([rows_by_code[code][1] for code in codes]))
        <= ridge_loss(optimal_weights) * 1.0001
    )


def test_segments_assign_patients_to_nearest_centroid(spark, data_dir):
    visit_counts = Counter(
        patient for (patient,) in select(data_dir, "patient_id", "visits") if patient
    )
    rows = rows_of(queries.utilization_segments(spark, data_dir))
    assert sorted((row[0], sum(row[1:6])) for row in rows) == sorted(
        visit_counts.items()
    )
    if rows:
        points = np.log1p([row[1:6] for row in rows])
        labels = np.array([row[6] for row in rows])
        assert set(labels) == {1, 2, 3, 4, 5}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(1, 6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert [row[7] for row in rows] == pytest.approx(
            distances[np.arange(len(rows)), labels - 1]
        )
        assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.99


@pytest.mark.parametrize("profiles", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, profiles):
    sites = ["wellness"] * 500 + ["virtual", "urgentcare", "hospice", None][
        : profiles - 1
    ]
    visits = [
        {"id": str(n), "patient": str(n), "encounterclass": site}
        for n, site in enumerate(sites)
    ]
    visits += [{"id": "again", "patient": "0", "encounterclass": "wellness"}] * (
        profiles == 6
    )
    rows = rows_of(
        segments.segment_patients_by_utilization(
            make_raw_df(spark, "encounters", visits)
        )
    )
    assert (
        len({row[1:6] for row in rows}) == len({row[1:7] for row in rows}) == profiles
    )
    assert {row[6] for row in rows} == set(range(1, min(profiles, 5) + 1))


def test_forecast_output_includes_exact_actuals_and_baselines(spark, data_dir):
    spend = Counter()
    for site, month, cost in select(
        data_dir, "encounter_class, strftime(started_at, '%Y-%m'), cost", "visits"
    ):
        if site and month:
            spend[site, month] += cost or 0
            spend[site, month[:4]] += cost or 0
    sites = sorted(site for site, period in spend if period == "2024")
    rows = sorted(rows_of(queries.forecast_monthly_spend(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (site, f"2025-0{month}") for site in sites for month in range(1, 7)
    ]
    for site, month, actual, baseline, forecast in rows:
        assert (actual, baseline) == pytest.approx(
            (spend[site, month] / 100, spend[site, "2024"] / 1200)
        )
        assert 0 <= forecast < math.inf


def test_forecasts_beat_prior_year_mean_baseline(spark):
    rows = queries.forecast_monthly_spend(spark, sample_dir("sf0.1")).collect()
    forecast_error = sum(abs(row.forecast_cost - row.actual_cost) for row in rows)
    assert forecast_error < sum(
        abs(row.baseline_cost - row.actual_cost) for row in rows
    )


def test_injected_billing_anomalies_rank_first_and_severe_case_mix_is_not_flagged(
    spark, tmp_path
):
    # Synthetic facilities: three with one billing anomaly each, and one that differs only by a more severe case mix.
    rng = random.Random(5)
    prices = {
        "basic": 50,
        "extended": 400,
        "surgery": 5000,
        **{f"odd{n}": 70 for n in range(20)},
    }
    visits, lines = [], []
    for facility in [
        "overcharges",
        "upcodes",
        "improvises",
        "specialist",
        *(f"usual{n}" for n in range(30)),
    ]:
        for visit_index in range(120):
            is_severe = rng.random() < (0.9 if facility == "specialist" else 0.1)
            is_extended = rng.random() < (0.9 if facility == "upcodes" else 0.35)
            code = "surgery" if is_severe else "extended" if is_extended else "basic"
            if facility == "improvises" and code == "basic":
                code = f"odd{rng.randrange(20)}"
            price = (
                prices[code]
                * rng.lognormvariate(0, 0.2)
                * (1.8 if facility == "overcharges" else 1)
            )
            visit = f"{facility}-{visit_index}"
            visits.append(
                {
                    "id": visit,
                    "organization": facility,
                    "reasoncode": "severe" if is_severe else "mild",
                }
            )
            lines.append(
                {
                    "id": visit,
                    "appointmentid": visit,
                    "type": "CHARGE",
                    "procedurecode": code,
                    "amount": f"{price:.2f}",
                }
            )
    data_dir = write_tables(tmp_path, encounters=visits, claims_transactions=lines)
    rows_by_facility = {
        row.organization: row
        for row in queries.unusual_billing_facilities(spark, data_dir).collect()
    }

    top_signals = {
        name: row.main_signal
        for name, row in rows_by_facility.items()
        if row.anomaly_rank <= 3
    }
    assert top_signals == {
        "overcharges": "price",
        "upcodes": "intensity",
        "improvises": "rarity",
    }
    assert rows_by_facility["overcharges"].price_index == pytest.approx(1.8, rel=0.1)
    assert rows_by_facility["specialist"].anomaly_score < 3


def test_excess_charges_are_summed_over_line_items(spark, tmp_path):
    # Unit prices are log-symmetric around the benchmarks: 30,000 vs. 10,000 / 3 for surgery, 8 vs. 12.50 for a swab.
    charges = [("dear", "surgery", 1, 30_000), ("cheap", "surgery", 3, 10_000)]
    charges += [("dear", "swab", 1, 8), ("cheap", "swab", 2, 25)] * 20
    columns = ("appointmentid", "procedurecode", "units", "amount")
    lines = [
        {"id": str(n), "type": "CHARGE", **dict(zip(columns, map(str, line)))}
        for n, line in enumerate(charges)
    ]
    visits = [{"id": name, "organization": name} for name in ("dear", "cheap")]
    data_dir = write_tables(tmp_path, encounters=visits, claims_transactions=lines)
    excess = dict(
        rows_of(
            queries.unusual_billing_facilities(spark, data_dir).select(
                "organization", "excess_charges"
            )
        )
    )
    assert excess == pytest.approx({"dear": 20_000 - 20 * 2, "cheap": -20_000 + 20 * 5})


def test_every_facility_with_charges_is_ranked(spark, data_dir):
    charged_visits = {
        visit for (visit,) in select(data_dir, "encounter_id", "priced_lines")
    }
    visits = select(data_dir, "encounter_id, organization", "visits")
    facilities = {
        facility for visit, facility in visits if facility and visit in charged_visits
    }
    rows = queries.unusual_billing_facilities(spark, data_dir).collect()
    assert {row.organization for row in rows} == facilities
    assert [row.anomaly_rank for row in rows] == list(range(1, len(facilities) + 1))
    assert all(math.isfinite(row.anomaly_score) for row in rows)


@pytest.mark.parametrize("query", catalog.get_topic_queries("learning").values())
def test_models_fit_single_patient_with_zero_variance_visits(spark, tmp_path, query):
    visit = {
        "patient": "p",
        "organization": "o",
        "encounterclass": "home",
        "total_claim_cost": "10",
    }
    charge = {
        "id": "l",
        "type": "CHARGE",
        "amount": "10",
        "procedurecode": "9",
        "appointmentid": "2022",
    }
    data_dir = write_tables(
        tmp_path,
        patients=[{"id": "p"}],
        encounters=[
            {**visit, "id": year, "start": f"{year}-03-01T00:00:00Z"}
            for year in ("2022", "2023", "2024")
        ],
        conditions=[{"patient": "p", "encounter": "2022", "code": "7"}],
        claims_transactions=[charge],
    )
    float_values = [
        value
        for row in rows_of(query(spark, data_dir))
        for value in row
        if isinstance(value, float)
    ]
    assert float_values
    assert all(map(math.isfinite, float_values))
