"""Check physical plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest

from claimtally import catalog
from claimtally.reports.models import register_views
from claimtally.sources.tables import open_tables
from tests.support import get_physical_plan, settings

QUERIES = catalog.get_all_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, as_if_large):
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "coverage_summary",
            {"id", "patient", "payer", "total_claim_cost", "payer_coverage"},
        ),
        ("charge_reconciliation", {"type", "amount", "payments"}),
        (
            "duplicate_charges",
            {"id", "type", "amount", "procedurecode", "appointmentid"},
        ),
        ("care_episodes", {"id", "start", "stop", "patient", "total_claim_cost"}),
        ("dataset_counts", set()),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert schemas
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "name",
    [
        "top_procedures_by_charges",
        "duplicate_charges",
        "recurring_procedures",
        "charge_audit_sample",
    ],
)
def test_charge_filter_is_pushed_down_to_scan(plan_of, name):
    assert "EqualTo(type,CHARGE)" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["top_procedures_by_charges", "top_conditions_by_cost"]
)
def test_top_n_avoids_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize("name", ["charge_audit_sample", "top_conditions_by_age_band"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["enrich_encounters", "by_payer", "top_conditions_by_cost", "enrollment_check"],
)
def test_hot_key_joins_are_salted(plan_of, name):
    assert re.search(r"hashpartitioning\([^)]*_salt", plan_of(name))


def test_reports_avoid_shuffling_encounters_when_few_patients_are_duplicated(
    spark, plan_of
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "hashpartitioning(patient_id" not in plan_of("by_encounter_class")


@pytest.mark.parametrize(
    "name",
    ["patient_ages", "high_cost_patients", "report_tie_out", "approx_payer_overlap"],
)
def test_totals_and_pairwise_queries_avoid_cross_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_encounter_view_filter_is_pushed_through_salted_join(
    spark, awkward_dir, as_if_large
):
    register_views(open_tables(spark, awkward_dir), table_names=())
    plan = get_physical_plan(spark.sql("SELECT * FROM enc WHERE encounter_id = 'x'"))
    assert "_salt" in plan and "EqualTo(id,x)" in plan


def test_running_balance_shuffles_regular_accounts_twice_and_checkpoints_only_large_accounts(
    plan_of,
):
    plan_tree = plan_of("patient_running_balance").split("\n\n")[0]
    regular_accounts_plan, _, large_accounts_plan = plan_tree.partition("Scan parquet")
    assert (
        regular_accounts_plan.count("Exchange") == 2
        and "ExistingRDD" not in regular_accounts_plan
    )
    assert (
        "ExistingRDD" in large_accounts_plan
        and "Scan parquet" not in large_accounts_plan
    )
