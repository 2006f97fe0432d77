"""End-to-end pipeline tests that read and write files."""

import csv
import io
import os
import re
import uuid
from pathlib import Path

import pytest

from claimtally import catalog, cli
from claimtally.operators import lineage
from claimtally.plans import queries
from claimtally.plans.refresh import load_tables, refresh
from claimtally.plans.warehouse import refresh_warehouse
from claimtally.quality.profile import audit_columns
from claimtally.reports import models
from claimtally.reports.spend import REPORTS, Report
from claimtally.sinks import tables as table_sinks
from claimtally.sinks.report_csv import write_csv
from claimtally.sources.schema import ExportError
from claimtally.sources.tables import open_tables
from tests import small_export
from tests.small_export import EXPORT_FILES, read_report_text, write_export
from tests.support import assert_same_rows, get_physical_plan, rows_of
from tests.test_functions import AMOUNT_CASES

EXPECTED_FINDINGS = [
    ("dataset_counts", "patients", None, 4),
    ("dataset_counts", "encounters", None, 6),
    ("dataset_counts", "claim_transactions", None, 6),
    ("coverage_summary", "total_cost", None, 1601),
    ("coverage_summary", "payer_covered", None, 990),
    ("coverage_summary", "pct_payer", None, 62),
    ("coverage_summary", "pct_patient", None, 38),
    ("top_sites_of_care", "total_cost", "inpatient", 1000),
    ("top_sites_of_care", "total_cost", "ambulatory", 301),
    ("top_sites_of_care", "total_cost", "emergency", 300),
    ("top_sites_of_care", "pct_of_total_cost", "inpatient", 62.5),
    ("top_sites_of_care", "pct_of_total_cost", "ambulatory", 18.8),
    ("top_sites_of_care", "pct_of_total_cost", "emergency", 18.7),
    ("cost_concentration", "patients", None, 4),
    ("cost_concentration", "cohort_patients", None, 1),
    ("cost_concentration", "pct_of_patients", None, 25),
    ("cost_concentration", "pct_of_total_cost", None, 71.4),
    ("charge_reconciliation", "charge_lines", None, 4),
    ("charge_reconciliation", "total_charged", None, 175.5),
    ("charge_reconciliation", "total_paid", None, 150),
    ("charge_reconciliation", "pct_paid", None, 85),
]


def read_written_reports(out_dir):
    return {
        name: read_report_text(out_dir / "reports" / f"{name}.csv") for name in REPORTS
    }


@pytest.fixture
def database():
    return f"claims_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def awkward_export(spark, awkward_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("export"))
    for name, df in open_tables(spark, awkward_dir).export().items():
        write_csv(df.repartition(2), export_dir, name)
    return export_dir


def test_refresh_produces_expected_reports_and_findings(spark, tmp_path):
    result = refresh(spark, write_export(tmp_path / "export"), str(tmp_path / "out"))

    assert read_written_reports(tmp_path / "out") == small_export.EXPECTED_REPORTS
    assert_same_rows(rows_of(result.findings), EXPECTED_FINDINGS)
    assert result.row_counts == {
        name: text.count("\n") - 1 for name, text in EXPORT_FILES.items()
    }
    assert spark.table("enc").columns == list(models.ENC_COLUMNS)
    assert rows_of(spark.sql("SELECT sum(encounters) FROM patient_cost")) == [(5,)]
    assert rows_of(spark.sql("SELECT home_county FROM patients WHERE id = 'p4'")) == [
        (" South",)
    ]


def test_refresh_leaves_no_stale_output_from_previous_or_failed_runs(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    old_csv = (
        EXPORT_FILES["encounters"]
        + "e7,2019-01-01T00:00:00Z,p3,y1,hospice,12.50 USD,1\n"
    )
    refresh(spark, write_export(tmp_path / "older", encounters=old_csv), out_dir)
    assert (
        "hospice,1,13.0" in read_written_reports(tmp_path / "out")["by_encounter_class"]
    )
    report_files = set((tmp_path / "out" / "reports").rglob("*"))

    with pytest.raises(Exception, match="conditions.csv"):
        refresh(
            spark,
            write_export(
                tmp_path / "broken", conditions=EXPORT_FILES["conditions"] + "p1,e1\n"
            ),
            out_dir,
        )

    refresh(
        spark,
        write_export(
            tmp_path / "reversed",
            **{n: reverse_rows_and_columns(t) for n, t in EXPORT_FILES.items()},
        ),
        out_dir,
    )
    assert set((tmp_path / "out" / "reports").rglob("*")) == report_files
    assert read_written_reports(tmp_path / "out") == small_export.EXPECTED_REPORTS


def reverse_rows_and_columns(text):
    """Return the CSV text with its data rows and columns reversed, using CRLF line endings."""
    header, *records = csv.reader(io.StringIO(text))
    output = io.StringIO()
    csv.writer(output).writerows(row[::-1] for row in [header, *records[::-1]])
    return output.getvalue()


@pytest.mark.parametrize(
    ("payers", "message"),
    [
        (None, "payers.csv is missing"),
        ("", "payers.csv has no header"),
        ("Id,NAME\n", "payers.csv lacks .* ownership"),
    ],
)
def test_incomplete_export_aborts_load(spark, tmp_path, payers, message):
    with pytest.raises(ExportError, match=message):
        load_tables(
            spark,
            write_export(tmp_path / "export", payers=payers),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_unclosed_quote_in_last_column_aborts_load(spark, tmp_path):
    ledger_csv = (
        'type,procedurecode,amount,payments,notes\nCHARGE,1,1,0,"open\n'
        + "CHARGE,1,1,0,sound\n" * 1000
    )
    with pytest.raises(ExportError, match="claims_transactions.csv has a quote"):
        load_tables(
            spark,
            write_export(tmp_path / "export", claims_transactions=ledger_csv),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_load_tables_preserves_source_data(
    spark, awkward_dir, awkward_export, tmp_path
):
    loaded_tables = load_tables(spark, awkward_export, str(tmp_path)).export()
    source_tables = open_tables(spark, awkward_dir).export()
    assert_same_rows(
        rows_of(audit_columns(loaded_tables)), rows_of(audit_columns(source_tables))
    )
    for name in source_tables:
        assert_same_rows(
            rows_of(loaded_tables[name]), rows_of(source_tables[name].replace("", None))
        )


def test_warehouse_has_typed_tables_and_calendar_year_ages(spark, tmp_path, database):
    reports = refresh_warehouse(spark, write_export(tmp_path / "export"), database)

    dtypes = dict(spark.table(f"{database}.encounters").dtypes)
    assert (dtypes["start"], dtypes["total_claim_cost"]) == (
        "timestamp",
        "decimal(6,2)",
    )
    assert rows_of(
        spark.sql(f"SELECT year FROM {database}.enc WHERE encounter_id = 'e4'")
    ) == [("2016",)]
    expected = [
        ("18-34", "F", 1, 101, 101),
        ("35-49", "F", 1, 0, 0),
        ("65+", "M", 2, 1300, 650),
    ]
    assert_same_rows(rows_of(reports["cost_by_age_sex"]), expected)
    assert {
        row.procedure_code for row in reports["top_procedures_by_charges"].collect()
    } == {"007", "900"}


def test_warehouse_overwrites_existing_tables_and_matches_dataframe_models(
    spark, awkward_dir, awkward_export, tmp_path, database
):
    location = str(tmp_path / "database")
    spark.range(1).write.parquet(f"{location}/encounters")
    refresh_warehouse(spark, write_export(tmp_path / "export"), database, location)
    reports = refresh_warehouse(spark, awkward_export, database, location)

    tables = open_tables(spark, awkward_dir)
    model = models.ClaimsModel(tables, age="calendar_year", shared=True)
    enriched_df = models.enrich_encounters(
        tables.encounters, tables.payers, tables.patients
    )
    assert_same_rows(rows_of(spark.table(f"{database}.enc")), rows_of(enriched_df))
    assert_same_rows(
        rows_of(spark.table(f"{database}.patient_cost")), rows_of(model.patient_cost)
    )
    for name, report in REPORTS.items():
        assert_same_rows(rows_of(reports[name]), rows_of(report.build(model)))


def test_warehouse_parses_amounts_strictly_and_salts_hot_patient_key(
    spark, as_if_large, tmp_path, database
):
    amount_cases = dict(enumerate(AMOUNT_CASES * 10))
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(
        (f"e{n}", "", "p1", "", "", text, text)
        for n, (text, _, _) in amount_cases.items()
    )
    header = "id,start,patient,payer,encounterclass,total_claim_cost,payer_coverage\r\n"
    refresh_warehouse(
        spark,
        write_export(tmp_path / "export", encounters=header + csv_buffer.getvalue()),
        database,
    )

    result_df = spark.table(f"{database}.enc").select(
        "encounter_id", "total_cost", "payer_coverage"
    )
    assert_same_rows(
        rows_of(result_df),
        [(f"e{n}", strict, strict) for n, (_, strict, _) in amount_cases.items()],
    )
    plan = get_physical_plan(result_df.filter("encounter_id = 'e1'"))
    assert (
        re.search(r"hashpartitioning\(patient[^)]*salt", plan)
        and "EqualTo(id,e1)" in plan
    )


@pytest.mark.parametrize("location", [None, "/data/claims", "file:///data/claims"])
def test_cluster_rejects_database_on_local_disk(spark, monkeypatch, database, location):
    monkeypatch.setattr(table_sinks, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="not shared"):
        table_sinks.create_database(spark, database, location)
    assert not spark.catalog.databaseExists(database)


def test_cluster_accepts_database_in_mounted_shared_dir(
    spark, monkeypatch, tmp_path, database
):
    export_dir = write_export(tmp_path / "export")
    location = lineage.new_checkpoint_path(spark, "ware house")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    expected = [
        ("18-34", "F", 1, 101, 101),
        ("35-49", "F", 1, 0, 0),
        ("65+", "M", 2, 1300, 650),
    ]
    for _ in range(2):
        assert_same_rows(
            rows_of(
                refresh_warehouse(spark, export_dir, database, location)[
                    "cost_by_age_sex"
                ]
            ),
            expected,
        )


@pytest.mark.parametrize("ending", ["-other/claims", "/../claims"])
def test_cluster_rejects_database_outside_shared_dir(
    spark, monkeypatch, database, ending
):
    location = lineage.shared_folder(spark) + ending
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="not shared"):
        table_sinks.create_database(spark, database, location)


def test_warehouse_stores_single_compressed_copy_of_export(
    spark, monkeypatch, tmp_path, database
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(lineage, "shared_folder", lambda _: str(shared_dir))
    refresh_warehouse(
        spark,
        write_export(shared_dir / "export"),
        database,
        str(shared_dir / "database"),
    )

    parquet_dirs = {file.parent for file in shared_dir.rglob("*.parquet")}
    ledger_dirs = [
        path
        for path in parquet_dirs
        if "procedurecode" in spark.read.parquet(str(path)).columns
    ]
    assert ledger_dirs == [shared_dir / "database" / "claims_transactions"]
    assert {file.suffixes[-2] for file in ledger_dirs[0].glob("*.parquet")} == {".zstd"}
    assert {file.stem for file in (shared_dir / "export").iterdir()} == set(
        EXPORT_FILES
    )


def test_wrong_field_count_leaves_no_database_or_staged_data(
    spark, monkeypatch, tmp_path, database
):
    monkeypatch.setattr(lineage, "shared_folder", lambda _: str(tmp_path / "shared"))
    # Append a synthetic row with too few fields.
    export_dir = write_export(
        tmp_path / "export", payers=EXPORT_FILES["payers"] + "y9\n"
    )
    with pytest.raises(Exception, match="payers.csv"):
        refresh_warehouse(spark, export_dir, database)
    assert not spark.catalog.databaseExists(database)
    assert not list((tmp_path / "shared").rglob("_SUCCESS"))


def test_report_batch_accepts_custom_reports(spark, tmp_path):
    load_tables(spark, write_export(tmp_path / "export"), str(tmp_path))
    report = Report(
        lambda model: model.patient_cost.filter("gender = 'M'").select(
            "gender", "encounters", "total_cost"
        )
    )
    manifest_df = queries.run_report_batch(
        spark, str(tmp_path), str(tmp_path / "out"), {"men": report}
    )
    assert rows_of(manifest_df.drop("max_cost")) == [
        ("men", "gender,encounters,total_cost", 2)
    ]


def test_reports_command_matches_refresh_with_lenient_amount_parsing(spark, tmp_path):
    dirty_csv = (
        EXPORT_FILES["encounters"]
        + "e7,2019-01-01T00:00:00Z,p3,y1,hospice,12.50 USD,1\n"
    )
    export_dir = write_export(tmp_path / "export", encounters=dirty_csv)
    refresh_dir = tmp_path / "first"
    batch_dir = tmp_path / "second"
    options = ["--money", "lenient", "--age", "calendar_year"]
    assert (
        cli.main(["refresh", export_dir, str(refresh_dir), "--no-multiline", *options])
        == 0
    )
    assert (
        cli.main(
            [
                "reports",
                str(refresh_dir / "tables"),
                str(batch_dir / "reports"),
                *options,
            ]
        )
        == 0
    )
    assert read_written_reports(refresh_dir) == read_written_reports(batch_dir)


def test_report_batch_runs_without_ledger_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for name in ("patients", "payers", "encounters", "conditions"):
        os.symlink(Path(awkward_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    manifests = [
        rows_of(queries.run_report_batch(spark, str(tmp_path), str(tmp_path / "out")))
        for _ in range(2)
    ]
    assert len(manifests[0]) == 5
    assert_same_rows(*manifests)


def test_report_batch_rejects_unknown_names(spark, awkward_dir):
    with pytest.raises(ValueError, match="by_planet"):
        queries.run_report_batch(spark, awkward_dir, reports=["by_payer", "by_planet"])


def test_patient_report_is_sorted_across_part_files(
    spark, awkward_dir, as_if_large, tmp_path
):
    numbered_rows = (
        queries.write_patient_report(spark, awkward_dir, str(tmp_path))
        .orderBy("row_no")
        .collect()
    )
    report_dir = tmp_path / "high_cost_patients.csv"
    records = list(csv.DictReader(io.StringIO(read_report_text(report_dir))))

    assert len(list(report_dir.glob("part-*"))) > 1
    assert records == sorted(
        records, key=lambda record: (-float(record["total_cost"]), record["patient_id"])
    )
    assert [row.patient_id for row in numbered_rows] == [
        record["patient_id"] for record in records
    ]


def test_cli_loads_and_queries_export(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    assert cli.main(["load", write_export(tmp_path / "export"), data_dir]) == 0
    assert cli.main(["query", "by_payer", data_dir, "--csv-dir", str(out_dir)]) == 0
    assert (
        cli.main(["reports", data_dir, str(out_dir), "--only", "cost_by_age_sex"]) == 0
    )
    for name in ("by_payer", "cost_by_age_sex"):
        assert (
            read_report_text(out_dir / f"{name}.csv")
            == small_export.EXPECTED_REPORTS[name]
        )


def test_cli_reports_missing_file_by_name(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "refresh",
                write_export(tmp_path / "export", patients=None),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "patients.csv is missing" in capsys.readouterr().err
    assert cli.main(["query", "readmissions", str(tmp_path)]) == 1
    assert "encounters.parquet is missing" in capsys.readouterr().err


def test_cli_rejects_out_dir_for_query_that_writes_no_files(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "by_payer", "data", "--out-dir", "out"])
    assert "--csv-dir" in capsys.readouterr().err


def test_cli_lists_all_queries(capsys):
    assert cli.main(["list"]) == 0
    assert set(catalog.get_all_queries()) <= set(capsys.readouterr().out.split())
