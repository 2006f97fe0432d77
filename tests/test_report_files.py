"""Tests for dashboard file publishing and custom reports, using the small synthetic export."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from claimtally import cli
from claimtally.plans.queries import publish_dashboard_files, run_custom_reports
from claimtally.plans.report_batch import SUMMARY_REPORTS, resolve_reports
from claimtally.reports.spend import REPORTS, Report
from claimtally.sinks.report_csv import publish_report_files, read_published_fields
from tests import small_export
from tests.small_export import read_report_text
from tests.support import assert_same_rows, make_df, rows_of, write_tables


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    tables = {
        name: [
            {column.lower(): value for column, value in row.items()}
            for row in csv.DictReader(text.splitlines())
        ]
        for name, text in small_export.EXPORT_FILES.items()
    }
    return write_tables(tmp_path_factory.mktemp("small"), **tables)


def read_directory_contents(directory: Path) -> dict[str, str]:
    return {file.name: file.read_bytes().decode() for file in directory.iterdir()}


def test_publish_writes_single_csv_files_and_preserves_unrelated_files(
    spark, small_dir, empty_dir, tmp_path
):
    out_dir = tmp_path / "not" / "there"
    expected = {
        f"{name}.csv": small_export.EXPECTED_REPORTS[name] for name in SUMMARY_REPORTS
    }
    publish_dashboard_files(spark, small_dir, str(out_dir))
    assert read_directory_contents(out_dir) == expected

    (out_dir / "notes.csv").write_text("mine")
    assert publish_dashboard_files(spark, empty_dir, str(out_dir)).isEmpty()
    headers = {
        name: text.splitlines(keepends=True)[0] for name, text in expected.items()
    }
    assert read_directory_contents(out_dir) == {**headers, "notes.csv": "mine"}


def test_published_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "a\nb",
        "end\r",
        ' "q", ',
        "back\\",
        '\\"',
        "#x",
        "\t",
        "é\U0001f600",
    ]
    report_df = make_df(
        spark, "text string, n long", [(text, n) for n, text in enumerate(texts)]
    ).orderBy("n")
    publish_report_files({"odd": report_df}, str(tmp_path))
    with open(tmp_path / "odd.csv", newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts
    fields_df = read_published_fields(spark, str(tmp_path), "odd").filter(
        "column_name = 'text'"
    )
    assert_same_rows(rows_of(fields_df.select("row_no", "value")), enumerate(texts, 1))


def test_report_failure_leaves_published_files_unchanged(spark, small_dir, tmp_path):
    (tmp_path / "by_payer.csv").write_text("earlier")
    failing = Report(
        lambda model: model.tables.payers.select(
            raise_error("id").cast("string").alias("id")
        )
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish_dashboard_files(
            spark,
            small_dir,
            str(tmp_path),
            {"by_payer": REPORTS["by_payer"], "bad": failing},
        )
    assert read_directory_contents(tmp_path) == {"by_payer.csv": "earlier"}


def test_publish_rejects_directory_at_target_path_and_unbounded_report(
    spark, small_dir, tmp_path
):
    (tmp_path / "by_payer.csv").mkdir()
    with pytest.raises(IsADirectoryError, match="by_payer.csv"):
        publish_dashboard_files(spark, small_dir, str(tmp_path), ["by_payer"])
    with pytest.raises(ValueError, match="high_cost_patients"):
        publish_dashboard_files(spark, small_dir, str(tmp_path), ["high_cost_patients"])


def test_sql_file_report_preserves_columns_and_row_order_and_applies_selected_rules(
    spark, small_dir, tmp_path
):
    sql_path = tmp_path / "adults.sql"
    sql_path.write_text(
        "-- Oldest first.\n"
        "WITH adults AS (SELECT * FROM patient_cost WHERE age >= 18 AND patient_id RLIKE '^p[0-9]{1}$')\n"
        "SELECT patient_id, age, total_cost AS `cost incl. tax` FROM adults ORDER BY age DESC;\n"
    )
    options = ["--only", "by_payer", "--sql", str(sql_path), "--age", "calendar_year"]
    assert cli.main(["reports", small_dir, str(tmp_path), *options]) == 0
    expected = "patient_id,age,cost incl. tax\np2,68,1000.0\np3,35,0.0\np1,18,100.5\n"
    assert read_report_text(tmp_path / "adults.csv") == expected
    assert (
        read_report_text(tmp_path / "by_payer.csv")
        == small_export.EXPECTED_REPORTS["by_payer"]
    )


def test_custom_report_is_overwritten_unless_batch_has_invalid_query(
    spark, small_dir, tmp_path
):
    def run(**reports):
        return rows_of(run_custom_reports(spark, small_dir, str(tmp_path), reports))

    by_year_sql = (
        "SELECT year, count(*) AS encounters FROM enc WHERE year = '{}' GROUP BY year"
    )
    assert run(mine=by_year_sql.format(2017)) == [("mine", "2017", 4, None)]
    assert run(mine=by_year_sql.format(2016)) == [("mine", "2016", 1, None)]
    with pytest.raises(AnalysisException):
        run(mine=by_year_sql.format(2018), wrong="SELECT nothing FROM enc")
    assert read_report_text(tmp_path / "mine.csv") == "year,encounters\n2016,1\n"


@pytest.mark.parametrize("name", ["", "../up", "/root", "_hidden", "a*"])
def test_resolve_reports_rejects_invalid_file_names(name):
    with pytest.raises(ValueError, match="cannot name"):
        resolve_reports({name: "SELECT 1"})
