"""Test batches of exports from multiple senders. All are variants of the small synthetic export, so IDs collide."""

import csv
import io
from pathlib import Path

import pytest

from claimtally import plain_sql
from claimtally.plans.queries import analyze_delivered_exports
from claimtally.sources.tables import open_tables
from tests import small_export
from tests.small_export import EXPORT_FILES, read_report_text
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    settings,
    write_tables,
)


def reformat_csv(text: str) -> str:
    output = io.StringIO()
    csv.writer(output, quoting=csv.QUOTE_ALL).writerows(
        ["extra", *row[::-1]] for row in csv.reader(text.splitlines())
    )
    return output.getvalue()


EXPORTS = {
    1: EXPORT_FILES,
    2: {
        **{name: reformat_csv(text) for name, text in EXPORT_FILES.items()},
        "readme": '"cut off',
    },
    3: {
        **EXPORT_FILES,
        "patients": EXPORT_FILES["patients"] + "p1,2000-03-01,M,\n",
        "payers": EXPORT_FILES["payers"] + "y1,Second Plan,PRIVATE\n",
        "encounters": EXPORT_FILES["encounters"]
        + "e7,2030-06-01T00:00:00Z,p3,y2,hospice,2500 USD,$5\n",
        "claims_transactions": EXPORT_FILES["claims_transactions"]
        + "".join(f"CHARGE,c{n},{n},,\n" for n in range(25)),
    },
    4: {name: text.splitlines()[0] for name, text in EXPORT_FILES.items()},
    5: {
        **{name: text for name, text in EXPORT_FILES.items() if name != "payers"},
        "conditions": EXPORT_FILES["conditions"] + "p1",
    },
}


def delivered(data_dir: Path, exports: dict[int, dict[str, str]]) -> str:
    files = [
        {"export_id": export_id, "file_name": f"{name}.csv", "body": body}
        for export_id, file_contents in exports.items()
        for name, body in file_contents.items()
    ]
    return write_tables(
        data_dir,
        export_files=[
            {"file_id": file_id, **file} for file_id, file in enumerate(files)
        ],
    )


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    data_dir = delivered(tmp_path_factory.mktemp("delivered"), EXPORTS)
    out_dir = tmp_path_factory.mktemp("senders")
    with settings(spark, LARGE_DATA_CONF):
        return (
            data_dir,
            out_dir,
            analyze_delivered_exports(spark, data_dir, str(out_dir)),
        )


def read_report_lines_for_export(
    out_dir: Path, report_name: str, export_id: int
) -> list[str]:
    lines = read_report_text(out_dir / "reports" / f"{report_name}.csv").splitlines()
    return [
        line.split(",", 1)[1]
        for line in lines
        if line.startswith(("export_id,", f"{export_id},"))
    ]


def test_metrics_are_computed_per_export(analysis):
    data_dir, _, metrics_df = analysis
    baseline_metrics = (True, 4, 6, 6, 1601, 62, 38, "inpatient", 71.4, 175.5, 85)
    assert sorted(rows_of(metrics_df)) == [
        (1, *baseline_metrics),
        (2, *baseline_metrics),
        (3, True, 5, 7, 31, 5201, 38, 62, "hospice", 62.5, 475.5, 32),
        (4, True, 0, 0, 0, *[None] * 7),
        (5, False, *[None] * 10),
    ]
    assert_matches_sql(
        metrics_df, data_dir, plain_sql.build_statement("analyze_delivered_exports")
    )


@pytest.mark.parametrize("report", small_export.EXPECTED_REPORTS)
def test_per_export_reports_match_standalone_run(analysis, report):
    for export_id in (1, 2):
        assert (
            read_report_lines_for_export(analysis[1], report, export_id)
            == small_export.EXPECTED_REPORTS[report].splitlines()
        )


def test_ages_and_top_n_rankings_are_computed_per_export(analysis):
    assert (
        read_report_lines_for_export(analysis[1], "high_cost_patients", 3)[1]
        == "p3,F,46,1,2500.0,62.48"
    )
    codes = [
        record.split(",")[0]
        for record in read_report_lines_for_export(
            analysis[1], "top_procedures_by_charges", 3
        )[1:]
    ]
    assert codes == ["007", *(f"c{n}" for n in range(24, 5, -1))]


def test_invalid_export_is_quarantined_in_full(spark, analysis):
    rejected_df = open_tables(spark, str(analysis[1]))["rejected_exports"]
    file_errors = [("conditions.csv", "bad_row"), ("payers.csv", "missing_file")]
    expected = [
        (5, f"{name}.csv", body, file_errors) for name, body in EXPORTS[5].items()
    ]
    assert_same_rows(
        rows_of(rejected_df.select("export_id", "file_name", "body", "faulty_files")),
        expected,
    )
    for df in open_tables(spark, str(analysis[1] / "tables")).export().values():
        assert set(rows_of(df.select("export_id"))) == {(1,), (2,), (3,)}


def test_rerun_leaves_no_stale_output(spark, tmp_path):
    out_dir = tmp_path / "out"
    analyze_delivered_exports(
        spark, delivered(tmp_path / "first", EXPORTS), str(out_dir)
    )
    assert (
        analyze_delivered_exports(
            spark, delivered(tmp_path / "second", {5: EXPORT_FILES}), str(out_dir)
        ).count()
        == 1
    )
    assert open_tables(spark, str(out_dir))["rejected_exports"].isEmpty()
    assert (
        rows_of(open_tables(spark, str(out_dir / "tables")).payers.select("export_id"))
        == [(5,)] * 4
    )
    for report_name, text in small_export.EXPECTED_REPORTS.items():
        assert read_report_text(out_dir / "reports" / f"{report_name}.csv").count(
            "\n"
        ) == text.count("\n")
