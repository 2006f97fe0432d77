"""Test the state of table sinks after commits, replays and interrupted writes."""

from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from claimtally.quality.queries import quarantine_encounters
from claimtally.sinks import upsert_table
from claimtally.sinks.append_table import AppendOnceTable
from claimtally.sinks.report_csv import write_report_csv
from claimtally.sinks.upsert_table import NO_VERSION, UpsertTable
from claimtally.sources.files import glob
from claimtally.sources.queries import load_export_ledgers, validate_exports
from claimtally.sources.tables import open_tables
from tests.small_export import read_report_text
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of

SCHEMA = "key string, value long"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["key"],
        ["key"],
        compact_after=3,
    )


def test_report_csv_avoids_scientific_notation(spark, tmp_path):
    rows = [
        (16302592.0, Decimal("9999999999999999")),
        (-0.0, Decimal("3.20")),
        (1e-7, None),
    ]
    write_report_csv(
        make_df(spark, "a double, b decimal(28,2)", rows),
        str(tmp_path),
        "r",
        single_file=True,
    )
    assert (
        read_report_text(tmp_path / "r.csv")
        == "a,b\n16302592.0,9999999999999999.0\n0.0,3.2\n0.0000001,\n"
    )


def test_upsert_replaces_rows_for_matching_keys_and_deletes_cleared_keys(spark, table):
    assert (table.version(), rows_of(table.read())) == (NO_VERSION, [])
    initial_rows = [("007", 1), ("a/b", 2), ("a/b", 3), (None, 4), ("gone", 5)]
    table.replace(make_df(spark, SCHEMA, initial_rows), 0)
    delete_keys_df = make_df(spark, "key string", [("gone",), ("a/b",)])
    table.upsert(
        make_df(spark, SCHEMA, [("a/b", 6), (None, 7), ("new", 8)]),
        1,
        clear=delete_keys_df,
    )

    assert_same_rows(
        rows_of(table.read()), [("007", 1), ("a/b", 6), (None, 7), ("new", 8)]
    )
    assert_same_rows(rows_of(table.read(version=0)), initial_rows)
    assert_same_rows(
        rows_of(table.rows_written_since(0)), [("a/b", 6), (None, 7), ("new", 8)]
    )


def test_missing_version_raises_instead_of_returning_empty_table(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), 5)
    for read_fn in (table.read, table.keys_changed_since, table.rows_written_since):
        with pytest.raises(LookupError, match="version 4"):
            read_fn(4)


def test_replayed_version_is_noop(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), 5)
    table.upsert(make_df(spark, SCHEMA, [("a", 2)]), 5)
    table.replace(make_df(spark, SCHEMA, [("a", 3)]), 4)
    assert rows_of(table.read()) == [("a", 1)]


def test_incomplete_commit_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), 0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            make_df(spark, SCHEMA, [("a", 2)]).withColumn(
                "value", raise_error("lost").cast("long")
            ),
            1,
        )
    no_marker_writer = make_df(spark, SCHEMA, [("a", 3)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "0000000001-snapshot-0"))
    assert rows_of(table.read()) == [("a", 1)]

    table.upsert(make_df(spark, SCHEMA, [("a", 4)]), 1)
    assert rows_of(table.read()) == [("a", 4)]


def test_compaction_preserves_rows_and_history(spark, table):
    for version in range(4):
        table.upsert(
            make_df(spark, SCHEMA, [("same", version), (f"k{version}", version)]),
            version,
        )
    assert_same_rows(
        rows_of(table.read()), [("same", 3), *((f"k{n}", n) for n in range(4))]
    )
    assert set(rows_of(table.keys_changed_since(1))) == {("same",), ("k2",), ("k3",)}
    superseded_dirs = [path.rpartition("/")[2] for path in table.superseded()]
    assert len(superseded_dirs) == 3
    assert not any(
        name in file for name in superseded_dirs for file in table.read().inputFiles()
    )


def test_commit_listing_cost_does_not_grow_with_version_count(
    spark, table, monkeypatch
):
    listed_paths = []

    def commit_and_count_listed_markers(prior_versions):
        for version in prior_versions:
            snapshot_dir = Path(table._new_folder(version, "snapshot"))
            snapshot_dir.mkdir(parents=True)
            (snapshot_dir / "_SUCCESS").touch()
        listed_paths.clear()
        table.upsert(
            make_df(spark, SCHEMA, [("a", prior_versions.stop)]), table.version() + 1
        )
        assert (table.version(), rows_of(table.read())) == (
            prior_versions.stop,
            [("a", prior_versions.stop)],
        )
        return sum(path.endswith("_SUCCESS") for path in listed_paths)

    monkeypatch.setattr(
        upsert_table,
        "glob",
        lambda *args: listed_paths.extend(paths := glob(*args)) or paths,
    )
    assert commit_and_count_listed_markers(
        range(25)
    ) == commit_and_count_listed_markers(range(26, 3025))
    assert len(listed_paths) < 100


def test_append_deduplicates_within_and_across_batches(spark, tmp_path):
    schema = "key string, month string"
    table = AppendOnceTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], "month"
    )
    first_batch = [("a", "2020-01"), ("a", "2020-01"), ("b", None)]
    second_batch = [("b", None), ("c", "2020-02")]
    for rows in (first_batch, second_batch, first_batch):
        assert table.append(make_df(spark, schema, rows)) == {
            month for _, month in rows
        }
    assert_same_rows(rows_of(table.read()), set(first_batch + second_batch))
    assert all(
        "month=2020-02" in file
        for file in table.read(["2020-02", "2020-03"]).inputFiles()
    )


def test_first_append_does_not_cache_input_or_rescan_for_partition_values(
    spark, tmp_path, monkeypatch
):
    schema = "key string, month string"
    table = AppendOnceTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], "month"
    )
    df = make_df(spark, schema, [("a", "2020-01")])
    original_write = AppendOnceTable._write

    def assert_uncached_and_write(self, new_rows):
        assert "InMemoryTableScan" not in get_physical_plan(new_rows)
        original_write(self, new_rows)

    monkeypatch.setattr(AppendOnceTable, "_write", assert_uncached_and_write)
    with mock.patch.object(
        type(df), "collect", side_effect=AssertionError("a second pass")
    ):
        assert table.append(df) == {"2020-01"}


@pytest.mark.parametrize(
    ("period_type", "one", "other"), [("string", "0007", "2020/01"), ("int", -3, 0)]
)
def test_first_append_handles_null_keys_duplicates_and_any_partition_value(
    spark, tmp_path, period_type, one, other
):
    schema = f"key string, note string, period {period_type}"
    table = AppendOnceTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], "period"
    )
    assert table.append(make_df(spark, schema, [])) == set()

    rows = [
        ("a", "x", one),
        ("a", "y", one),
        ("", "", other),
        (None, "x", one),
        (None, None, None),
    ]
    assert table.append(make_df(spark, schema, rows * 2)) == {one, other, None}
    assert table.append(make_df(spark, schema, rows[:1])) == {one}
    assert_same_rows(rows_of(table.read()), rows)


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    schema = "key string, month string"
    df = make_df(spark, schema, [("a", "2020-01")])
    df.write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"), partitionBy="month"
    )

    table = AppendOnceTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], "month"
    )
    table.append(df)
    assert rows_of(table.read()) == [("a", "2020-01")]


def test_every_encounter_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        quarantine_encounters(spark, awkward_dir, str(tmp_path))
    output_tables = open_tables(spark, str(tmp_path))
    clean_df = output_tables["clean_encounters"]
    quarantined_df = output_tables["quarantined_encounters"]
    raw_df = open_tables(spark, awkward_dir).encounters.distinct()

    assert_same_rows(
        rows_of(clean_df.select("encounter_id").union(quarantined_df.select("id"))),
        rows_of(raw_df.select("id")),
    )
    assert set(rows_of(quarantined_df.drop("reasons"))) < set(rows_of(raw_df))
    assert {("started_at", "timestamp"), ("total_cost", "decimal(18,2)")} < set(
        clean_df.dtypes
    )


def test_invalid_ledger_files_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    load_export_ledgers(spark, awkward_dir, str(tmp_path))
    rejected_rows = rows_of(
        open_tables(spark, str(tmp_path))["rejected_ledger_files"].select(
            "export_id", "reason"
        )
    )
    invalid_df = validate_exports(spark, awkward_dir).filter(
        (col("table_name") == "claims_transactions")
        & ~col("status").isin("ok", "missing_file")
    )
    assert rejected_rows
    assert_same_rows(rejected_rows, rows_of(invalid_df.select("export_id", "status")))
