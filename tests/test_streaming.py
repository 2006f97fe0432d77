"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimtally import plain_sql
from claimtally.sinks.append_table import AppendOnceTable
from claimtally.sinks.upsert_table import UpsertTable
from claimtally.streaming import queries
from claimtally.streaming.ledger import DailyReconciliation
from claimtally.streaming.runtime import read_table_stream
from tests.support import SCHEMAS, assert_matches_sql, make_raw_table, rows_of

SOURCE_TABLES = {
    queries.stream_ledger_ingest: "claims_transactions",
    queries.stream_charge_reconciliation: "claims_transactions",
    queries.stream_charge_payments: "claims_transactions",
    queries.stream_payer_spend: "encounters",
    queries.stream_high_cost_alerts: "encounters",
    queries.stream_encounter_upserts: "encounter_changes",
}


def write_input_file(data_dir, table_name, rows):
    """Atomically add a Parquet file to a table's directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, data_dir / "in-transit")
    return (data_dir / "in-transit").rename(path)


def fail_after_next_write(patch):
    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        return write_then_fail

    patch.setattr(UpsertTable, "_write", inject_failure(UpsertTable._write))
    patch.setattr(AppendOnceTable, "append", inject_failure(AppendOnceTable.append))


@pytest.mark.parametrize("query", SOURCE_TABLES)
def test_matches_sql_after_late_duplicate_and_replayed_batches(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    table_name = SOURCE_TABLES[query]
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
    batch_size = len(rows) // 3
    write_input_file(data_dir, table_name, rows[:batch_size])
    for other_table in SCHEMAS.keys() - {table_name}:
        os.symlink(
            Path(awkward_dir, f"{other_table}.parquet"),
            data_dir / f"{other_table}.parquet",
        )
    query(spark, str(data_dir), out_dir)

    write_input_file(data_dir, table_name, rows[batch_size : 2 * batch_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_next_write(patch)
        query(spark, str(data_dir), out_dir)

    seconds_per_year = 365 * 86_400
    last_file = write_input_file(data_dir, table_name, rows[2 * batch_size :])
    os.utime(last_file, (last_file.stat().st_mtime - seconds_per_year,) * 2)
    assert_matches_sql(
        query(spark, str(data_dir), out_dir),
        awkward_dir,
        plain_sql.build_statement(query.__name__),
    )


def test_late_visits_update_and_retract_alert(spark, tmp_path):
    def ingest_and_get_alerts(day, cost):
        visit = {
            "id": day,
            "patient": "p",
            "start": f"2024-{day}T23:00:00Z",
            "total_claim_cost": cost,
        }
        write_input_file(tmp_path, "encounters", make_raw_table("encounters", [visit]))
        alerts = queries.stream_high_cost_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [
            (f"{row.alert_day:%m-%d}", row.cost_at_alert, row.year_cost)
            for row in alerts.collect()
        ]

    assert ingest_and_get_alerts("06-01", "25000") == [("06-01", 25_000, 25_000)]
    assert ingest_and_get_alerts("03-01", "30000") == [("03-01", 30_000, 55_000)]
    assert ingest_and_get_alerts("12-31", "-50000") == [("03-01", 30_000, 5_000)]
    assert ingest_and_get_alerts("01-01", "-30000.01") == []


def test_alerts_batch_reads_only_affected_buckets(spark, tmp_path):
    def ingest_visits(*patient_ids):
        visit = {"start": "2024-06-01T00:00:00Z", "total_claim_cost": "30000"}
        visits = [
            {**visit, "id": uuid.uuid4().hex, "patient": patient_id}
            for patient_id in patient_ids
        ]
        write_input_file(tmp_path, "encounters", make_raw_table("encounters", visits))
        return queries.stream_high_cost_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    ingest_visits("p0")
    (p0_bucket,) = {bucket_dir.name for bucket_dir in tmp_path.rglob("bucket=*")}
    ingest_visits(*(f"p{i}" for i in range(1, 20)))
    backups = {
        file: file.read_bytes()
        for file in tmp_path.rglob("bucket=*/part-*")
        if file.parent.name != p0_bucket
    }
    assert len(backups) > 10
    for file in backups:
        file.write_bytes(b"made unreadable for the test")
    ingest_visits("p0")
    for file, content in backups.items():
        file.write_bytes(content)
    assert sorted(row.year_cost for row in ingest_visits().collect()) == [
        30_000
    ] * 19 + [60_000]


def test_payment_joins_late_arriving_charge_within_window(spark, tmp_path):
    def ingest_and_get_matches(*lines):
        rows = [
            {"id": line_id, "type": line_type, "todate": ts, "chargeid": "1"}
            for line_id, line_type, ts in lines
        ]
        write_input_file(
            tmp_path, "claims_transactions", make_raw_table("claims_transactions", rows)
        )
        matches = queries.stream_charge_payments(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows_of(matches.select("payment_line_id", "lag_seconds"))

    assert not ingest_and_get_matches(
        ("too early", "PAYMENT", "2023-12-31T23:59:59Z"),
        ("just in time", "PAYMENT", "2024-03-01T00:00:00Z"),
        ("too late", "PAYMENT", "2024-03-01T00:00:01Z"),
    )
    assert ingest_and_get_matches(("charge", "CHARGE", "2024-01-01T00:00:00Z")) == [
        ("just in time", 60 * 86_400)
    ]


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="claims_transactions.parquet"):
        queries.stream_ledger_ingest(spark, str(tmp_path))


def test_running_stream_updates_output_table(spark, tmp_path):
    payment = make_raw_table(
        "claims_transactions", [{"id": "a", "type": "PAYMENT", "payments": "2.50"}]
    )
    write_input_file(tmp_path, "claims_transactions", payment)
    job = DailyReconciliation(spark, str(tmp_path / "out"))
    stream = job.start(
        read_table_stream(spark, str(tmp_path), job.source_table),
        interval="100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        assert rows_of(job.read()) == [(None, 0, 0, 2.5)]
        write_input_file(tmp_path, "claims_transactions", payment)
        stream.processAllAvailable()
        assert rows_of(job.read()) == [(None, 0, 0, 5)]
    finally:
        stream.stop()
