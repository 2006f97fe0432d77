"""Jobs that validate and load the delivered files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.operators.lineage import materialize, new_checkpoint_path
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources import deliveries
from claimtally.sources.tables import open_tables


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanitized column names for each delivered file's header, flagging name collisions."""
    return deliveries.parse_header_fields(open_tables(spark, data_dir).export_files)


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered export has all five files, with the required columns and well-formed rows."""
    return deliveries.validate_exports(open_tables(spark, data_dir).export_files)


def load_export_ledgers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the records of all valid ledger files into one table, and quarantine the invalid files."""
    out_dir = out_dir or new_checkpoint_path(spark, "export-ledgers")
    export_files = open_tables(spark, data_dir).export_files
    inspected = materialize(
        deliveries.inspect_files(export_files, ["claims_transactions"])
    )
    write_parquet_table(
        deliveries.get_rejected_files(inspected), out_dir, "rejected_ledger_files"
    )
    return write_parquet_table(
        deliveries.parse_accepted_records(inspected, "claims_transactions"),
        out_dir,
        "ledger_records",
    )
