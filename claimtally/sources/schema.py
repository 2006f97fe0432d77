"""Table schemas for a claims export."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# The five export tables and the columns that the reports require from each.
REQUIRED_COLUMNS = {
    "patients": ("id", "birthdate", "gender"),
    "payers": ("id", "name", "ownership"),
    "encounters": (
        "id",
        "start",
        "patient",
        "payer",
        "encounterclass",
        "total_claim_cost",
        "payer_coverage",
    ),
    "conditions": ("patient", "encounter", "code", "description"),
    "claims_transactions": ("type", "procedurecode", "amount", "payments", "notes"),
}
EXPORT_TABLES = tuple(REQUIRED_COLUMNS)

ENCOUNTER_COLUMNS = (
    "id",
    "start",
    "stop",
    "patient",
    "organization",
    "payer",
    "encounterclass",
    "total_claim_cost",
    "payer_coverage",
    "reasoncode",
)
LEDGER_COLUMNS = (
    "id",
    "claimid",
    "chargeid",
    "patientid",
    "type",
    "amount",
    "method",
    "fromdate",
    "todate",
    "procedurecode",
    "units",
    "notes",
    "payments",
    "adjustments",
    "appointmentid",
)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


_CHANGE_METADATA_SCHEMA = (
    StructType().add("change_id", "long").add("changed_at", "timestamp")
)

# Explicit schemas for the tables that are read as file streams.
STREAM_SCHEMAS = {
    "encounters": build_string_schema(ENCOUNTER_COLUMNS),
    "claims_transactions": build_string_schema(LEDGER_COLUMNS),
    "encounter_changes": StructType(
        [
            *_CHANGE_METADATA_SCHEMA,
            *build_string_schema(["change_type", *ENCOUNTER_COLUMNS]),
        ]
    ),
}


class ExportError(ValueError):
    """Raised when an export file cannot be loaded. The message includes its path."""
