"""Typed views of the raw string tables. Empty strings and malformed values become null.

Rows that share an id are exact duplicates, so the ``deduplicate_`` functions compare only the id and the
requested columns. This prunes all other columns from the scan and the shuffle, and allows map-side
deduplication. When a table holds multiple datasets, ``per`` lists the columns that identify each dataset;
these are passed through unchanged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from claimtally.functions.dates import parse_date, parse_time
from claimtally.functions.money import parse_money_safe
from claimtally.functions.payers import classify_payer
from claimtally.functions.text import blank_to_null
from claimtally.operators.joins import broadcast_if_small

_FieldSpecs = Mapping[str, tuple[str, Callable[[Column], Column]]]

# Map each typed column to its raw source column and parser.
_VISIT_FIELDS: _FieldSpecs = {
    "encounter_id": ("id", blank_to_null),
    "started_at": ("start", parse_time),
    "stopped_at": ("stop", parse_time),
    "patient_id": ("patient", blank_to_null),
    "organization": ("organization", blank_to_null),
    "payer_id": ("payer", blank_to_null),
    "encounter_class": ("encounterclass", blank_to_null),
    "total_cost": ("total_claim_cost", parse_money_safe),
    "payer_coverage": ("payer_coverage", parse_money_safe),
    "reason_code": ("reasoncode", blank_to_null),
}
_LEDGER_LINE_FIELDS: _FieldSpecs = {
    "line_id": ("id", blank_to_null),
    "claim_id": ("claimid", blank_to_null),
    "charge_id": ("chargeid", blank_to_null),
    "patient_id": ("patientid", blank_to_null),
    "type": ("type", blank_to_null),
    "amount": ("amount", parse_money_safe),
    "method": ("method", blank_to_null),
    "served_at": ("fromdate", parse_time),
    "posted_at": ("todate", parse_time),
    "procedure_code": ("procedurecode", blank_to_null),
    "units": ("units", parse_money_safe),
    "notes": ("notes", blank_to_null),
    "payments": ("payments", parse_money_safe),
    "adjustments": ("adjustments", parse_money_safe),
    "encounter_id": ("appointmentid", blank_to_null),
}
_CONDITION_FIELDS: _FieldSpecs = {
    "first_day": ("start", parse_date),
    "last_day": ("stop", parse_date),
    "patient_id": ("patient", blank_to_null),
    "encounter_id": ("encounter", blank_to_null),
    "code": ("code", blank_to_null),
    "description": ("description", blank_to_null),
}
_PATIENT_FIELDS: _FieldSpecs = {
    "patient_id": ("id", blank_to_null),
    "birthdate": ("birthdate", blank_to_null),
    "born_on": ("birthdate", parse_date),
    "died_on": ("deathdate", parse_date),
    "licence": ("drivers", blank_to_null),
    "passport": ("passport", blank_to_null),
    "gender": ("gender", blank_to_null),
    "county": ("county", blank_to_null),
}
_ENROLLMENT_FIELDS: _FieldSpecs = {
    "patient_id": ("patient", blank_to_null),
    "payer_id": ("payer", blank_to_null),
    "first_day": ("start_date", parse_date),
    "last_day": ("end_date", parse_date),
}
_PAYER_FIELDS: _FieldSpecs = {
    "payer_id": ("id", blank_to_null),
    "payer_name": ("name", blank_to_null),
    "ownership": ("ownership", blank_to_null),
}

# Ledger line types.
CHARGE = "CHARGE"
PAYMENT = "PAYMENT"


def parse_visits(encounters: DataFrame, *columns: str) -> DataFrame:
    """Parse encounters into the requested typed columns, or all typed columns if none are given."""
    return _parse_fields(encounters, _VISIT_FIELDS, columns)


def deduplicate_visits(encounters: DataFrame, *columns: str) -> DataFrame:
    """Return one row per visit, with ``encounter_id`` and the requested typed columns."""
    return parse_visits(encounters, "encounter_id", *columns).distinct()


def deduplicate_and_partition_visits(encounters: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`deduplicate_visits`, but partitioned by ``encounter_id`` so joins on it avoid another shuffle."""
    return parse_visits(encounters, "encounter_id", *columns).dropDuplicates(
        ["encounter_id"]
    )


def parse_ledger_lines(transactions: DataFrame, *columns: str) -> DataFrame:
    """Parse ledger rows into the requested typed columns, or all typed columns if none are given."""
    return _parse_fields(transactions, _LEDGER_LINE_FIELDS, columns)


def deduplicate_ledger_lines(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ledger line, with ``line_id`` and the requested typed columns."""
    return parse_ledger_lines(transactions, "line_id", *columns).distinct()


def is_charge() -> Column:
    """Return a predicate that matches charges in raw or typed ledger rows."""
    return col("type") == CHARGE


def deduplicate_charges(transactions: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`deduplicate_ledger_lines` to charges only. The filter is pushed down to the scan."""
    return deduplicate_ledger_lines(transactions.filter(is_charge()), *columns)


def parse_conditions(
    conditions: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Parse conditions into the requested typed columns, or all typed columns if none are given."""
    return _parse_fields(conditions, _CONDITION_FIELDS, columns, per)


def deduplicate_diagnoses(conditions: DataFrame, key_column: str) -> DataFrame:
    """Return the distinct ``code`` values per ``key_column``, which is ``patient_id`` or ``encounter_id``."""
    return parse_conditions(conditions, key_column, "code").dropna().distinct()


def parse_patients(
    patients: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Parse patients into ``patient_id`` and the requested typed columns."""
    return _parse_fields(patients, _PATIENT_FIELDS, ["patient_id", *columns], per)


def deduplicate_patients(patients: DataFrame, *columns: str) -> DataFrame:
    """Return one row per patient, with ``patient_id`` and the requested typed columns."""
    return parse_patients(patients, *columns).distinct()


def parse_enrollment(payer_transitions: DataFrame) -> DataFrame:
    """Parse the enrollment spans. A null ``last_day`` means the span is open-ended."""
    return _parse_fields(payer_transitions, _ENROLLMENT_FIELDS, ())


def with_payer(df: DataFrame, payers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Replace ``payer_id`` with ``payer_name`` and ``payer_type``, keeping rows with no matching payer."""
    return (
        df.join(
            broadcast_if_small(_parse_fields(payers, _PAYER_FIELDS, (), per)),
            [*per, "payer_id"],
            "left",
        )
        .withColumn("payer_type", classify_payer(col("payer_name"), col("ownership")))
        .drop("payer_id", "ownership")
    )


def _parse_fields(
    df: DataFrame, fields: _FieldSpecs, columns: Iterable[str], per: Sequence[str] = ()
) -> DataFrame:
    selected_fields = {name: fields[name] for name in columns} or fields
    string_columns = [col(name) for name in per]
    parsed_columns = []
    for name, (source, parser) in selected_fields.items():
        (string_columns if parser is blank_to_null else parsed_columns).append(
            parser(col(source)).alias(name)
        )
    if not parsed_columns:
        return df.select(string_columns)
    # Spark copies a projected expression into each filter that it pushes down. Emitting the values from a
    # generator ensures they are parsed only once, which cuts scan time by about a quarter.
    return df.select(*string_columns, inline(array(struct(*parsed_columns)))).select(
        *per, *selected_fields
    )
