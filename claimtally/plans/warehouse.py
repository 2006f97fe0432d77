"""Publish an export to a catalog database for SQL analysts.

Table schemas are inferred. The ``enc`` and ``patient_cost`` views are persisted in the catalog, so they
are defined in SQL here. They use strict amount parsing and calendar-year ages.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.money import safe_money_sql
from claimtally.functions.payers import (
    GOVERNMENT,
    PRIVATE,
    PUBLIC_OWNERSHIP,
    SELF_PAY_NAME,
    UNINSURED,
)
from claimtally.functions.text import quoted
from claimtally.operators.joins import HotKeys
from claimtally.operators.lineage import (
    materialize,
    materialize_as_table,
    temporary_tables,
)
from claimtally.operators.parallel import run_in_parallel
from claimtally.reports.models import ClaimsModel
from claimtally.reports.spend import REPORTS
from claimtally.sinks.tables import create_database, replace_table
from claimtally.sources.csv_files import load_dataset
from claimtally.sources.schema import EXPORT_TABLES, REQUIRED_COLUMNS
from claimtally.sources.tables import ClaimsTables

_ENC_VIEW_SQL = """
    WITH visits AS (
        SELECT *, {total_cost} AS cost, {payer_coverage} AS covered, pmod(hash(id), {visit_salts}) AS salt
        FROM ({encounters})
    ),
    people AS (SELECT *, explode(sequence(0, {patient_salts} - 1)) AS salt FROM ({patients}))
    SELECT
        visits.id AS encounter_id,
        visits.patient AS patient_id,
        left(visits.start, 4) AS year,
        visits.encounterclass AS encounter_class,
        visits.cost AS total_cost,
        visits.covered AS payer_coverage,
        visits.cost - visits.covered AS patient_resp,
        plans.name AS payer_name,
        {payer_type} AS payer_type,
        people.gender,
        people.birthdate
    FROM visits
    LEFT JOIN people ON people.id = visits.patient AND people.salt = visits.salt
    LEFT JOIN ({payers}) AS plans ON plans.id = visits.payer
"""

_PATIENT_COST_VIEW_SQL = """
    WITH visits AS ({encounters}),
    people AS (SELECT id, gender, birthdate, count(*) AS copies FROM ({patients}) GROUP BY ALL),
    totals AS (SELECT patient AS id, count(*) AS visits, sum({total_cost}) AS cost FROM visits GROUP BY patient)
    SELECT
        id AS patient_id,
        gender,
        (SELECT try_cast(left(max(start), 4) AS bigint) FROM visits)
            - try_cast(left(birthdate, 4) AS bigint) AS age,
        copies * coalesce(totals.visits, 0) AS encounters,
        copies * coalesce(totals.cost, 0) AS total_cost
    FROM people
    LEFT JOIN totals USING (id)
"""

_PAYER_TYPE_SQL = (
    f"if(plans.name = '{SELF_PAY_NAME}', '{UNINSURED}',"
    f" if(plans.ownership = '{PUBLIC_OWNERSHIP}', '{GOVERNMENT}', '{PRIVATE}'))"
)

_UNREPORTED_COLUMNS = ("patient_id", "year", "gender", "birthdate")


class PublishedModel(ClaimsModel):
    """Claims model backed by a database's published views, each materialized once for all reports."""

    def __init__(self, spark: SparkSession, database: str):
        tables = ClaimsTables(
            lambda name: spark.sql(_select_as_strings_sql(spark, database, name))
        )
        super().__init__(tables, money="safe", age="calendar_year", shared=True)
        self._spark = spark
        self._database = quoted(database)

    @cached_property
    def enc(self) -> DataFrame:
        return materialize_as_table(
            self._spark.table(f"{self._database}.enc").drop(*_UNREPORTED_COLUMNS)
        )

    @cached_property
    def patient_cost(self) -> DataFrame:
        return materialize(self._spark.table(f"{self._database}.patient_cost"))


def refresh_warehouse(
    spark: SparkSession,
    export_dir: str,
    database: str,
    location: str | None = None,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Replace the five source tables, two views and six report tables in ``database``; return the reports.

    Stops at the first failure. Rerun to complete a partial refresh.
    """
    with temporary_tables(spark) as store:
        export_tables = load_dataset(
            spark, export_dir, infer=True, multiline=multiline, store=store
        )
        create_database(spark, database, location)
        run_in_parallel(
            spark,
            EXPORT_TABLES,
            lambda name: replace_table(export_tables[name], name, database),
        )
    create_views(spark, database)

    model = PublishedModel(spark, database)
    reports = {name: report.build(model) for name, report in REPORTS.items()}
    return run_in_parallel(
        spark, reports, lambda name: replace_table(reports[name], name, database)
    )


def create_views(spark: SparkSession, database: str) -> None:
    """Create the ``enc`` and ``patient_cost`` views over the tables in ``database``, regardless of column types.

    ``enc`` salts the patient keys that are hot at creation time. Results stay correct if the skew changes later.
    """
    table_sql = {
        name: _select_as_strings_sql(spark, database, name)
        for name in ("encounters", "patients", "payers")
    }
    hot_patients = HotKeys(spark.sql(table_sql["encounters"]), ["patient"])
    sql_fragments = {
        **table_sql,
        "visit_salts": hot_patients.salts_sql(["patient"]),
        "patient_salts": hot_patients.salts_sql(["id"]),
        "total_cost": safe_money_sql("total_claim_cost"),
        "payer_coverage": safe_money_sql("payer_coverage"),
        "payer_type": _PAYER_TYPE_SQL,
    }
    for name, query in {
        "enc": _ENC_VIEW_SQL,
        "patient_cost": _PATIENT_COST_VIEW_SQL,
    }.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {query.format(**sql_fragments)}"
        )


def _select_as_strings_sql(spark: SparkSession, database: str, table_name: str) -> str:
    """Build a query that casts a table's required columns to strings, so results do not depend on inferred types."""
    qualified_name = f"{quoted(database)}.{table_name}"
    dtypes = dict(spark.table(qualified_name).dtypes)
    columns = (
        f"{_cast_to_string_sql(name, dtypes[name])} AS {name}"
        for name in REQUIRED_COLUMNS[table_name]
    )
    return f"SELECT {', '.join(columns)} FROM {qualified_name}"


def _cast_to_string_sql(column: str, data_type: str) -> str:
    if data_type != "timestamp":
        return f"cast({column} AS string)"
    utc_timestamp_sql = (
        f"TIMESTAMP_NTZ '1970-01-01' + unix_seconds({column}) * INTERVAL 1 SECOND"
    )
    return f"replace(cast({utc_timestamp_sql} AS string), ' ', 'T') || 'Z'"
