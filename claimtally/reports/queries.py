"""Entry points for building models, reports and findings from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.functions.ages import age_band, age_calendar_year, age_elapsed
from claimtally.functions.money import cast_decimals_to_double
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.reports import breakdowns, findings, models, spend, tie_out
from claimtally.reports.models import ClaimsModel
from claimtally.sinks.tables import write_parquet_table
from claimtally.sources.tables import open_tables
from claimtally.sources.typed import deduplicate_patients


def enrich_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every encounter with its year, cost split, payer type and patient demographics."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        models.enrich_encounters(tables.encounters, tables.payers, tables.patients)
    )


def patient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age, encounter count and total cost of every registered patient."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        models.patient_cost(tables.patients, tables.encounters)
    )


def patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age and age band under both age rules, as of the dataset's latest encounter."""
    tables = open_tables(spark, data_dir)
    birthdate = col("birthdate")
    as_of = col("as_of")
    return (
        deduplicate_patients(tables.patients, "birthdate")
        .withColumn("as_of", models.get_as_of_time(tables.encounters).scalar())
        .withColumn("age_elapsed", age_elapsed(birthdate, as_of))
        .withColumn("age_calendar", age_calendar_year(birthdate, as_of))
        .withColumn("band_elapsed", age_band(col("age_elapsed")))
        .withColumn("band_calendar", age_band(col("age_calendar")))
        .drop("birthdate")
    )


def query_named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``enc`` and ``patient_cost`` views and query them for spend by payer type and age band."""
    models.register_views(open_tables(spark, data_dir), table_names=())
    return cast_decimals_to_double(breakdowns.spend_by_payer_type_and_age(spark))


def by_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter count, cost, coverage and share of spend by site of care."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(spend.by_encounter_class(model.enc))


def by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer coverage and patient responsibility for each payer."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(spend.by_payer(model.enc))


def top_conditions_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 diagnoses by encounter cost."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(
        spend.top_conditions_by_cost(model.tables.conditions, model.enc)
    )


def high_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's cost and share of total patient cost, sorted by cost descending."""
    model = ClaimsModel(open_tables(spark, data_dir), shared=True)
    return cast_decimals_to_double(spend.high_cost_patients(model.patient_cost))


def top_procedures_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 procedure codes by charges."""
    return cast_decimals_to_double(
        spend.top_procedures_by_charges(open_tables(spark, data_dir).transactions)
    )


def cost_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient count, total cost and mean cost by age band and sex."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(spend.cost_by_age_sex(model.patient_cost))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient, encounter and transaction row counts."""
    return findings.dataset_counts(open_tables(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed, with the payer and patient shares."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(findings.coverage_summary(model.enc))


def top_sites_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites of care by cost, with their shares of total spend."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(findings.top_sites_of_care(model.enc))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total cost incurred by the top 10% of patients by cost."""
    model = ClaimsModel(open_tables(spark, data_dir))
    return cast_decimals_to_double(findings.cost_concentration(model.patient_cost))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total charges against total payments in the claim transactions."""
    return cast_decimals_to_double(
        findings.charge_reconciliation(open_tables(spark, data_dir).transactions)
    )


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five findings as one metrics table, parsing amounts leniently as in a refresh."""
    return findings.compute_headline_findings(
        ClaimsModel(open_tables(spark, data_dir), "lenient", shared=True)
    )


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each additive report's difference from total encounter cost, split into unknown patients and rounding."""
    return cast_decimals_to_double(
        tie_out.report_tie_out(ClaimsModel(open_tables(spark, data_dir), shared=True))
    )


def spend_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dashboard extract of spend by year, site of care and payer type, including all subtotals."""
    cube = cast_decimals_to_double(
        breakdowns.spend_cube(ClaimsModel(open_tables(spark, data_dir)).enc)
    )
    return write_parquet_table(
        cube, out_dir or new_checkpoint_path(spark, "extracts"), "spend_cube"
    )


def yearly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in spend per site of care, split into volume and price effects."""
    return cast_decimals_to_double(
        breakdowns.compute_yearly_cost_trend(open_tables(spark, data_dir).encounters)
    )
