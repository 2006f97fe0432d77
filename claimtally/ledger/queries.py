"""Entry points that run the ledger analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.money import cast_decimals_to_double
from claimtally.ledger import balances, prices, review
from claimtally.sources.tables import open_tables


def claim_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges, payments, write-offs and outstanding balance of each claim."""
    return cast_decimals_to_double(
        balances.compute_claim_balances(open_tables(spark, data_dir).transactions)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid claim balances bucketed by days since billing."""
    return cast_decimals_to_double(
        balances.compute_receivables_aging(open_tables(spark, data_dir).transactions)
    )


def payment_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative payments against each service month's charges, by lag in months."""
    return cast_decimals_to_double(
        balances.build_payment_lag_triangle(open_tables(spark, data_dir).transactions)
    )


def patient_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger line with the patient's running balance."""
    return cast_decimals_to_double(
        balances.patient_running_balance(open_tables(spark, data_dir).transactions)
    )


def encounter_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits whose stated cost does not match their ledger charges, or that appear in only one table."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        balances.reconcile_encounters_with_ledger(
            tables.encounters, tables.transactions
        )
    )


def collections_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total charges, insurer payments, patient payments and write-offs per payer."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        balances.aggregate_collections_by_payer(
            tables.transactions, tables.encounters, tables.payers
        )
    )


def procedure_price_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's median price by site of care and the potential saving at the cheapest site."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        prices.compare_procedure_prices_by_site(tables.transactions, tables.encounters)
    )


def outlier_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charge lines whose unit price is a high outlier for their procedure."""
    return cast_decimals_to_double(
        prices.find_outlier_charges(open_tables(spark, data_dir).transactions)
    )


def recurring_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients charged for the same procedure on six or more days, with the median gap and total charged."""
    return cast_decimals_to_double(
        prices.recurring_procedures(open_tables(spark, data_dir).transactions)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases where the same procedure and amount were charged more than once for a visit."""
    return cast_decimals_to_double(
        review.duplicate_charges(open_tables(spark, data_dir).transactions)
    )


def charge_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted audit sample of up to five charge lines per procedure."""
    return cast_decimals_to_double(
        review.charge_audit_sample(open_tables(spark, data_dir).transactions)
    )
