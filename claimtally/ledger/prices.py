"""Procedure pricing analyses: prices by site of care, outliers and recurring charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    get,
    size,
    sort_array,
    transform,
    when,
)

from claimtally.functions.dates import utc_day
from claimtally.functions.money import sum_or_zero
from claimtally.operators.joins import HotKeys, lookup_join, salted_join
from claimtally.operators.ranking import exact_quantiles
from claimtally.sources.typed import (
    deduplicate_charges,
    is_charge,
    parse_ledger_lines,
    deduplicate_and_partition_visits,
)


def get_priced_charges(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return charges with a procedure code and a positive amount, adding ``unit_price`` rounded to the cent.

    Duplicates are not removed. Null or non-positive ``units`` default to 1.
    """
    amount, units = col("amount"), col("units")
    coded_charges = transactions.filter(is_charge() & (col("procedurecode") != ""))
    return (
        parse_ledger_lines(
            coded_charges, "line_id", "procedure_code", "amount", "units", *columns
        )
        .filter(amount > 0)
        .withColumn("units", when(units > 0, units).otherwise(1))
        .withColumn(
            "unit_price", when(units == 1, amount).otherwise(F.round(amount / units, 2))
        )
    )


def compare_procedure_prices_by_site(
    transactions: DataFrame, encounters: DataFrame, min_lines: int = 5
) -> DataFrame:
    """Compute each procedure's median price by site of care and the potential saving at the lowest site median."""
    charges = get_priced_charges(transactions, "encounter_id")
    sites = deduplicate_and_partition_visits(encounters, "encounter_class").dropna()
    lines = salted_join(
        charges.distinct(),
        sites,
        ["encounter_id"],
        spread_by=["line_id"],
        hot_keys=HotKeys(charges, ["encounter_id"]),
    )
    group_keys = ["procedure_code", "encounter_class"]
    median_price = col("median_price")
    lowest_price = F.min(median_price).over(Window.partitionBy("procedure_code"))
    return (
        exact_quantiles(
            lines,
            group_keys,
            "unit_price",
            {"median_price": 0.5},
            sums=["amount", "units"],
        )
        .filter(col("population") >= min_lines)
        .select(
            *group_keys,
            col("population").alias("claim_lines"),
            col("amount").alias("total_charged"),
            median_price,
            lowest_price.alias("lowest_price"),
            ((median_price - lowest_price) * col("units")).alias("possible_saving"),
        )
    )


def find_outlier_charges(
    transactions: DataFrame, min_lines: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return charges whose unit price exceeds ``Q3 + iqr_multiplier * IQR`` for their procedure."""
    charges = get_priced_charges(transactions).select(
        "line_id", "procedure_code", "unit_price"
    )
    q1, q3 = col("lower"), col("upper")
    price_limits = (
        exact_quantiles(
            charges.distinct(),
            ["procedure_code"],
            "unit_price",
            {"lower": 0.25, "upper": 0.75},
        )
        .filter(col("population") >= min_lines)
        .select(
            "procedure_code", (q3 + iqr_multiplier * (q3 - q1)).alias("price_limit")
        )
    )
    # On this second pass, only the few flagged lines need to be deduplicated.
    return (
        lookup_join(charges, price_limits, ["procedure_code"], spread_by=["line_id"])
        .filter(col("unit_price") > col("price_limit"))
        .select(*charges.columns, "price_limit")
        .distinct()
    )


def recurring_procedures(transactions: DataFrame, min_days: int = 6) -> DataFrame:
    """Find patients charged for the same procedure on at least ``min_days`` days, with the median gap and total.

    Only distinct service days are collected, so the date range bounds the array size even for the largest group.
    """
    group_keys = ["patient_id", "procedure_code"]
    days, gaps = col("days"), col("gaps")
    later_days = F.slice(days, 2, size(days))
    lower_median, upper_median = (
        get(gaps, ((size(gaps) - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return (
        deduplicate_charges(transactions, *group_keys, "served_at", "amount")
        .dropna(subset=[*group_keys, "served_at"])
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_set(utc_day(col("served_at")))).alias("days"),
            count("*").alias("claim_lines"),
            sum_or_zero("amount").alias("total_charged"),
        )
        .filter(size(days) >= min_days)
        .withColumn(
            "gaps",
            sort_array(
                transform(later_days, lambda day, index: datediff(day, days[index]))
            ),
        )
        .select(
            *group_keys,
            size(days).cast("bigint").alias("service_days"),
            array_min(days).alias("first_day"),
            array_max(days).alias("last_day"),
            ((lower_median + upper_median) / 2).alias("median_gap_days"),
            "claim_lines",
            "total_charged",
        )
    )
