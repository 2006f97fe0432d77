"""Profile raw string tables without trimming, type conversion or deduplication."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from claimtally.functions.money import (
    parse_money_lenient,
    parse_money_safe,
    sum_or_zero,
)
from claimtally.functions.text import blank_to_null, quoted
from claimtally.operators.frames import union_all


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row count, non-empty count (``filled``) and total length (``characters``).

    Compare these metrics before and after a load to check that nothing was lost, trimmed or converted.
    """
    return union_all(_audit_table(name, df) for name, df in tables.items())


def _audit_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for name, data_type in df.dtypes:
        string_col = col(quoted(name)).cast("string")
        column_stats.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(string_col != "").alias("filled"),
                sum_or_zero(length(string_col)).alias("characters"),
            )
        )
    return df.agg(array(*column_stats).alias("audits")).select(inline("audits"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's missing count, exact distinct count, maximum length and most frequent value.

    Values are keyed by column index, which is cheaper to hash and sort than the table and column names.
    """
    name_pairs, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        exploded_df = df.select(
            posexplode(array(*map(quoted, df.columns))).alias("position", "value")
        )
        unpivoted_dfs.append(
            exploded_df.select(
                (col("position") + len(name_pairs)).alias("column"), "value"
            )
        )
        name_pairs += [[table_name, column_name] for column_name in df.columns]

    value = col("value")
    occurrences = col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-occurrences).alias("rarity"), value))
    )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column", blank_to_null(value).alias("value"))
        .count()
        .groupBy("column")
        .agg(
            F.sum(when(value.isNull(), occurrences)).alias("missing"),
            count(value).alias("distinct_values"),
            F.max(length(value)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    columns_df = stats_df.sparkSession.range(1).select(
        posexplode(lit(name_pairs)).alias("column", "names")
    )
    return (
        columns_df.select(
            "column",
            col("names")[0].alias("table_name"),
            col("names")[1].alias("column_name"),
        )
        .join(stats_df, "column", "left")
        .fillna(0, subset=["missing", "distinct_values", "top_count"])
        .drop("column")
    )


def compare_money_parsing(encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Parse each distinct amount string with both the strict and lenient rules to show where they differ."""
    raw_amounts = union_all(
        df.select(explode(array(*columns)).alias("raw_text"))
        for df, columns in [
            (encounters, ["total_claim_cost", "payer_coverage"]),
            (transactions, ["amount", "payments"]),
        ]
    )
    raw_text = col("raw_text")
    return (
        raw_amounts.filter(raw_text != "")
        .groupBy(raw_text)
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {
                "strict_value": parse_money_safe(raw_text),
                "lenient_value": parse_money_lenient(raw_text),
            }
        )
    )
