"""Exact ranks, top-fraction totals and quantiles, without sorting a group in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, greatest, least, lit, when

from claimtally.functions.money import coalesce_zero
from claimtally.functions.ratios import cohort_size
from claimtally.operators.ordered import group_sum, running_sum, with_window_measures


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted. Each task applies the limit before the shuffle."""
    if not keys:
        return df.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= n)
        .drop("_place")
        .orderBy(*keys, *order)
    )


def flag_top_fraction(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], fraction: float
) -> DataFrame:
    """Add an ``in_cohort`` flag for the top ``fraction`` of each group. ``order`` must be a total ordering."""
    ranked_df = with_window_measures(
        df, keys, order, place=running_sum(lit(1)), population=group_sum(lit(1))
    )
    in_cohort = col("place") <= cohort_size(col("population"), fraction)
    return ranked_df.withColumn("in_cohort", in_cohort).drop("place", "population")


def compute_rank_ranges(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    descending: bool = False,
    sums: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct ``value_col`` value, with its rank range in the sorted group.

    Each value spans the 1-based ranks ``first_place`` to ``last_place`` out of the group's ``population``. Ties
    are aggregated before the shuffle, and the columns named in ``sums`` are summed in the same step.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        count("*").alias("occurrences"), *(F.sum(name).alias(name) for name in sums)
    )
    occurrences = col("occurrences")
    ranked_df = with_window_measures(
        counts_df,
        keys,
        [desc(value_col) if descending else asc(value_col)],
        last_place=running_sum(occurrences),
        population=group_sum(occurrences),
    )
    return ranked_df.withColumn("first_place", col("last_place") - occurrences + 1)


def count_ranks_between(first_rank: Column, last_rank: Column) -> Column:
    """Count the ranks of a :func:`compute_rank_ranges` row from ``first_rank`` to ``last_rank``, inclusive."""
    overlap = (
        least(col("last_place"), last_rank)
        - greatest(col("first_place"), first_rank)
        + 1
    )
    return greatest(overlap, lit(0))


def compute_top_fraction_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float
) -> DataFrame:
    """Return the row count and sum of ``value_col`` for each group and for its top ``fraction``.

    ``population`` and ``total`` cover the whole group; ``cohort`` and ``cohort_total`` cover the top fraction.
    """
    cohort_count = cohort_size(col("population"), fraction)
    return (
        compute_rank_ranges(df, keys, value_col, descending=True)
        .groupBy(*keys)
        .agg(
            coalesce_zero(F.max("population")).alias("population"),
            F.sum(col(value_col) * col("occurrences")).alias("total"),
            coalesce_zero(F.max(cohort_count)).alias("cohort"),
            F.sum(col(value_col) * count_ranks_between(lit(1), cohort_count)).alias(
                "cohort_total"
            ),
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``population``, the totals of ``sums``, and one column per named quantile.

    Uses the nearest-rank method: quantile q of n values has rank ceil(q * n), so a median is the lower middle value.
    """

    def quantile_expr(q: float) -> Column:
        reaches_rank = col("last_place") >= col("population") * lit(Decimal(str(q)))
        return F.min(when(reaches_rank, col(value_col)))

    return (
        compute_rank_ranges(df, keys, value_col, sums=sums)
        .groupBy(*keys)
        .agg(
            F.max("population").alias("population"),
            *(F.sum(name).alias(name) for name in sums),
            *(quantile_expr(q).alias(name) for name, q in quantiles.items()),
        )
    )
