"""Operations on spans: inclusive date intervals."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    stack,
    unix_date,
)

from claimtally.operators.joins import HotKeys
from claimtally.operators.ordered import running_sum, with_window_measures

OPEN_END_DATE = datetime.date.max


def filter_valid_spans(spans_df: DataFrame) -> DataFrame:
    """Return the spans that cover at least one day, replacing a null ``last_day`` with :data:`OPEN_END_DATE`."""
    filled_df = spans_df.withColumn(
        "last_day", coalesce("last_day", lit(OPEN_END_DATE.isoformat()).cast("date"))
    )
    return filled_df.filter(col("first_day") <= col("last_day"))


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key. ``first_day`` and ``last_day`` are both inclusive.

    Spans are first reduced to one per start date, so the number of dates bounds the window size even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_valid_spans(spans_df)
        .groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("after_gap", datediff("first_day", prev_max_end) > 1)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("run")
    )


def sum_within_spans(
    spans_df: DataFrame,
    daily_df: DataFrame,
    key: str,
    by: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Sum the value columns of ``daily_df`` over the days covered by the spans of each ``key`` and ``by`` group.

    ``daily_df`` has one row per ``key`` and ``day``. Spans with the same ``key`` and non-null ``by`` must not
    overlap. To avoid a range join, a span's sum is computed as the key's running total on its last day minus
    the running total on the day before it starts. A key's daily rows are bounded by the number of dates, so
    ``hot_keys`` should identify the keys with many spans.
    """
    value_cols = [name for name in daily_df.columns if name not in (key, "day")]
    boundaries = stack(
        lit(2), unix_date("first_day") - 1, lit(-1), unix_date("last_day"), lit(1)
    )
    events_df = daily_df.withColumn("day", unix_date("day")).unionByName(
        spans_df.select(key, *by, boundaries.alias("day", "sign")),
        allowMissingColumns=True,
    )
    totals = {f"{name}_so_far": running_sum(col(name)) for name in value_cols}
    return (
        with_window_measures(
            events_df,
            [key],
            ["day", asc_nulls_first("sign"), *by],
            hot_keys=hot_keys,
            **totals,
        )
        .dropna(subset="sign")
        .groupBy(key, *by)
        .agg(
            *(
                F.sum(col("sign") * col(f"{name}_so_far")).alias(name)
                for name in value_cols
            )
        )
    )
