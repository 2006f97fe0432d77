"""Frequent itemset mining with a maximum itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from claimtally.operators.frames import union_all
from claimtally.operators.joins import lookup_join
from claimtally.operators.lineage import materialize


def find_frequent_itemsets(
    holder_items: DataFrame, holder_values: DataFrame, min_holders: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items with a support count of at least ``min_holders``.

    ``holder_items`` has distinct ``holder`` and ``item`` pairs, with items from a fixed code list;
    ``holder_values`` has at most one ``value`` per ``holder``. The result has the sorted ``items``, their
    support count (``holders``) and the total ``value`` of those holders.

    Itemsets grow one item at a time. Only frequent itemsets are extended, and only with items that also formed
    a frequent itemset with the parent prefix. The work per holder is therefore bounded by the frequent itemsets
    rather than by all combinations of its items. MLlib's FP-growth cannot limit itemset size or sum a value.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    frequent_items = (
        holder_items.groupBy("item")
        .count()
        .filter(col("count") >= min_holders)
        .select("item")
    )
    baskets = (
        lookup_join(holder_items, frequent_items, ["item"], spread_by=["holder"])
        .groupBy("holder")
        .agg(sort_array(collect_list("item")).alias("candidates"))
        .join(holder_values, "holder", "left")
        .withColumn("prefix", F.slice("candidates", 1, 0))
    )
    frontier = _expand_frontier(baskets)
    levels = [_find_frequent_extensions(frontier, min_holders)]
    for _ in range(2, max_size):
        frontier = _expand_frontier(_prune_infrequent_candidates(frontier, levels[-1]))
        levels.append(_find_frequent_extensions(frontier, min_holders))
    return union_all(levels).select(
        array_append("prefix", col("item")).alias("items"), "holders", "value"
    )


def _expand_frontier(frontier: DataFrame) -> DataFrame:
    """Emit a row for each candidate but the last, appending it to the prefix and keeping the later candidates."""
    expanded = (
        frontier.select("*", posexplode("candidates").alias("index", "item"))
        .filter(col("index") + 1 < size("candidates"))
        .select(
            "holder",
            "value",
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("candidates", col("index") + 2, size("candidates")).alias(
                "candidates"
            ),
        )
    )
    # Include the prefix in the partition key to spread a holder with very many items across tasks.
    return materialize(expanded.repartition("holder", "prefix"))


def _find_frequent_extensions(frontier: DataFrame, min_holders: int) -> DataFrame:
    return materialize(
        frontier.select("prefix", explode("candidates").alias("item"), "value")
        .groupBy("prefix", "item")
        .agg(count("*").alias("holders"), F.sum("value").alias("value"))
        .filter(col("holders") >= min_holders)
    )


def _prune_infrequent_candidates(
    frontier: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Drop candidates that do not form a frequent itemset with their prefix."""
    allowed_items = extensions.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    return (
        lookup_join(
            frontier,
            allowed_items.filter(size("allowed") > 1),
            ["prefix"],
            spread_by=["holder"],
        )
        .withColumn("candidates", array_intersect("candidates", "allowed"))
        .drop("allowed")
    )
