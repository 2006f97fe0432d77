"""An exact Jaccard self-join of sets, using the size-aware algorithm of Deng, Tao and Li (2018).

With elements sorted by ascending frequency, two similar sets share two elements within short prefixes. A *small*
set enumerates the two-element subsets of its prefix and matches the small sets that share one. A *large* set
scans the inverted list of each prefix element and counts its matches with every other set. The size boundary
between the two is chosen to minimize total cost. Every candidate pair is then verified against the full sets.

Both kinds of inverted list share one *postings* table, where ``votes`` is the weight of a match. A posting's
``reach`` is an upper bound on its set's overlap with any set that first becomes a candidate through that posting.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimtally.llm.components import find_link_components
from claimtally.operators.joins import HotKeys, salted_join
from claimtally.operators.lineage import materialize_as_table

# Each subset adds a row to the shuffle, which costs about as much as scanning this many inverted list entries.
_SUBSET_COST = 50
_SIZE_CLASSES_PER_DOUBLING = 4
_TILE_SETS = 2048
_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]


class SetSimilarityJoin:
    """Similarity self-join over a materialized table of distinct, non-empty sets (``node``, ``elements``).

    Sets smaller than ``boundary`` are treated as small. It defaults to a cost-based choice and never affects results.
    """

    def __init__(
        self, sets: DataFrame, threshold_percent: int, boundary: int | None = None
    ):
        self._percent = threshold_percent
        # Distinct sets with a similarity above 50% share at least two elements.
        self._subset_size = 2 if threshold_percent > 50 else 1
        self._sets = materialize_as_table(self._with_prefixes(sets))
        self.boundary = self._cheapest_boundary() if boundary is None else boundary
        self._long_lists = HotKeys(self._postings(self._sets), ["key"])

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as ``node``, ``other``, ``intersection`` and ``union``."""
        return self._verified(
            self._pairs_across_groups(self._sets.withColumn("group", col("node")))
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each linked ``node`` without comparing all near-duplicate pairs.

        The first pass compares the sets in each inverted list only with its hubs. The second checks every candidate
        pair that is still in different groups, so the result equals the connected components of :meth:`pairs`.
        """
        hub_edges = self._verified(self._pairs_with_hubs())
        components = find_link_components(hub_edges.select("node", "other"))
        grouped_sets = self._sets.join(components, "node", "left").withColumn(
            "group", coalesce("component", "node")
        )
        cross_group_edges = self._verified(
            self._pairs_across_groups(grouped_sets)
        ).select("node", "other")
        return (
            components
            if cross_group_edges.isEmpty()
            else find_link_components(components.union(cross_group_edges))
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self._percent * (size + other_size - overlap)

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's ``size``, its elements ``shared`` with any other set, and the ``prefix`` of those.

        Also add a sketch: the count of elements unique to the set (``own``) and a parity bitmap of the shared ones.
        """
        entries = sets.select(
            "node",
            F.size("elements").cast("long").alias("size"),
            explode("elements").alias("key"),
        )
        list_stats = entries.groupBy("key").agg(
            count("*").alias("length"), F.min("size").alias("least_size")
        )
        word_index = pmod(F.hash("key"), len(_PARITY_COLUMNS))
        bit = expr("shiftleft(1L, hash(key, 1))")
        sorted_sets = (
            salted_join(
                entries,
                list_stats.filter(col("length") > 1),
                ["key"],
                spread_by=["node"],
            )
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                sort_array(collect_list(struct("length", "key", "least_size"))).alias(
                    "shared"
                ),
                (col("size") - count("*")).alias("own"),
                *(
                    bit_xor(when(word_index == i, bit).otherwise(0)).alias(name)
                    for i, name in enumerate(_PARITY_COLUMNS)
                ),
            )
        )
        size, shared = col("size"), col("shared")

        def add_overlap_bound(entry: Column, index: Column) -> Column:
            return entry.withField(
                "reach",
                F.size(shared) - greatest(index - self._subset_size + 1, lit(0)),
            )

        def is_in_prefix(entry: Column) -> Column:
            return self._suffices(
                entry.reach, size, greatest(entry.least_size, entry.reach)
            )

        prefix = F.filter(transform(shared, add_overlap_bound), is_in_prefix)
        valid_prefixes = F.filter(
            array(prefix), lambda entries: F.size(entries) >= self._subset_size
        )
        return sorted_sets.withColumn("prefix", explode(valid_prefixes)).withColumn(
            "shared", shared["key"]
        )

    def _cheapest_boundary(self) -> int:
        """Choose the lowest-cost boundary among size classes. Classes grow geometrically, so there are at most 128."""
        prefix_length = F.size("prefix").cast("double")
        n_subsets = (
            prefix_length * (prefix_length - 1) / 2
            if self._subset_size == 2
            else prefix_length
        )
        scan_cost = aggregate(
            "prefix", lit(0.0), lambda acc, entry: acc + entry.length + _SUBSET_COST
        )
        size_classes = sorted(
            self._sets.groupBy(floor(_SIZE_CLASSES_PER_DOUBLING * log2("size")))
            .agg(
                (F.max("size") + 1).alias("end"),
                F.sum(_SUBSET_COST * n_subsets - scan_cost).alias("cost_if_small"),
            )
            .select("end", "cost_if_small")
            .collect()
        )
        cumulative_costs = accumulate(cost for _, cost in size_classes)
        return min(
            [(0.0, 0), *zip(cumulative_costs, (end for end, _ in size_classes))]
        )[1]

    def _postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Index small sets by subset and large sets by element. Small sets that could match a large one get both."""
        size, prefix = col("size"), col("prefix")
        is_small = size < self.boundary

        def build_posting(
            key: Column, max_overlap: Column, votes: int, probes: Column
        ) -> Column:
            return struct(
                key.alias("key"),
                max_overlap.alias("reach"),
                lit(votes).alias("votes"),
                probes.alias("probes"),
            )

        def build_subset_postings(last: Column, index: Column) -> Column:
            first_entries = (
                F.slice(prefix, 1, index) if self._subset_size == 2 else array(last)
            )
            return transform(
                first_entries,
                lambda first: build_posting(
                    xxhash64(first.key, last.key),
                    last.reach,
                    self._subset_size,
                    is_small,
                ),
            )

        subset_postings = when(
            is_small, flatten(transform(prefix, build_subset_postings))
        )
        element_postings = when(
            size >= math.ceil(self.boundary * self._percent / 100),
            transform(
                prefix,
                lambda entry: build_posting(entry.key, entry.reach, 1, ~is_small),
            ),
        )
        return sets.select(
            "node",
            size,
            *extra_cols,
            inline(flatten(array_compact(array(subset_postings, element_postings)))),
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Generate candidate pairs between the sets in each inverted list and that list's hubs.

        One hub minimizes ``size - reach``. A second is chosen by hash in case the first is an outlier.
        """
        postings = self._postings(self._sets)

        def select_hub(sort_key: Column) -> Column:
            hub = struct(*_alias_as_other("node", "size", "reach"))
            return F.min(struct(sort_key.alias("order"), hub.alias("hub")))["hub"]

        hubs = postings.groupBy("key").agg(
            array_distinct(
                array(
                    select_hub(col("size") - col("reach")), select_hub(xxhash64("node"))
                )
            ).alias("hubs")
        )
        joined_df = salted_join(
            postings, hubs, ["key"], spread_by=["node"], hot_keys=self._long_lists
        )
        return self._candidates(
            joined_df.select("*", inline("hubs")).filter(
                col("node") != col("other_node")
            )
        )

    def _pairs_across_groups(self, sets: DataFrame) -> DataFrame:
        """Pair each set with smaller sets from other groups in its lists, without self-joining a list's largest group."""
        postings = self._postings(sets, "group", "own", *_PARITY_COLUMNS)
        list_stats = (
            postings.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max(struct("count", "group"))["group"].alias("main"),
                F.sum("count").alias("length"),
                (F.sum("count") - F.max("count")).alias("strays"),
            )
            .filter(col("strays") > 0)
        )
        joined_df = salted_join(
            postings, list_stats, ["key"], spread_by=["node"], hot_keys=self._long_lists
        )
        joined_df = materialize_as_table(
            joined_df.withColumn("stray", col("group") != col("main"))
        )

        size = col("size")
        other_size = col("other_size")
        is_larger = (size > other_size) | (
            (size == other_size) & (col("node") > col("other_node"))
        )
        # The symmetric difference includes both sets' unique elements and at least one more per differing parity
        # bit. This bound prunes most pairs of loosely related sets inside the join, before they are emitted as rows.
        hamming_distance = sum(
            bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
            for name in _PARITY_COLUMNS
        )
        min_difference = col("own") + col("other_own") + hamming_distance
        may_match = (100 + self._percent) * min_difference <= (100 - self._percent) * (
            size + other_size
        )
        matches = _generate_candidate_pairs(
            joined_df.filter("probes"),
            joined_df.filter(self._suffices(col("reach"), size, size)),
        )
        return self._candidates(
            matches.filter(is_larger & (col("group") != col("other_group")) & may_match)
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the pairs with enough votes from matches whose overlap bounds both meet the similarity threshold."""
        return (
            matches.filter(
                self._suffices(
                    least("reach", "other_reach"), col("size"), col("other_size")
                )
            )
            .groupBy("node", col("other_node").alias("other"))
            .agg(F.sum("votes").alias("votes"))
            .filter(col("votes") >= self._subset_size)
            .drop("votes")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        candidates = materialize_as_table(candidates.hint("rebalance"))
        sets = self._sets.select("node", "size", "shared")
        with_node_sets = salted_join(candidates, sets, ["node"], spread_by=["other"])
        other_sets = sets.toDF("other", "other_size", "other_shared")
        set_pairs = salted_join(
            with_node_sets,
            other_sets,
            ["other"],
            spread_by=["node"],
            hot_keys=HotKeys(candidates, ["other"]),
        )
        overlap = col("intersection")
        size = col("size")
        other_size = col("other_size")
        scored_pairs = set_pairs.withColumn(
            "intersection",
            F.size(array_intersect("shared", "other_shared")).cast("long"),
        )
        similar_pairs = scored_pairs.filter(self._suffices(overlap, size, other_size))
        result = similar_pairs.select(
            "node", "other", overlap, (size + other_size - overlap).alias("union")
        )
        return materialize_as_table(result.hint("rebalance"))


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _generate_candidate_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join probe and index postings within each inverted list, unless both belong to the list's largest group.

    Both sides are split into blocks and joined by block pair (tile), which spreads a long list across many tasks.
    """
    is_minority = col("stray")
    n_minority = col("strays")
    list_length = col("length")
    block_counts = {
        "probe_block": ceil(
            when(is_minority, n_minority).otherwise(list_length - n_minority)
            / _TILE_SETS
        ),
        "index_block": ceil(
            when(is_minority, list_length).otherwise(n_minority) / _TILE_SETS
        ),
    }
    join_keys = ["key", "stray", *block_counts]
    # Tiles are compute-heavy relative to their size in bytes, so Spark must not coalesce partitions by size.
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(
        postings: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        bucketed_df = postings.withColumn(
            block_col, pmod(xxhash64("node"), block_counts[block_col])
        )
        replicated_df = bucketed_df.withColumn(
            other_block_col,
            explode(sequence(lit(0), block_counts[other_block_col] - 1)),
        )
        return replicated_df.repartition(n_partitions, *join_keys)

    probe_is_minority = explode(
        when(is_minority, lit([True, False])).otherwise(lit([True]))
    )
    tiled_index = partition_by_tile(
        index.withColumn("stray", probe_is_minority), "index_block", "probe_block"
    )
    tiled_index = tiled_index.select(
        *join_keys,
        *_alias_as_other("node", "size", "reach", "group", "own", *_PARITY_COLUMNS),
    )
    return partition_by_tile(probes, "probe_block", "index_block").join(
        tiled_index.hint("merge"), join_keys
    )
