"""Test the generic operators against reference implementations and check how they handle data skew."""

import datetime
import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from claimtally.operators import joins, lineage, ordered, ranking
from claimtally.operators.graphs import connected_components, page_rank
from claimtally.operators.itemsets import find_frequent_itemsets
from claimtally.operators.parallel import run_in_parallel
from claimtally.operators.spans import OPEN_END_DATE, merge_spans
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_df, rows_of, settings


def make_skewed_df(spark, row_count=6000):
    """Build a DataFrame where half the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 997)
    return spark.range(row_count).select(
        row_id, key.alias("key"), (F.hash(row_id) % 100).alias("value")
    )


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = make_skewed_df(spark)
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")],
    )
    salted_df = joins.salted_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(rows_of(salted_df), rows_of(facts_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("exact_copies", [False, True])
def test_salted_join_distributes_hot_keys_across_partitions(
    spark, as_if_large, exact_copies
):
    facts_df = make_skewed_df(spark).repartition(64, "id")
    if exact_copies:
        facts_df = facts_df.withColumn("id", col("key"))
    lookup_df = facts_df.groupBy("key").agg(F.max("id").alias("last"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df = joins.salted_join(facts_df, lookup_df, ["key"], spread_by=["id"])
        assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(salted_df) < 0.15


def test_hot_keys_are_detected_by_mean_partition_size_and_salted_by_row_count(spark):
    row_id = col("id")
    facts_df = spark.range(100_000).select(
        when(row_id < 400, -1).when(row_id < 30_000, -2).otherwise(row_id).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salt_count = joins.HotKeys(facts_df, ["key"]).salts(["key"])
        assert not joins.HotKeys(spark.range(150), ["id"])
    assert dict(
        rows_of(facts_df.filter(salt_count > 1).select("key", salt_count).distinct())
    ) == {-1: 16, -2: 1024}


def test_run_in_parallel_cancels_remaining_steps_on_first_failure(spark):
    def run_step(name):
        if name == "fails":
            raise InterruptedError
        spark.range(10**13, numPartitions=1).select(bit_xor(xxhash64("id"))).collect()

    with pytest.raises(InterruptedError):
        run_in_parallel(spark, ["endless", "fails"], run_step)


def test_salted_join_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(
            make_skewed_df(spark),
            make_skewed_df(spark),
            ["key"],
            "full",
            spread_by=["id"],
        )


def test_fits_broadcast_only_below_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10_000))
    assert not joins.fits_broadcast(spark.range(1).select(repeat(lit("x"), 20_000)))


def test_parquet_table_gets_broadcast_hint_only_below_size_limit(
    spark, tmp_path, monkeypatch
):
    spark.range(1000).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    assert joins.broadcast_if_small(df) is not df
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert joins.broadcast_if_small(df) is df


@pytest.mark.parametrize(
    ("keys", "only_hot"), [(["key"], True), (["key"], False), ([], False)]
)
def test_window_measures_match_native_window_functions(
    spark, as_if_large, keys, only_hot
):
    df = make_skewed_df(spark)
    value = when(col("id") % 5 != 0, col("value"))
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        F.min(value).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(value).over(Window.partitionBy(*keys)),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        result_df = ordered.with_window_measures(
            df,
            keys,
            [desc("id")],
            hot_keys=joins.HotKeys(df, keys) if only_hot else None,
            so_far=ordered.running_sum(value),
            least=ordered.running_min(value),
            greatest_before=ordered.preceding_max(value),
            total=ordered.group_sum(value),
        )
        assert_same_rows(rows_of(result_df), rows_of(expected_df))


@pytest.mark.parametrize("only_hot", [True, False])
def test_window_measures_distribute_hot_key_across_partitions(
    spark, as_if_large, only_hot
):
    df = make_skewed_df(spark)
    hot_keys = joins.HotKeys(df, ["key"]) if only_hot else None
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = ordered.with_window_measures(
            df, ["key"], ["id"], hot_keys=hot_keys, place=ordered.running_sum(lit(1))
        )
        assert max_partition_fraction(result_df.filter(col("place") > 0)) < 0.15


@hypothesis_settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from([-5, 0, 0, 0, 1, 7, 7, 300]), min_size=1, max_size=60))
def test_top_fraction_totals_and_quantiles_match_sorted_reference(spark, values):
    sorted_values, n = sorted(values), len(values)
    cohort_size = max(1, round(n / 10))
    with settings(spark, LARGE_DATA_CONF):
        df = make_df(spark, "value long", [(value,) for value in values])
        top_totals = rows_of(ranking.compute_top_fraction_totals(df, [], "value", 0.1))
        quantiles = rows_of(
            ranking.exact_quantiles(df, [], "value", {"low": 0.25, "middle": 0.5})
        )
    assert top_totals == [
        (n, sum(values), cohort_size, sum(sorted_values[-cohort_size:]))
    ]
    assert quantiles == [
        (n, sorted_values[math.ceil(n / 4) - 1], sorted_values[math.ceil(n / 2) - 1])
    ]


def test_merge_spans_merges_overlapping_and_adjacent_intervals(spark):
    def make_date(day):
        return day and datetime.date(2020, 1, day)

    spans = [
        (1, 9),
        (2, 3),
        (2, 3),
        (10, 11),
        (13, 13),
        (17, 15),
        (None, 30),
        (20, None),
        (25, 26),
    ]
    df = make_df(
        spark,
        "key int, first_day date, last_day date",
        [(1, make_date(a), make_date(b)) for a, b in spans],
    )
    expected = [
        (1, make_date(1), make_date(11)),
        (1, make_date(13), make_date(13)),
        (1, make_date(20), OPEN_END_DATE),
    ]
    assert_same_rows(rows_of(merge_spans(df, ["key"])), expected)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    star = range(1000, 1300)
    edges = [
        *zip(chain, chain[1:]),
        *((1299, leaf) for leaf in star),
        (5000, 5000),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in star[1:]
    ]
    assert_same_rows(
        rows_of(connected_components(make_df(spark, "a int, b int", edges))), expected
    )


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "d", 0)]
    scores = dict.fromkeys("abcd", 0.25)
    for _ in range(7):
        contribs = {
            "a": scores["b"],
            "b": scores["a"] * 0.75,
            "c": scores["a"] * 0.25,
            "d": 0,
        }
        scores = {
            node: 0.05 + 0.8 * (contrib + (scores["c"] + scores["d"]) / 4)
            for node, contrib in contribs.items()
        }
    ranks_df = page_rank(
        make_df(spark, "source string, target string, weight long", edges), 7, 0.8
    )
    weights = {"a": (2, 4), "b": (3, 2), "c": (1, 0), "d": (0, 0)}
    assert_same_rows(
        rows_of(ranks_df), [(node, *weights[node], scores[node]) for node in scores]
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = {
        basket_id: sorted(rng.sample(range(9), rng.randint(0, 6)))
        for basket_id in range(40)
    }
    support_counts, value_sums = Counter(), Counter()
    for basket_id, basket in baskets.items():
        for itemset in itertools.chain(
            *(itertools.combinations(basket, size) for size in (2, 3, 4))
        ):
            support_counts[itemset] += 1
            value_sums[itemset] += basket_id
    # Add a basket containing every item, which would yield about four billion itemsets if fully enumerated.
    basket_items = [
        (basket_id, item)
        for basket_id, basket in {**baskets, 99: range(560)}.items()
        for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "holder int, item int", basket_items),
        make_df(
            spark,
            "holder int, value int",
            [(basket_id, basket_id) for basket_id in baskets],
        ),
        min_holders=4,
        max_size=4,
    )
    expected = [
        (list(itemset), count + 1, value_sums[itemset])
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert_same_rows(rows_of(itemsets_df), expected)


def test_checkpoint_paths_are_unique_and_under_shared_dir(spark):
    assert lineage.new_checkpoint_path(spark, "x").startswith(
        lineage.shared_folder(spark)
    )
    assert lineage.new_checkpoint_path(spark, "x") != lineage.new_checkpoint_path(
        spark, "x"
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.shared_folder(spark)
