from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from claimtally.llm import queries
from claimtally.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import make_edge_case_documents, sample_rows, split_words
from tests.support import assert_same_rows, make_df, rows_of, sample_dir

SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes: dict) -> dict:
    """Cap each source's target at three times its size, redistributing the excess until no target exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped: dict = {}
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(capped.values()))
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (capped | shares).items()}
        capped |= newly_capped


def expected_plan(rows: list[tuple]) -> list[tuple]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_capped_targets(sizes)
    return [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]


def make_skewed_corpus() -> list[tuple]:
    counts = {
        "B": 3,
        "a": 4000,
        "b": 900,
        "c": 420,
        "é": 150,
        "\uffff": 700,
        "\U0001f600": 20,
        "": 60,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        *(
            (index, "word " * (5 + index % 7), source)
            for index, source in enumerate(sources)
        ),
        (-1, "", "blank"),
    ]


def test_targets_match_iterative_redistribution_and_are_met_within_tolerance(
    spark, as_if_large
):
    rows = make_skewed_corpus()
    plan = plan_mix(make_df(spark, SCHEMA, rows), cyclic_weights([5, 2, 1]))
    assert_same_rows(
        rows_of(plan.select("doc_id", "size", "source_size", "target")),
        expected_plan(rows),
    )
    assert plan.filter(
        "copies > 3 OR copies < floor(rate) OR copies > ceil(rate)"
    ).isEmpty()
    max_stddev_col = sqrt(F.sum(col("size") ** 2)) / 2
    source_totals = plan.groupBy("source", "target").agg(
        expr("sum(size * copies)"), max_stddev_col
    )
    for _, target, sampled_size, max_stddev in rows_of(source_totals):
        assert abs(sampled_size - target) <= 4 * max_stddev


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    rows = [
        (doc_id, text, [None, "a", "b"][index % 3])
        for index, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    docs = make_df(spark, SCHEMA, rows)
    weights = cyclic_weights([5, 2, 1])
    plan = plan_mix(docs, weights)
    assert_same_rows(
        rows_of(plan.select("doc_id", "size", "source_size", "target")),
        expected_plan(rows),
    )
    expected = [
        row[:3]
        for row in rows_of(plan.select(*docs.columns, "copies"))
        for _ in range(row[3])
    ]
    assert_same_rows(rows_of(mix_sources(docs.repartition(5), weights)), expected)


def test_plan_with_named_weights_budget_and_token_counts(spark):
    rows = [
        (1, "", "a", 100),
        (2, "", "b", 10),
        (3, "", None, 50),
        (4, "", "unlisted", 40),
        (5, "", "a", None),
    ]
    weights = named_weights({"a": 1, "b": 8, None: 1})
    docs = make_df(spark, f"{SCHEMA}, tokens int", rows)
    plan = plan_mix(docs, weights, size=col("tokens"), budget=0.5, max_repeats=2)
    assert [
        rate for (rate,) in rows_of(plan.orderBy("doc_id").select("rate"))
    ] == pytest.approx([0.4, 2, 0.8, 0, 0.4])


def test_oversized_budget_caps_every_source_at_max_repeats(spark):
    docs = make_df(spark, SCHEMA, [(1, "a b", "x"), (2, "c", "y")])
    assert rows_of(plan_mix(docs, cyclic_weights([1]), budget=10).select("copies")) == [
        (3,),
        (3,),
    ]


def test_sample_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows("documents")
    ]
    mix = queries.source_mix(spark, sample_dir("sf0.01"))
    assert_same_rows(
        rows_of(mix.select("doc_id", "size", "source_size", "target")),
        expected_plan(rows),
    )
