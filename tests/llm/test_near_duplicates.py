import random
from itertools import combinations

import pytest

from claimtally.llm import queries, set_join, shingles
from claimtally.llm.components import find_link_components
from claimtally.llm.near_duplicates import NearDuplicates
from claimtally.llm.set_join import SetSimilarityJoin
from claimtally.llm.shingles import SimilaritySettings
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_sql,
    documents,
    compute_component_ids,
    make_random_words,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows_of, sample_dir


def make_shingles(text: str | None, length: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[pos : pos + length])
        for pos in range(max(len(words) - length + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    def meets_jaccard_threshold(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]


def reference_near_duplicates(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [make_shingles(text, similarity.words) for _, text in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            compute_component_ids(ids, find_similar_pairs(sets, similarity.percent)),
        )
    )


def make_near_duplicate_documents(seed: int) -> list[tuple[int, str]]:
    """Generate documents of varying length by mutating earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    footer, texts = make_random_words(rng, 12), []
    for size in (1, 3, 5, 7, 8, 9, 12, 20, 30, 45, 60, 90, 150):
        variants = [make_random_words(rng, size)]
        for _ in range(24):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = make_random_words(
                rng, rng.randrange(3)
            )
            variants.append(words)
        texts += [" ".join(words + footer * (rng.random() < 0.2)) for words in variants]
    rng.shuffle(texts)
    return [
        (index, text.replace("a", "A") if index % 5 == 0 else text)
        for index, text in enumerate(texts)
    ]


@pytest.mark.parametrize("boundary", [0, 30, 10**9])
def test_links_and_components_match_brute_force_at_any_boundary(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(set_join, "_TILE_SETS", 8)
    rows = make_near_duplicate_documents(boundary)
    near_duplicates = NearDuplicates(documents(spark, rows), boundary=boundary)
    assert_same_rows(
        rows_of(near_duplicates.components()),
        reference_near_duplicates(rows, SimilaritySettings()),
    )

    sets = [make_shingles(text, 5) for _, text in rows]
    class_ids = [
        sets.index(shingle_set) if shingle_set else index
        for index, shingle_set in enumerate(sets)
    ]
    assert_same_rows(rows_of(near_duplicates.classes()), enumerate(class_ids))
    links = [
        (a, b)
        for a, b in find_similar_pairs(sets, 75)
        if class_ids[a] == a and class_ids[b] == b
    ]
    assert_same_rows(
        rows_of(near_duplicates.links()),
        [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in links],
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(2, 40), SimilaritySettings(3, 100)],
)
def test_components_with_edge_case_documents_and_large_cluster(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(set_join, "_TILE_SETS", 32)
    monkeypatch.setattr(shingles, "_ENTRIES_PER_BUCKET", 2000)
    rng = random.Random(7)
    base = make_random_words(rng, 80)
    edge_cases = make_edge_case_documents()
    variants = [
        " ".join(word if rng.random() < 0.97 else f"{word}{index}" for word in base)
        for index in range(300)
    ]
    rows = [
        *make_near_duplicate_documents(1),
        *enumerate(variants, 1000),
        *enumerate([variants[0]] * 200, 2000),
        *edge_cases,
    ]
    rows += [(None, edge_cases[7][1]), (9500, edge_cases[5][1] + " and more")]
    result_df = NearDuplicates(documents(spark, rows), similarity).components()
    assert_same_rows(rows_of(result_df), reference_near_duplicates(rows, similarity))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    five_shingles = "z a b c d e f g y"
    rows = [
        (5, four_shingles, "x"),
        (2, three_shingles, "b"),
        (2, three_shingles, "a"),
        (None, three_shingles, "x"),
        (7, five_shingles, "x"),
    ]
    rows += [
        (8, None, "x"),
        (9, "", "x"),
        (9, "", "x"),
        (None, "alone", "x"),
        (2, "same id", "x"),
    ]
    deduplicated_df = NearDuplicates(
        make_df(spark, "doc_id long, text string, source string", rows)
    ).deduplicated()
    assert_same_rows(
        rows_of(deduplicated_df), [rows[index] for index in (2, 4, 5, 6, 8, 9)]
    )


def test_join_boundary_is_chosen_by_cost(spark):
    paired_sets = [
        [pair * 1000 + item for item in range(400 + extra)]
        for pair in range(1, 20)
        for extra in (0, 1)
    ]
    overlapping_sets = [[*range(19), -node] for node in range(1, 600)]
    sets_df = make_df(
        spark,
        "node long, elements array<long>",
        list(enumerate(paired_sets + overlapping_sets)),
    )
    assert 20 < SetSimilarityJoin(sets_df, 75).boundary <= 400


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    component_by_node = dict(
        rows_of(
            find_link_components(
                make_df(spark, "a long, b long", links), links_per_task=50
            )
        )
    )
    assert [
        component_by_node.get(node, node) for node in range(300)
    ] == compute_component_ids(range(300), links)


def test_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        data_dir,
        "near_duplicate_groups",
    )
