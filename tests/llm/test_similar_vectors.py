import numpy as np
import pytest

from claimtally.llm.quantizer import IndexSettings, Quantizer
from claimtally.llm.similar_vectors import group_similar_vectors
from tests.llm.corpus import compute_component_ids
from tests.support import assert_same_rows, make_df, rows_of

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_vector_grouping(spark, vectors: np.ndarray, **options) -> np.ndarray:
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    return np.array(
        rows_of(
            group_similar_vectors(vectors_df, **options)
            .orderBy("vec_id")
            .select("n_links", "component_id")
        )
    )


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(("dimensions", "embedded_in"), [(16, 16), (64, 64), (10, 128)])
def test_high_recall_near_threshold_without_false_positives(
    spark, dimensions, embedded_in
):
    rng = np.random.default_rng(dimensions)
    base_vectors = normalize_vectors(rng.standard_normal((2000, dimensions)))
    vectors = np.vstack(
        [
            base_vectors,
            3
            * rotate_vectors(
                base_vectors, rng.uniform(0.945, 0.955, len(base_vectors)), rng
            ),
        ]
    )
    vectors = vectors @ np.linalg.qr(rng.standard_normal((embedded_in, dimensions))).Q.T
    actual = run_vector_grouping(
        spark, vectors, settings=IndexSettings(list_size=32, sample_rows=1000)
    )[:, 0]
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 1500


def test_dense_cluster_link_counts_are_exact_across_tiles(spark, as_if_large):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.standard_normal((600, 32)))
    cluster = rotate_vectors(
        np.repeat(background[:1], 300, axis=0), rng.uniform(0.96, 1, 300), rng
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:40], cluster[:5]])
    )
    adjacency = exact_adjacency_matrix(vectors)
    actual = run_vector_grouping(
        spark, vectors, settings=IndexSettings(list_size=100, recall=1.0), tile_rows=64
    )
    assert actual[:, 0].tolist() == adjacency.sum(axis=1).tolist()
    assert actual[:, 1].tolist() == compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency)
    )


def test_index_prunes_most_pairs_before_exact_cosine_similarity():
    vectors = normalize_vectors(np.random.default_rng(2).standard_normal((8000, 64)))
    quantizer = Quantizer(vectors[:4000], 100_000, 0.95, IndexSettings())
    points = quantizer.points(vectors)
    list_ids = quantizer.home_lists(points)
    assert quantizer.probes(points)[1].mean() < 0.05 * len(set(list_ids))
    in_largest_list = list_ids == np.bincount(list_ids).argmax()
    candidates = quantizer.shortlist(
        points[in_largest_list],
        list_ids[in_largest_list][0],
        *quantizer.encode(points[in_largest_list], list_ids[in_largest_list]),
    )
    assert candidates.diagonal().all() and candidates.mean() < 0.1


def test_edge_case_vectors(spark):
    cases = [
        ((1, [1.0, 0.0, 0.0]), (4, 1, True)),
        ((2, [1e300, 1e298, 0.0]), (4, 1, False)),
        ((3, [1.0, -0.0, 0.0]), (4, 1, False)),
        ((3, [1.0, -0.0, 0.0]), (4, 1, False)),
        ((None, [1e-300, 0.0, 0.0]), (4, 1, False)),
        ((3, [0.0, 1.0, 0.0]), (0, 3, True)),
        ((4, [-1.0, 0.0, 0.0]), (0, 4, True)),
        ((5, None), (0, 5, True)),
        ((6, []), (0, 6, True)),
        ((7, [0.0, 0.0, 0.0]), (0, 7, True)),
        ((8, [0.0, 0.0, 0.0]), (0, 8, True)),
        ((9, [1.0, None, 0.0, 0.0]), (0, 9, True)),
        ((10, [1.0, float("nan"), 0.0]), (0, 10, True)),
        ((11, [float("inf"), 0.0, 0.0]), (0, 11, True)),
        ((12, [1.0, 0.0]), (1, 12, True)),
        ((13, [1.0, 0.1]), (1, 12, False)),
        ((14, [0.0] * 5000 + [1.0]), (1, 14, True)),
        ((15, [0.0] * 5000 + [2.0]), (1, 14, False)),
        ((None, None), (0, None, False)),
    ]
    result_df = group_similar_vectors(make_df(spark, SCHEMA, [row for row, _ in cases]))
    assert_same_rows(
        rows_of(result_df.drop("embedding")),
        [(row[0], *expected) for row, expected in cases],
    )


def test_one_dimensional_vectors(spark):
    assert run_vector_grouping(spark, np.array([[1.0], [-2.0], [5.0]])).tolist() == [
        [1, 0],
        [0, 1],
        [1, 0],
    ]
