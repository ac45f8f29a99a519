"""Test near-duplicate vector detection against the full cosine similarity matrix."""

from math import inf, nan

import numpy as np
import pytest

from feedlake.llm.embedding_dedup import (
    CrossPolytope,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from feedlake.llm.queries import embedding_duplicates
from tests.llm.brute_force import find_components
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import get_sample_dir, table, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def expected_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_components(range(len(unit_vectors)), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in sorted(roots.items())
    ]


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    bases, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(count, dimensions, 2))
    )
    return bases[..., 0], bases @ [cosine, (1 - cosine**2) ** 0.5]


def test_sample_matches_brute_force(spark):
    vectors = np.array([row["embedding"] for row in read_sample_rows("embeddings")])
    assert collect_tuples(
        embedding_duplicates(spark, get_sample_dir("sf0.01"))
    ) == expected_clusters(vectors)


def test_links_in_skewed_buckets_are_counted_once(spark, tiny_blocks, either_scale):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=48) + rng.normal(size=(100, 48)) * 0.1
    vectors = rng.permutation(
        [*cluster, *[cluster[0]] * 50, *rng.normal(size=(150, 48))]
    )
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert collect_tuples(find_near_duplicate_vectors(df)) == expected_clusters(vectors)


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    above = make_pairs_with_cosine(0.950001, 1_000, 64)
    below = make_pairs_with_cosine(0.949999, 300, 63)
    df = table(
        spark,
        VECTORS_SCHEMA,
        enumerate(v.tolist() for side in above + below for v in side),
    )
    link_counts = [
        count
        for _, count in collect_tuples(
            find_near_duplicate_vectors(df), "vec_id", "n_links"
        )
    ]
    assert set(link_counts[:2_000]) <= {0, 1} and np.mean(link_counts[:2_000]) >= 0.995
    assert not any(link_counts[2_000:])


@pytest.mark.parametrize("vectors", [10**3, 10**7, 10**11])
def test_recall_is_independent_of_table_size(vectors):
    index = CrossPolytope.sized_for(vectors, 64, 0.95, 0.99)
    left, right = map(index.buckets, make_pairs_with_cosine(0.95, 1_000, 64))
    shares_bucket = ((left == right[..., :1]) | (right == left[..., :1])).any(
        axis=(1, 2)
    )
    assert shares_bucket.mean() >= 0.975


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(8)) == np.kron(h2, np.kron(h2, h2))).all()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1e300, 2e300])]
    rows += [
        (3, [1e-300, 2e-300]),
        (4, [1.0, 2.0, 0.0]),
        (5, [-1.0, -2.0]),
        (6, [1.0] * 1_000),
    ]
    assert collect_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
        )
    ) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, *range(100, 114)]),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).isEmpty()
