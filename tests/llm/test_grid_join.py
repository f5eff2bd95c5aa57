import numpy as np
import pytest

from shadowsift.llm.grid_join import (
    find_candidate_intervals,
    find_near_duplicate_vectors,
)
from shadowsift.sources.local import create_local_df
from tests.llm.brute_force import cluster_vectors
from tests.llm.corpora import add_clashing_columns
from tests.support import INF, NAN, assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_rows():
    """Build clusters near the cosine similarity threshold, a transitive chain, duplicates and unmatched vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    points = centroids[rng.integers(12, size=300)] + 0.15 * rng.normal(size=(300, 6))
    vectors = [(vector * rng.uniform(0.1, 9), i % 2) for i, vector in enumerate(points)]
    vectors += [([np.cos(angle), np.sin(angle)], 0) for angle in np.arange(0, 3, 0.15)]
    vectors += [(centroids[0], 1)] * 150
    vectors += [
        ([1.0, 0.0], None),
        ([0.0, 0.0], 0),
        ([], 0),
        ([1.0, None], 0),
        ([1.0, NAN], 0),
        ([INF, 0.0], 0),
    ] * 2
    rows = [
        (int(vec_id), list(vector), label)
        for vec_id, (vector, label) in zip(rng.permutation(999) - 99, vectors)
    ]
    return [*rows, (1000, None, 0), (1001, None, 0), (1002, [1.0, 0.0, 0.0], 0)]


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_near_duplicate_clusters_match_brute_force(spark, block_rows):
    rows = make_clustered_rows()
    df = add_clashing_columns(
        create_local_df(spark, [*rows, *rows[:5], (None, [1.0, 0.0], 0)], SCHEMA)
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df, grid_dimensions=3, block_rows=block_rows),
        cluster_vectors(rows, 0.98),
    )


def test_extreme_norms_do_not_overflow_or_underflow(spark):
    df = create_local_df(
        spark, [(1, [1e300, 1e300], 0), (2, [1e-300, 1e-300], 0)], SCHEMA
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_prunes_distant_intervals_without_missing_close_pairs():
    points = np.random.default_rng(1).uniform(size=(3000, 2))
    epsilon = 0.03
    points = points[np.lexsort((points // epsilon).T[::-1])]
    candidate_mask = np.zeros((len(points), len(points)), dtype=bool)
    for left, right in find_candidate_intervals(points, points, epsilon):
        candidate_mask[left, right] = True
    assert candidate_mask[
        np.linalg.norm(points[:, None] - points, axis=2) <= epsilon
    ].all()
    assert candidate_mask.mean() < 0.25
