"""Compare nearest-neighbor search against a brute-force distance matrix."""

import numpy as np
import pytest
from swipewatch.operators.neighbors import nearest_neighbors
from swipewatch.sources.tables import small_table
from tests.support import distance_matrix

K = 5


def search(spark, vectors, search_fn=nearest_neighbors, **options):
    points_df = small_table(
        spark, id=range(len(vectors)), vector=vectors.tolist()
    ).repartition(3)
    return (
        search_fn(points_df, K, **options)
        .toArrow()
        .to_pandas()
        .sort_values(["id", "neighbor_rank"])
    )


def make_edge_case_points(dimensions: int):
    """Generate clusters, extreme outliers, a lattice with tied distances, and copies of one point (a third of rows)."""
    rng = np.random.default_rng(5)
    clusters = rng.normal(size=(260, dimensions)) + 20 * rng.integers(3, size=(260, 1))
    lattice = rng.integers(3, size=(130, dimensions)).astype(float)
    outliers = 1e6 * rng.normal(size=(4, dimensions))
    return rng.permutation(
        np.vstack([clusters, lattice, outliers, np.tile(clusters[0], (200, 1))])
    )


@pytest.mark.parametrize("dimensions", [2, 39])
def test_exact_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, dimensions
):
    vectors = make_edge_case_points(dimensions)
    actual = search(spark, vectors, cell_points=40, block_rows=64)
    distances = distance_matrix(vectors)
    expected_ids = np.argsort(distances, axis=1, kind="stable")[:, :K]
    assert actual["neighbor_id"].tolist() == expected_ids.ravel().tolist()
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[actual["id"], actual["neighbor_id"]]
    )


def assert_approximately_nearest(actual, vectors):
    distances = distance_matrix(vectors)
    exact_knn_distances = np.sort(distances, axis=1)[:, :K]

    assert actual.groupby("id")["neighbor_id"].nunique().tolist() == [K] * len(vectors)
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[actual["id"], actual["neighbor_id"]]
    )
    assert (
        np.mean(actual["distance"] <= exact_knn_distances[actual["id"], -1] + 1e-9)
        >= 0.85
    )
    assert actual["distance"].mean() <= 1.02 * exact_knn_distances.mean()
