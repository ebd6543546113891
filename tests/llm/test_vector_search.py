"""Tests for vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import vector_search
from swipewatch.llm.vector_search import IndexConfig, to_fixed_point, top_inner_products
from tests.llm.support import table, sort_for_comparison, with_clashing_columns


def make_vector_table(spark, vectors: dict):
    return table(
        spark, list(vectors.items()), vec_id="int64", vector=pa.list_(pa.int64())
    )


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        candidate_ids = vectors.keys() - {query_id}
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def edge_case_vectors() -> dict:
    """Return random, tied lattice, zero, short, empty and large-magnitude vectors; a third are identical."""
    rng = np.random.default_rng(11)
    uniform = rng.integers(-200, 200, size=(150, 12)).tolist()
    lattice = rng.integers(-1, 2, size=(60, 12)).tolist()
    large = (2**28 + rng.integers(3, size=(8, 12))).tolist()
    vectors = [*uniform, *lattice, *large, *[uniform[0]] * 110, [0] * 12, [5, -3], []]
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors))


@pytest.mark.parametrize(
    "layout",
    [
        IndexConfig(),
        IndexConfig(bits=1, page_vectors=7, tile_vectors=60, tile_queries=50),
    ],
)
def test_results_are_exact_regardless_of_quantization_and_tile_size(cramped, layout):
    vectors = edge_case_vectors()
    vectors_df = with_clashing_columns(make_vector_table(cramped, vectors))
    result_df = top_inner_products(vectors_df, vectors_df, 5, layout)
    assert sort_for_comparison(result_df.collect()) == sort_for_comparison(
        brute_force_top_k(vectors, vectors, 5)
    )


@pytest.mark.parametrize("queries, vectors", [(0, 3), (2, 0), (1, 1), (3, 3)])
def test_handles_small_and_empty_inputs(spark, queries, vectors):
    query_vectors, index_vectors = (
        {vec_id: [vec_id, 1] for vec_id in range(count)} for count in (queries, vectors)
    )
    result_df = top_inner_products(
        make_vector_table(spark, query_vectors),
        make_vector_table(spark, index_vectors),
        5,
    )
    assert sort_for_comparison(result_df.collect()) == sort_for_comparison(
        brute_force_top_k(query_vectors, index_vectors, 5)
    )


def test_candidate_scan_prunes_most_vectors(spark, monkeypatch):
    vectors = dict(
        enumerate(
            np.random.default_rng(12)
            .normal(0, 32, size=(3000, 64))
            .astype(int)
            .tolist()
        )
    )
    queries = {-1: [0] * 64} | {vec_id: vectors[vec_id] for vec_id in range(19)}
    scan = vector_search._candidates
    candidate_dfs = []
    monkeypatch.setattr(
        vector_search,
        "_candidates",
        lambda *args: candidate_dfs.append(scan(*args)) or candidate_dfs[0],
    )
    result_df = top_inner_products(
        make_vector_table(spark, queries), make_vector_table(spark, vectors), 5
    )
    assert sort_for_comparison(result_df.collect()) == sort_for_comparison(
        brute_force_top_k(queries, vectors, 5)
    )
    assert candidate_dfs[0].count() < 0.03 * len(queries) * len(vectors)


def test_drops_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [2.0**30],
        [],
    ]
    rows = [*enumerate(embeddings), (None, [1.0]), (0, [0.5, -0.001]), (0, [0.75, 0.0])]
    result_df = to_fixed_point(
        with_clashing_columns(
            table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))
        )
    )
    assert sorted(result_df.collect()) == [
        (0, [128, -1]),
        (0, [192, 0]),
        (5, [2**38]),
        (6, []),
    ]


def test_ranking_includes_large_vectors_and_duplicate_ids(spark):
    large_rows = [
        (1, [2.0**30, 0.0]),
        (2, [2.0**54, -(2.0**54)]),
        (3, [-(2.0**55), 0.0]),
    ]
    rows = [
        (0, [1.0, 1.0]),
        *large_rows,
        (4, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = to_fixed_point(
        table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))
    )
    actual = sorted(
        top_inner_products(
            vectors_df.filter("vec_id = 0"), vectors_df, 5, IndexConfig(bits=1)
        ).collect()
    )
    assert [row[2:] for row in actual] == [
        (1, 2**46),
        (4, 2**17),
        (4, 2**16),
        (2, 0),
        (5, -(2**16)),
    ]


def test_raises_on_int64_overflow(spark):
    with pytest.raises(Exception, match="vector 5 overflows"):
        to_fixed_point(
            table(
                spark, [(5, [1e30])], vec_id="int64", embedding=pa.list_(pa.float32())
            )
        ).collect()
    with pytest.raises(Exception, match="query 0 and 1 overflows"):
        top_inner_products(
            make_vector_table(spark, {0: [2**32]}),
            make_vector_table(spark, {1: [2**31]}),
            1,
        ).collect()
