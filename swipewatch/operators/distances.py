"""Executor-side NumPy kernels for nearest-neighbour search. Each function processes a size-bounded block of points."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of query points per distance matrix.
_CHUNK_ROWS = 256
# Error bound for squared distances computed by matrix multiplication, relative to the vectors' squared norms.
_RELATIVE_ERROR = 1e-12

_NEIGHBOR_PAIR_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.float64()}
)


def _to_vector_matrix(block: pa.Table) -> np.ndarray:
    return (
        block["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.num_rows, -1)
    )


def _iter_chunks(block: pa.Table) -> Iterator[pa.Table]:
    return (
        block.slice(start, _CHUNK_ROWS)
        for start in range(0, block.num_rows, _CHUNK_ROWS)
    )


def _squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise squared distance matrix and a floating-point error bound for each query point."""
    query_sq_norms = np.einsum("ij,ij->i", queries, queries)
    target_sq_norms = np.einsum("ij,ij->i", targets, targets)
    sq_dists = (-2 * queries) @ targets.T
    sq_dists += query_sq_norms[:, None]
    sq_dists += target_sq_norms
    return sq_dists, _RELATIVE_ERROR * (query_sq_norms + target_sq_norms.max())


def _kth_smallest(sq_dists: np.ndarray, k: int) -> np.ndarray:
    if sq_dists.shape[1] < k:
        return np.full(len(sq_dists), np.inf)
    return np.partition(sq_dists, k - 1, axis=1)[:, k - 1]


def assign_nearest_cell(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add ``cell``, the index of each point's nearest centroid."""
    for batch in batches:
        chunks = _iter_chunks(pa.Table.from_batches([batch]))
        cells = [
            _squared_distances(_to_vector_matrix(chunk), centroids)[0].argmin(axis=1)
            for chunk in chunks
        ]
        yield batch.append_column("cell", pa.array(np.concatenate(cells), pa.int32()))


def assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], center: np.ndarray, planes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each ``id`` with its LSH ``buckets``: one sign-bit hash per set of hyperplanes through ``center``."""
    for batch in batches:
        sign_bits = (
            np.tensordot(
                _to_vector_matrix(pa.Table.from_batches([batch])) - center,
                planes,
                axes=(1, 2),
            )
            > 0
        )
        buckets = sign_bits @ (1 << np.arange(planes.shape[1]))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
            }
        )


def plan_cell_probes(block: pa.Table, centroids: np.ndarray, k: int) -> pa.Table:
    """Return each point's cells to probe (``cell``) and an upper bound (``limit``) on its k-th squared distance.

    The bound comes from the block's own points. Every point in another cell lies beyond the hyperplane bisecting the
    two centroids, so a cell whose hyperplane is outside the bound cannot contain a neighbour and is pruned.
    """
    block_vectors = _to_vector_matrix(block)
    block_cell = block["cell"][0].as_py()
    centroid_gaps = np.linalg.norm(centroids - centroids[block_cell], axis=1)
    limits, probe_cells = [], []
    for chunk in _iter_chunks(block):
        queries = _to_vector_matrix(chunk)
        block_sq_dists, block_error = _squared_distances(queries, block_vectors)
        limit = _kth_smallest(block_sq_dists, k + 1) + block_error
        centroid_sq_dists, centroid_error = _squared_distances(queries, centroids)
        margins = (
            centroid_sq_dists
            - centroid_sq_dists[:, [block_cell]]
            - 4 * (centroid_error + block_error)[:, None]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            boundary_ratios = np.where(
                margins > 0,
                margins / (2 * centroid_gaps * np.sqrt(limit)[:, None]),
                0.0,
            )
        limits.extend(limit)
        probe_cells.extend(np.flatnonzero(row <= 1) for row in boundary_ratios)
    return pa.table(
        {
            "id": block["id"],
            "vector": block["vector"],
            "limit": pa.array(limits, pa.float64()),
            "cell": pa.array(probe_cells, pa.list_(pa.int32())),
        }
    )


def find_nearest_in_block(query_table: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Find up to ``k`` nearest neighbours in the block within each query's ``limit``, breaking ties by lower id.

    Candidates are selected by matrix multiplication; the returned distances are recomputed from vector differences.
    """
    results = [_NEIGHBOR_PAIR_SCHEMA.empty_table()]
    if block.num_rows == 0:
        return results[0]
    block_vectors = _to_vector_matrix(block)
    block_ids = block["id"].to_numpy()
    for chunk in _iter_chunks(query_table):
        queries = _to_vector_matrix(chunk)
        query_ids = chunk["id"].to_numpy()
        sq_dists, error = _squared_distances(queries, block_vectors)
        cutoff = (
            np.minimum(
                _kth_smallest(sq_dists, k + 1) + error, chunk["limit"].to_numpy()
            )
            + error
        )
        rows, columns = np.nonzero(sq_dists <= cutoff[:, None])
        non_self_mask = query_ids[rows] != block_ids[columns]
        rows = rows[non_self_mask]
        columns = columns[non_self_mask]
        distances = np.linalg.norm(queries[rows] - block_vectors[columns], axis=1)
        order = np.lexsort((block_ids[columns], distances, rows))
        top_k_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        pair_columns = [query_ids[rows], block_ids[columns], distances]
        results.append(
            pa.table(
                [column[top_k_indices] for column in pair_columns],
                schema=_NEIGHBOR_PAIR_SCHEMA,
            )
        )
    return pa.concat_tables(results)
