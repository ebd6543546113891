"""Exact top-k inner product search using a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

The VA-file quantizes each component to a cell index of a few bits. Scanning it gives lower and upper bounds on each
score, which prune nearly all vectors. The rest are scored exactly, highest upper bound first, until no remaining
candidate can displace the k-th result. (A high score is a small distance, so upper bounds here are the paper's lower
bounds.)

Only the quantized vectors are compared with every query. The work is split into tiles, each pairing a bounded block
of queries with a bounded shard of pages (a ``shelf``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.sources.workspace import materialize

_PAGES = "ids array<bigint>, rows array<bigint>, low array<bigint>, width array<bigint>, cells binary"
_CANDIDATES = "query_id bigint, query_row bigint, vec_id bigint, vec_row bigint, upper double, place bigint, floor double"
# The first pass scores k times this many candidates per query and tile. Each later pass grows the depth by this factor.
_READ_GROWTH = 8
# Scores are ranked in a type that holds the product of any two 64-bit components.
_WIDE = "decimal(38,0)"


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: ``bits`` per component, vectors per page (sharing a quantization grid) and tile size per task."""

    bits: int = 6
    page_vectors: int = 1024
    tile_vectors: int = 32768
    tile_queries: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 8:
            raise ValueError("a cell number has 1 to 8 bits")


def to_fixed_point(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to an integer ``vector`` of floor(``scale`` * x) and return it with its ``vec_id``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated on id
    and vector, so different vectors with the same id are all kept. A component that overflows 64 bits raises an error.
    """

    def convert_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string("a component of vector %s overflows 64 bits", "vec_id")
        )
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(overflow_error)

    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", convert_component).alias("vector"),
    ).distinct()


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, layout: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``to_fixed_point``. Vectors with the query's own id are excluded.
    Ties are broken by ascending id, and all vectors are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. If either input is empty, so is the result. Other columns are ignored.

    Vectors with the same id are ranked separately, while queries with the same id share one ranking. A top-k score
    that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_id = F.monotonically_increasing_id()
    queries = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    queries = materialize(queries.withColumn("query_row", row_id))
    exact = materialize(
        _limit_duplicate_vectors(vectors.select("vec_id", "vector"), k).withColumn(
            "vec_row", row_id
        )
    )
    candidates = _candidates(queries, exact, k, layout)

    top_k = queries.sparkSession.createDataFrame(
        [], f"query_id bigint, vec_id bigint, score {_WIDE}"
    ).limit(0)
    overflow_error = F.raise_error(
        F.format_string(
            "the score of query %s and %s overflows 64 bits", "query_id", "vec_id"
        )
    )
    score = F.coalesce(_inner_product("bigint"), _inner_product(_WIDE), overflow_error)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    depth = k
    while True:
        depth *= _READ_GROWTH
        batch = candidates.filter(F.col("place") <= depth)
        batch = batch.join(exact.drop("vec_id"), "vec_row").join(
            queries.drop("query_id"), "query_row"
        )
        scored = batch.select("query_id", "vec_id", score.alias("score")).unionByName(
            top_k.drop("rank")
        )
        top_k = materialize(
            scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )
        candidates = materialize(
            _prune_candidates(candidates.filter(F.col("place") > depth), top_k, k)
        )
        if candidates.count() == 0:
            return top_k.withColumn(
                "score", F.coalesce(F.col("score").try_cast("bigint"), overflow_error)
            )


def _inner_product(kind: str) -> Column:
    """Compute the exact inner product of ``query`` and ``vector`` in the SQL type ``kind``, or null on overflow."""

    def multiply(left: Column, right: Column) -> Column:
        return F.try_multiply(
            *[F.coalesce(operand, F.lit(0)).cast(kind) for operand in (left, right)]
        )

    return F.aggregate(
        F.zip_with("query", "vector", multiply),
        F.lit(0).cast(kind),
        lambda acc, x: F.try_add(acc, x),
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the first k + 1 copies of each vector, as later ones cannot appear in a result.

    Spark also applies this limit before the shuffle.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _candidates(
    queries: DataFrame, exact: DataFrame, k: int, layout: IndexConfig
) -> DataFrame:
    """Return each query's candidates after pruning by score bounds, with their rank within the tile as ``place``."""
    num_blocks = max(1, math.ceil(queries.count() / layout.tile_queries))
    num_shards = max(1, math.ceil(exact.count() / layout.tile_vectors))
    bits = layout.bits
    page_vectors = layout.page_vectors

    def build_pages(key: tuple[pa.Scalar], shelf: pa.Table) -> pa.Table:
        pages = [
            page | {"shelf": key[0].as_py()}
            for page in _quantize_pages(shelf, bits, page_vectors)
        ]
        return pa.Table.from_pylist(pages)

    def hash_bucket(col_name: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(col_name), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_buckets - 1)))

    sharded = exact.withColumn("shelf", hash_bucket("vec_id", num_shards))
    pages = (
        sharded.groupBy("shelf")
        .applyInArrow(build_pages, f"{_PAGES}, shelf bigint")
        .withColumn("block", explode_buckets(num_blocks))
    )
    tiled_queries = queries.withColumns(
        {
            "block": hash_bucket("query_id", num_blocks),
            "shelf": explode_buckets(num_shards),
        }
    )
    left, right = (df.groupBy("block", "shelf") for df in (tiled_queries, pages))
    candidates = materialize(
        left.cogroup(right).applyInArrow(
            lambda block, tile_pages: _scan_tile(block, tile_pages, k, bits),
            _CANDIDATES,
        )
    )

    thresholds = materialize(
        candidates.groupBy("query_id").agg(F.max("floor").alias("floor"))
    )
    return materialize(
        candidates.drop("floor")
        .join(thresholds, "query_id")
        .filter("upper >= floor")
        .drop("floor")
    )


def _prune_candidates(candidates: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    kth_result = top_k.filter(F.col("rank") == k).select(
        "query_id", F.col("vec_id").alias("last_id"), "score"
    )
    wins_tie = (F.col("upper") == F.col("score")) & (F.col("vec_id") < F.col("last_id"))
    return (
        candidates.join(kth_result, "query_id")
        .filter((F.col("upper") > F.col("score")) | wins_tie)
        .select(candidates.columns)
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same length."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _quantize_pages(shelf: pa.Table, bits: int, page_vectors: int) -> Iterator[dict]:
    """Yield quantized pages in id order. Each splits its own per-component range into cells of equal ``width``."""
    shelf = shelf.sort_by("vec_id")
    for start in range(0, shelf.num_rows, page_vectors):
        page = shelf.slice(start, page_vectors)
        values = _to_padded_matrix(page["vector"])
        low = values.min(axis=0)
        # The difference between two int64 values can overflow int64, so view it as uint64.
        offsets = (values - low).view(np.uint64)
        width = (offsets.max(axis=0) >> bits) + 1
        cell_bits = np.unpackbits(
            (offsets // width).astype(np.uint8)[..., None], axis=2
        )[..., -bits:]
        grid = {
            "low": low,
            "width": width.view(np.int64),
            "cells": np.packbits(cell_bits).tobytes(),
        }
        yield {
            "ids": page["vec_id"].to_numpy(),
            "rows": page["vec_row"].to_numpy(),
            **grid,
        }


def _score_bounds(
    queries: np.ndarray, page: dict, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate scores against a page's cell centres, and an error bound for each query."""
    low = np.array(page["low"])
    width = np.array(page["width"])
    shape = (len(page["ids"]), len(page["low"]), bits)
    cell_bits = np.unpackbits(
        np.frombuffer(page["cells"], np.uint8), count=math.prod(shape)
    ).reshape(shape)
    shared_dims = min(queries.shape[1], len(low))
    width = width.view(np.uint64)
    radius = (width - 1) / 2
    centres = (
        low + radius + width * (np.packbits(cell_bits, axis=2)[..., 0] >> (8 - bits))
    )[:, :shared_dims]
    queries = queries[:, :shared_dims]
    radius = radius[:shared_dims]
    # These sums are exact in float64 unless they are very large, in which case this term bounds the rounding error.
    rounding_error = np.floor(
        np.abs(queries)
        @ (np.abs(centres).max(axis=0) + radius)
        * shared_dims
        * 2.0**-48
    )
    return queries @ centres.T, (np.abs(queries) @ radius + rounding_error)[:, None]


def _scan_tile(block: pa.Table, tile_pages: pa.Table, k: int, bits: int) -> pa.Table:
    """Return a tile's candidates: vectors whose upper bound is at least ``floor``, the k-th highest lower bound.

    ``place`` ranks each query's candidates from 1, by descending upper bound and then by id.
    """
    query_ids = block["query_id"].to_numpy()
    queries = _to_padded_matrix(block["query"]).astype(np.float64)
    top_lower_bounds = np.full((len(queries), k), -np.inf)
    query_indices = np.empty(0, np.int64)
    candidates = np.empty((0, 2), np.int64)
    upper_bounds = np.empty(0)
    for page in tile_pages.to_pylist():
        ids = np.array(page["ids"])
        scores, error_bound = _score_bounds(queries, page, bits)
        is_self_match = query_ids[:, None] == ids
        scores[is_self_match] = -np.inf
        top_lower_bounds = np.partition(
            np.hstack([top_lower_bounds, scores - error_bound]), -k, axis=1
        )[:, -k:]
        upper = scores + error_bound
        threshold = top_lower_bounds[:, :1]
        # When bounds are exact, only the first k vectors tied at the threshold can appear in the result.
        is_tied = (upper == threshold) & (error_bound == 0)
        row, column = np.nonzero(
            (upper >= threshold)
            & ~is_self_match
            & ~(is_tied & (is_tied.cumsum(axis=1) > k))
        )
        page_candidates = np.column_stack([ids, page["rows"]])[column]
        query_indices, candidates, upper_bounds = map(
            np.concatenate,
            (
                (query_indices, row),
                (candidates, page_candidates),
                (upper_bounds, upper[row, column]),
            ),
        )
        keep_mask = upper_bounds >= top_lower_bounds[query_indices, 0]
        query_indices = query_indices[keep_mask]
        candidates = candidates[keep_mask]
        upper_bounds = upper_bounds[keep_mask]
    vec_ids, vec_rows = candidates.T
    order = np.lexsort((vec_ids, -upper_bounds, query_indices))
    query_indices = query_indices[order]
    ranks = (
        np.arange(len(query_indices))
        - np.searchsorted(query_indices, query_indices)
        + 1
    )
    query_cols = {
        "query_id": query_ids[query_indices],
        "query_row": block["query_row"].to_numpy()[query_indices],
    }
    candidate_cols = {
        "vec_id": vec_ids[order],
        "vec_row": vec_rows[order],
        "upper": upper_bounds[order],
        "place": ranks,
    }
    return pa.table(
        {**query_cols, **candidate_cols, "floor": top_lower_bounds[query_indices, 0]}
    )
