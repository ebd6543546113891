"""Exact nearest-neighbour self-join over Voronoi cells, based on Lu, Shen, Chen and Ooi (VLDB 2012).

Points are clustered into cells. Each query point gets an upper bound on its k-th neighbour distance from nearby points
and probes only the cells within that bound. Large cells are salted into blocks and their queries into shards, so each
task compares two sets of bounded size and emits at most k rows per query.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import draws
from swipewatch.operators import distances
from swipewatch.policy import SEED
from swipewatch.session import task_count
from swipewatch.sources.workspace import materialize

NEIGHBOR_SCHEMA = "id bigint, neighbor_rank int, neighbor_id bigint, distance double"

# Limits the size of the broadcast centroids and per-cell tables.
MAX_CELLS = 2**14
BLOCK_ROWS = 8192
# Target points per cell. High-dimensional searches probe most cells anyway, so large cells reduce shuffle volume.
CELL_POINTS = 4096

_SAMPLED_POINTS_PER_CELL = 64
_CLUSTERING_PASSES = 4
# Maximum number of same-cell points used to bound a point's k-th neighbour distance.
_BOUNDING_POINTS = 1024


def nearest_neighbors(
    points: DataFrame,
    k: int,
    cell_points: int = CELL_POINTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each point (``id``, ``vector``), excluding the point itself.

    Distances are Euclidean, and ties are broken by lower id. Cell pruning depends on how well the points cluster;
    in high dimensions the search compares most pairs, so use ``neighbor_descent`` instead.
    """
    spark = points.sparkSession
    points = materialize(points.select("id", "vector"))
    count = points.count()
    if count < 2:
        return spark.createDataFrame([], NEIGHBOR_SCHEMA)
    cells = _Cells.of(
        points.coalesce(task_count(spark, count, cell_points)),
        count,
        k,
        cell_points,
        block_rows,
    )
    return cells.search(k)


@dataclass(frozen=True)
class _Cells:
    """Voronoi index holding ``points`` with their assigned ``cell``, neighbour ``candidates`` and the centroids."""

    points: DataFrame
    candidates: DataFrame
    centres: Broadcast
    block_rows: int

    @classmethod
    def of(
        cls, points: DataFrame, count: int, k: int, cell_points: int, block_rows: int
    ) -> "_Cells":
        centroids = points.sparkSession.sparkContext.broadcast(
            _fit_centroids(points, count, cell_points)
        )
        assigned_df = materialize(
            points.mapInArrow(
                lambda batches: distances.assign_nearest_cell(batches, centroids.value),
                "id bigint, vector array<double>, cell int",
            )
        )
        return cls(
            assigned_df,
            materialize(_drop_excess_duplicates(assigned_df, k)),
            centroids,
            block_rows,
        )

    def search(self, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbours of every point."""
        probes = self._visits(k)
        block_counts = _salt_counts_per_cell(self.candidates, self.block_rows, "blocks")
        shard_counts = _salt_counts_per_cell(probes, self.block_rows, "shards")

        def add_salts(df: DataFrame, block: Column, shard: Column) -> DataFrame:
            joined_df = df.join(block_counts, "cell").join(shard_counts, "cell")
            return joined_df.select(
                *df.columns, block.alias("block"), shard.alias("shard")
            )

        queries = add_salts(probes, _explode_salts("blocks"), _hash_salt("shards"))
        candidates = add_salts(
            self.candidates, _hash_salt("blocks"), _explode_salts("shards")
        )
        group_keys = ["cell", "block", "shard"]
        neighbors_df = (
            queries.groupBy(*group_keys)
            .cogroup(candidates.groupBy(*group_keys))
            .applyInArrow(
                lambda query_shard, block: distances.find_nearest_in_block(
                    query_shard, block, k
                ),
                "id bigint, neighbor_id bigint, distance double",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbor_id")
        )
        ranked_df = neighbors_df.select(
            "id", rank.alias("neighbor_rank"), "neighbor_id", "distance"
        )
        return ranked_df.filter(F.col("neighbor_rank") <= k)

    def _visits(self, k: int) -> DataFrame:
        centroids = self.centres
        block_counts = _salt_counts_per_cell(
            self.points, min(self.block_rows, _BOUNDING_POINTS), "blocks"
        )
        probe_plan = (
            self.points.join(block_counts, "cell")
            .withColumn("block", _hash_salt("blocks"))
            .groupBy("cell", "block")
            .applyInArrow(
                lambda block: distances.plan_cell_probes(block, centroids.value, k),
                "id bigint, vector array<double>, `limit` double, cell array<int>",
            )
        )
        return materialize(probe_plan).withColumn("cell", F.explode("cell"))


def _fit_centroids(points: DataFrame, count: int, cell_points: int) -> np.ndarray:
    """Fit approximate k-means centroids on a sample. Their quality affects performance only, not correctness."""
    cell_count = max(2, min(MAX_CELLS, count // cell_points))
    sample_df = points.filter(
        draws.uniform("id", SEED, "centres")
        < cell_count * _SAMPLED_POINTS_PER_CELL / count
    )
    kmeans = KMeans(
        k=cell_count, initMode="random", maxIter=_CLUSTERING_PASSES, seed=SEED
    )
    return np.array(
        kmeans.fit(
            sample_df.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _salt_counts_per_cell(
    df: DataFrame, rows_per_salt: int, output_col: str
) -> DataFrame:
    return F.broadcast(
        df.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_salt).alias(output_col))
    )


def _hash_salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))


def _drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 lowest ids per vector. Ties are broken by lower id, so the rest can never be neighbours.

    Spark also applies this limit before the shuffle, so a heavily duplicated vector cannot overload one task.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        points.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
