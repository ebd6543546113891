"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    The edge count never grows, and the number of iterations grows only logarithmically with component size.
    Neighbourhoods are reduced by partial aggregation, and both sides of every join are materialized first, which lets
    adaptive query execution split the edges of a high-degree node across many tasks.
    """
    oriented = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented.filter(F.col("high") != F.col("low")).distinct())
    while True:
        adjacency = edges.toDF("node", "other").union(edges.select("low", "high"))
        stats = materialize(
            adjacency.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            )
        )
        non_roots = stats.filter(F.col("least") < F.col("node"))
        if non_roots.filter(F.col("degree") > 1).count() == 0:
            return edges.toDF("node", "root")
        edges = materialize(_small_star(materialize(_large_star(edges, non_roots))))


def _large_star(edges: DataFrame, non_roots: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = non_roots.select(F.col("node").alias("low"), "least")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
