"""Resampling to balance the classes of a training set. Sampling depends only on ids and the seed, so it is reproducible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import draws
from swipewatch.functions.outcomes import is_fraud
from swipewatch.models.dataset import ClassCounts
from swipewatch.operators.lookup import Lookup
from swipewatch.operators.neighbor_descent import approximate_neighbors
from swipewatch.operators.neighbors import nearest_neighbors
from swipewatch.operators.ordering import with_row_number
from swipewatch.operators.sampling import exact_sample
from swipewatch.policy import FRAUD, SEED
from swipewatch.session import run_concurrently, task_count
from swipewatch.sources.workspace import materialize

NEIGHBORS = 5


def undersample(df: DataFrame, counts: ClassCounts, seed: int = SEED) -> DataFrame:
    """Keep all minority-class rows and sample exactly as many majority-class rows without replacement."""
    is_minority = is_fraud() if counts.fraud <= counts.legit else ~is_fraud()
    return df.filter(is_minority).union(
        exact_sample(df.filter(~is_minority), min(counts), max(counts), seed)
    )


def synthetic_count(counts: ClassCounts) -> int:
    """Return how many SMOTE frauds are needed to match the legit count, or 0 with fewer than two to interpolate."""
    return max(counts.legit - counts.fraud, 0) if counts.fraud >= 2 else 0


def _build_neighbor_segments(
    fraud_df: DataFrame, fraud_count: int, k: int, approximate: bool
) -> tuple[Lookup, int]:
    """Return a lookup of line segments from each fraud to its nearest fraud neighbours, and the vector dimension.

    ``segment`` ids are consecutive and start at 1.
    """
    fraud_df = materialize(fraud_df.select("id", "vector"))
    neighbors_df, numbered_df, first_row = run_concurrently(
        fraud_df.sparkSession,
        lambda: (approximate_neighbors if approximate else nearest_neighbors)(
            fraud_df, k
        ),
        lambda: with_row_number(fraud_df, ["id"], row_count=fraud_count),
        fraud_df.first,
    )
    neighbors_per_fraud = max(min(k, fraud_count - 1), 0)
    dimensions = len(first_row["vector"]) if first_row else 0
    vector_bytes = 8 * dimensions + 32
    # Duplicate frauds share the same few neighbours, so this join key can be skewed.
    neighbor_lookup = Lookup(
        fraud_df.toDF("neighbor_id", "end"), ["neighbor_id"], fraud_count, vector_bytes
    )
    segments_df = (
        neighbor_lookup.attach(materialize(neighbors_df), spread_by="id", how="inner")
        .join(numbered_df, "id")
        .select(
            (
                (F.col("position") - 1) * neighbors_per_fraud + F.col("neighbor_rank")
            ).alias("segment"),
            F.col("id").alias("base_id"),
            "neighbor_id",
            F.col("vector").alias("start"),
            "end",
        )
    )
    return (
        Lookup(
            segments_df,
            ["segment"],
            fraud_count * neighbors_per_fraud,
            2 * vector_bytes,
        ),
        dimensions,
    )


def generate_smote_samples(
    train_df: DataFrame,
    counts: ClassCounts,
    k: int = NEIGHBORS,
    seed: int = SEED,
    approximate: bool = False,
) -> DataFrame:
    """Generate SMOTE samples (Chawla et al., 2002) from training rows with ``id``, ``class`` and ``vector``.

    Each output row, keyed by ``synthetic_no``, has a ``vector`` interpolated at fraction ``gap`` between a random
    fraud ``base_id`` and ``neighbor_id``, a random one of its ``k`` nearest frauds. Every fraud has the same number
    of segments, so sampling a segment id uniformly selects both endpoints. Set ``approximate`` when there are too
    many frauds for an exact neighbour search.
    """
    spark = train_df.sparkSession
    num_samples = synthetic_count(counts)
    segment_lookup, dimensions = _build_neighbor_segments(
        train_df.filter(is_fraud()), counts.fraud, k, approximate
    )
    samples_df = (
        spark.range(1, num_samples + 1, numPartitions=task_count(spark, num_samples))
        .toDF("synthetic_no")
        .withColumn(
            "segment",
            draws.choice(
                "synthetic_no", seed, "segment", max(segment_lookup.row_count, 1)
            ),
        )
        .withColumn("gap", draws.uniform("synthetic_no", seed, "gap"))
    )
    # Per-element expressions use codegen, whereas a higher-order array function would be interpreted.
    # With no frauds, only the column type matters.
    element_exprs = [
        f"start[{index}] + gap * (`end`[{index}] - start[{index}])"
        for index in range(dimensions)
    ]
    interpolated = (
        F.expr(f"array({', '.join(element_exprs)})")
        if element_exprs
        else F.col("start")
    )
    return segment_lookup.attach(
        samples_df, spread_by="synthetic_no", how="inner"
    ).select(
        "synthetic_no",
        F.lit(FRAUD).alias("class"),
        "base_id",
        "neighbor_id",
        "gap",
        interpolated.alias("vector"),
    )


def expand_vector_column(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Replace ``vector`` with one column per feature."""
    other_cols = [column for column in df.columns if column != "vector"]
    return df.selectExpr(
        *other_cols,
        *[f"vector[{index}] AS `{name}`" for index, name in enumerate(features)],
    )
