"""Repartitioning for skewed scans that would leave most cores idle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.session import task_count
from swipewatch.sources.workspace import materialize

# Below this many rows per task, scheduling overhead outweighs the gain from parallelism.
_MIN_ROWS_PER_TASK = 5000


def spread(
    df: DataFrame,
    *key_cols: str,
    reused: bool = False,
    min_rows: int = _MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition by a unique key before expensive per-row work, but only if skew would cause a straggler task.

    A gzip file or a Parquet file with one row group is not splittable, regardless of size. The skew check reads no
    columns, and well-partitioned tables, which include all large ones, are not shuffled. Set ``reused`` if the result
    is read many times, to avoid repeating the slow scan, and lower ``min_rows`` per task if rows are expensive.
    """
    spark = df.sparkSession
    total_rows, max_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not total_rows or max_rows <= 2 * max(
        min_rows, total_rows / spark.sparkContext.defaultParallelism
    ):
        return df
    repartitioned_df = df.repartition(
        task_count(spark, total_rows, min_rows), *key_cols
    )
    return materialize(repartitioned_df) if reused else repartitioned_df
