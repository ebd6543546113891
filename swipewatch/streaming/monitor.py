"""Join streaming scores with streaming labels and maintain an hourly confusion matrix per model.

Either side may arrive first, with unbounded delay, so no event can be evicted. A stream-stream join would keep the
full history in its state stores, so the required columns are written to a Parquet log instead. Each micro-batch scans
only the id ranges it covers and shuffles only the logged events with matching ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import clock, outcomes
from swipewatch.operators.lookup import broadcast_if_small
from swipewatch.operators.pruning import find_covering_ranges, in_ranges
from swipewatch.policy import DEFAULT_COSTS, DEFAULT_THRESHOLD, Costs
from swipewatch.sources.storage import BatchLog, SnapshotTable
from swipewatch.sources.workspace import materialize
from swipewatch.streaming.runtime import CATCH_UP, StreamOptions, start_query

_KEYS = ("model", "hour_index")
# Score events populate ``model`` and ``is_flagged``; label events populate ``class`` and ``hour_index``.
_EVENT_SCHEMA = "id bigint, model string, is_flagged boolean, class int, hour_index int"
_MATRIX_SCHEMA = "model string, hour_index int, tp bigint, fp bigint, fn bigint, tn bigint, total_cost bigint"


def _confusion_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/hourly_confusion", _MATRIX_SCHEMA)


def filter_history_by_batch_ids(
    history_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the historical events whose ``id`` appears in the batch."""
    ids_df = materialize(batch_df.select("id").distinct())
    pruned_df = history_df.filter(
        in_ranges("id", find_covering_ranges(ids_df, F.col("id")))
    )
    return pruned_df.join(broadcast_if_small(ids_df), "id", "left_semi")


def _get_new_labelled_scores(event_log: BatchLog, batch_id: int) -> DataFrame:
    """Return the score-label pairs completed by a logged batch. Duplicate scores count from their first occurrence."""
    batch_col = F.col("batch_id")
    is_score = F.isnotnull("model")
    events_df = event_log.read().filter(batch_col == batch_id)
    if batch_id > 0:
        events_df = events_df.unionByName(
            filter_history_by_batch_ids(event_log.read(before=batch_id), events_df)
        )
    scores_df = (
        events_df.filter(is_score)
        .groupBy("id", "model", "is_flagged")
        .agg(F.min(batch_col).alias("scored_in"))
    )
    labels_df = events_df.filter(~is_score).select(
        "id", "class", "hour_index", batch_col.alias("labelled_in")
    )
    return scores_df.join(labels_df, "id").filter(
        F.greatest("scored_in", "labelled_in") == batch_id
    )


def start(
    scores_df: DataFrame,
    transactions_df: DataFrame,
    output_dir: str,
    options: StreamOptions = CATCH_UP,
    threshold: float = DEFAULT_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
) -> StreamingQuery:
    """Start the monitoring query. New matches are added to the previous batch's totals, so replays are idempotent."""
    predictions_df = scores_df.filter(F.isnotnull("fraud_prob")).select(
        F.col("txn_id").alias("id"),
        "model",
        outcomes.flagged(threshold).alias("is_flagged"),
    )
    labels_df = transactions_df.select(
        "id", "class", clock.period(clock.HOUR).alias("hour_index")
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        event_log = BatchLog(spark, f"{output_dir}/events", _EVENT_SCHEMA)
        table = _confusion_table(spark, output_dir)
        event_log.append(batch_df.sortWithinPartitions("id"), batch_id)
        counts_df = (
            _get_new_labelled_scores(event_log, batch_id)
            .groupBy(*_KEYS)
            .agg(*outcomes.confusion_counts(F.col("is_flagged")))
        )
        previous_version = table.latest(before=batch_id)
        if previous_version is not None:
            combined_df = counts_df.union(
                table.read(previous_version).select(counts_df.columns)
            )
            counts_df = combined_df.groupBy(*_KEYS).agg(
                *[F.sum(cell).alias(cell) for cell in outcomes.CONFUSION_CELLS]
            )
        table.write(
            counts_df.withColumn("total_cost", outcomes.total_cost(*costs)), batch_id
        )

    events_df = predictions_df.unionByName(labels_df, allowMissingColumns=True)
    return start_query(
        scores_df.sparkSession,
        events_df.writeStream.foreachBatch(update_counts),
        output_dir,
        options,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the hourly confusion counts and costs as of the latest micro-batch."""
    return _confusion_table(spark, output_dir).read()
