"""Score streaming messages and decide in real time whether to block, review or clear each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import validity
from swipewatch.functions.outcomes import SCORE_PLACES, flagged
from swipewatch.models import scoring
from swipewatch.policy import BLOCK_THRESHOLD, OPERATING_THRESHOLD
from swipewatch.sources.storage import read_folder
from swipewatch.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_messages,
    start_query,
)


def with_decisions(
    df: DataFrame,
    model_df: DataFrame,
    review_threshold: float = OPERATING_THRESHOLD,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Compute ``fraud_prob`` and ``decision`` from a model table. Rows with invalid time or amount are ``unscored``."""
    is_scorable = validity.valid_time() & validity.valid_amount()
    scored_df = scoring.with_row_level_features(df).withColumn(
        "fraud_prob", F.when(is_scorable, scoring.predict_probability(model_df))
    )
    decision = (
        F.when(F.isnull("fraud_prob"), "unscored")
        .when(flagged(block_threshold), "block")
        .when(flagged(review_threshold), "review")
        .otherwise("clear")
    )
    rounded_prob = F.round("fraud_prob", SCORE_PLACES).alias("fraud_prob")
    return scored_df.select(
        "id", "arrival_seconds", rounded_prob, decision.alias("decision")
    )


def start(
    feed_df: DataFrame,
    model_df: DataFrame,
    output_dir: str,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Start the decision query. Scoring runs before deduplication to shuffle 4 columns instead of 34."""
    writer = deduplicate_messages(with_decisions(feed_df, model_df)).writeStream.format(
        "parquet"
    )
    return start_query(
        feed_df.sparkSession,
        writer.option("path", f"{output_dir}/decisions"),
        output_dir,
        options,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the decisions written so far."""
    return read_folder(
        spark,
        f"{output_dir}/decisions",
        "id bigint, fraud_prob double, decision string",
    )
