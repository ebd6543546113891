"""Jobs that score all transactions and publish the predictions table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import evaluation, published
from swipewatch.analytics.features import build_feature_variant
from swipewatch.functions.outcomes import flagged
from swipewatch.models import experiments, scoring, split
from swipewatch.operators.balance import spread
from swipewatch.policy import DEFAULT_COSTS, OPERATING_THRESHOLD, Costs
from swipewatch.session import run_concurrently
from swipewatch.sources import files, storage
from swipewatch.sources.results import Results
from swipewatch.sources.tables import PREDICTION_FOLDER, read_table, read_transactions
from swipewatch.sources.workspace import output_folder

__all__ = [
    "score_transactions",
    "published_model_report",
    "report_published_predictions",
]

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "model_predictions"

# Sidecar file in the predictions folder that records the threshold used for ``pred_optimal``.
_THRESHOLD_FILE = "_THRESHOLD"


def store_predictions(
    scored: DataFrame,
    path: str,
    optimal_threshold: float = OPERATING_THRESHOLD,
    table_name: str = PREDICTIONS_TABLE,
) -> DataFrame:
    """Overwrite a predictions table and log detection metrics per threshold for the stored non-training rows."""
    stored = storage.publish_table(
        scoring.predictions(scored, optimal_threshold), path, table_name
    )
    files.write_text(
        stored.sparkSession, f"{path}/{_THRESHOLD_FILE}", repr(optimal_threshold)
    )
    agg_exprs = evaluation.detection_aggregates(
        *map(flagged, evaluation.STORED_DECISIONS)
    )
    out_of_sample = stored.filter(F.col("split") != split.TRAIN)
    log.info(
        "rows of %s outside train: %s",
        table_name,
        out_of_sample.agg(*agg_exprs).first().asDict(),
    )
    return stored


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score every transaction with the saved model, tag it as train or test, and publish the predictions.

    Uses the best model saved by a training job in ``model_dir`` if given, otherwise the ``saved_model`` table.
    ``pred_optimal`` uses ``threshold``, falling back to the threshold saved with the model and then to 0.46.
    """
    transactions = read_transactions(spark, data_dir)

    def apply_model() -> tuple[DataFrame, float]:
        if model_dir is not None:
            model = experiments.load_best(Results(spark, model_dir))
            return (
                model.score(build_feature_variant(transactions, model.feature_form)),
                model.threshold,
            )
        probability = scoring.predict_probability(
            read_table(spark, data_dir, "saved_model")
        )
        feature_rows = scoring.with_row_level_features(spread(transactions, "id"))
        return feature_rows.withColumn("fraud_prob", probability), OPERATING_THRESHOLD

    (scored, saved_threshold), is_train = run_concurrently(
        spark, apply_model, lambda: split.is_in_train_split(transactions)
    )
    path = f"{output_folder(spark, 'predictions', output_dir)}/{PREDICTION_FOLDER}"
    optimal_threshold = saved_threshold if threshold is None else threshold
    return store_predictions(
        scored.withColumn("split", split.split_name(is_train)), path, optimal_threshold
    )


def published_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Publish the predictions and evaluate them on the test set to validate the operating threshold."""
    predictions = score_transactions(spark, data_dir, output_dir, model_dir)
    return evaluation.full_report(evaluation.held_out(predictions), costs)


def report_published_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return all twelve evaluation and threshold reports on the published test predictions as one long-format table.

    ``data_dir`` may be the output folder of any scoring job. If it contains no predictions, they are first
    generated with its ``saved_model`` and published.
    """
    path = f"{data_dir}/{PREDICTION_FOLDER}"
    if not files.exists(spark, path):
        folder = output_folder(spark, "predictions", output_dir)
        score_transactions(spark, data_dir, folder)
        path = f"{folder}/{PREDICTION_FOLDER}"
    optimal_threshold = float(
        files.read_text(spark, f"{path}/{_THRESHOLD_FILE}") or OPERATING_THRESHOLD
    )
    return published.all_reports(spark.read.parquet(path), optimal_threshold, costs)
