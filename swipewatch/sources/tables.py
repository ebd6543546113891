"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources import files

FEATURE_FOLDER = "features"
PREDICTION_FOLDER = "predictions"

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
COMPONENT_FIELDS = ", ".join(f"{name} double" for name in COMPONENTS)
TRANSACTION_COLUMNS = ("id", "card_id", "time_seconds", "amount", "class", *COMPONENTS)

SCHEMAS = {
    "card_transactions": (
        f"id bigint, card_id bigint, time_seconds double, amount decimal(12,2), class int, {COMPONENT_FIELDS}"
    ),
    "transaction_feed": (
        "id bigint, card_id bigint, time_seconds double, arrival_seconds double, amount decimal(12,2), class int, "
        f"{COMPONENT_FIELDS}"
    ),
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "model_scores": "txn_id bigint, model string, fraud_prob double",
    "label_updates": "txn_id bigint, reported_at timestamp, class int, note string",
    "cards": "card_id bigint, utc_offset_minutes int",
    "dashboard_requests": "request_id bigint, model string, threshold decimal(3,2), fn_cost int, fp_cost int",
    "model_runs": "model string, run_order int, imbalance string",
    "saved_model": "feature string, center double, spread double, weight double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def transactions_path(spark: SparkSession, data_dir: str) -> str:
    """Return the transactions path, falling back to the feature table, which holds them in a run's output."""
    table_path = f"{data_dir}/card_transactions.parquet"
    features_path = f"{data_dir}/{FEATURE_FOLDER}"
    return (
        features_path
        if not files.exists(spark, table_path) and files.exists(spark, features_path)
        else table_path
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated card transactions."""
    return spark.read.schema(SCHEMAS["card_transactions"]).parquet(
        transactions_path(spark, data_dir)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source accepts only a directory or a glob, so wrap a single file name in braces to make it a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )


def small_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from local values, such as model coefficients, using Arrow to avoid Python workers."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    ).coalesce(1)
