"""Training data preparation jobs: train/test splitting, feature scaling and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics.features import DOCUMENTED
from swipewatch.functions.outcomes import is_fraud
from swipewatch.models import resampling, split
from swipewatch.models.dataset import ClassCounts, Dataset
from swipewatch.operators.neighbor_descent import approximate_neighbors
from swipewatch.operators.neighbors import nearest_neighbors
from swipewatch.sources import storage
from swipewatch.sources.tables import read_transactions
from swipewatch.sources.workspace import output_folder

__all__ = [
    "time_split",
    "split_profile_and_weights",
    "standardize_features",
    "undersample_legit",
    "smote_oversample",
    "fraud_nearest_neighbors",
    "approx_fraud_neighbors",
]


def read_dataset(
    spark: SparkSession, data_dir: str, feature_form: str = DOCUMENTED
) -> Dataset:
    """Build the feature dataset from the stored transactions, with a chronological train/test split."""
    return Dataset.from_transactions(read_transactions(spark, data_dir), feature_form)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's chronological position and split: train for the first 80%, test for the rest."""
    return split.positions(read_transactions(spark, data_dir))


def split_profile_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud rate and time range of each split, plus class weights for the training set."""
    return split.profile_splits(read_transactions(spark, data_dir))


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all 39 features using training set statistics, and write those to ``scaling`` for use in scoring."""
    dataset = read_dataset(spark, data_dir)
    storage.overwrite(
        dataset.scaling.to_table(spark),
        f"{output_folder(spark, 'scaling', output_dir)}/scaling",
    )
    return dataset.scaling.apply(dataset.rows.drop("time_seconds")).filter(
        F.lit(dataset.train_counts.total > 0)
    )


def undersample_legit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by keeping all fraud rows and an equally sized random sample of legitimate rows."""
    transactions = read_transactions(spark, data_dir).select(
        "id", "time_seconds", "amount", "class"
    )
    train = transactions.filter(split.is_in_train_split(transactions))
    return resampling.undersample(train, ClassCounts.of(train))


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Balance the training set with SMOTE, write it to ``balanced_train`` and return only the synthetic fraud rows.

    The exact neighbour search is quadratic in the number of fraud rows; the ``approximate`` search is linear.
    """
    dataset = read_dataset(spark, data_dir)
    points = dataset.train_points()
    synthetic = resampling.generate_smote_samples(
        points, dataset.train_counts, approximate=approximate
    )
    balanced = synthetic.unionByName(points, allowMissingColumns=True).withColumn(
        "is_synthetic", F.isnull("id")
    )
    path = f"{output_folder(spark, 'smote', output_dir)}/balanced_train"
    stored = storage.overwrite(
        resampling.expand_vector_column(balanced, dataset.inputs), path
    )
    return stored.filter("is_synthetic").drop("id", "is_synthetic")


def fraud_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest fraud neighbours of each fraud row in the training set, by standardised features."""
    return nearest_neighbors(
        read_dataset(spark, data_dir).train_points().filter(is_fraud()),
        resampling.NEIGHBORS,
    )


def approx_fraud_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate five nearest fraud neighbours of each fraud row in the training set.

    The search runs in roughly linear time and recovers nearly all of the exact neighbours.
    """
    fraud_points = read_dataset(spark, data_dir).train_points().filter(is_fraud())
    return approximate_neighbors(fraud_points, resampling.NEIGHBORS)
