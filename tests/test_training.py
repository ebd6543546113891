"""Check fitted models against exact reference solutions and held-out accuracy, and verify training artifacts."""

import dataclasses
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from swipewatch.models import experiments, learners, scoring
from swipewatch.models.dataset import MODEL_INPUTS, Dataset
from swipewatch.models.learners import Boosting, Forest, Logistic
from swipewatch.models.scaling import Scaling
from swipewatch.plans import preparation, preparation_sql
from swipewatch.plans.scoring import score_transactions
from swipewatch.sources.results import Results
from swipewatch.sources.tables import COMPONENTS, read_table, small_table
from tests import support
from tests.made_up import QUICK_EXPERIMENTS
from tests.support import average_precision, run_sql

INPUT_COLUMNS = list(MODEL_INPUTS)


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return preparation.read_dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def matrices(sample_dir):
    """Return standardized train and test rows from the reference SQL, independent of the code under test."""
    features_pdf = (
        run_sql(preparation_sql.STANDARDIZE_FEATURES, sample_dir)
        .to_pandas()
        .sort_values("id")
    )
    return SimpleNamespace(
        train=features_pdf[features_pdf["split"] == "train"],
        test=features_pdf[features_pdf["split"] == "test"],
    )


def test_scoring_logs_unavailable_model_inputs(spark, awkward_dir, caplog):
    scoring.predict_probability(read_table(spark, awkward_dir, "saved_model"))
    assert "left out: retired_input" in caplog.text


def test_forest_scores_are_independent_of_core_count(data, monkeypatch):
    experiment = dataclasses.replace(
        experiments.FOREST, learner=Forest(trees=5, max_depth=4)
    )
    scored_dfs = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scored_dfs.append(
            learners.with_probability(
                data.test, experiments.fit(experiment, data).model
            )
        )
    support.assert_same_table(*(df.select("id", "fraud_prob") for df in scored_dfs))


@pytest.mark.parametrize(
    "rows, partitions",
    [(1, 1), (80_000, 7), (800_000, 20), (8_000_000, 24), (48_000_000, 96)],
)
def test_tree_training_uses_few_partitions_of_bounded_size(spark, rows, partitions):
    train_df = spark.range(3).withColumn("label", F.lit(0.0))
    for learner in (Forest(), Boosting()):
        assert learner.arrange(train_df, rows).rdd.getNumPartitions() == partitions


def test_forest_importances_ignore_test_labels_and_partitioning_and_favor_components(
    data, matrices
):
    experiment = dataclasses.replace(
        experiments.FOREST, learner=Forest(trees=30, max_depth=5)
    )
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("class")).otherwise(
        F.col("class")
    )
    perturbed_data = Dataset.from_features(
        data.rows.withColumn("class", flipped_label).repartition(5)
    )
    first, second = (
        experiments.feature_importances(experiments.fit(experiment, dataset)).toArrow()
        for dataset in (data, perturbed_data)
    )
    support.assert_same_table(first, second)

    importances_pdf = first.to_pandas().set_index("feature")
    most_discriminative_feature = (
        matrices.train.groupby("class")[list(COMPONENTS)]
        .mean()
        .diff()
        .iloc[1]
        .abs()
        .idxmax()
    )
    assert importances_pdf["importance"].sum() == pytest.approx(1)
    assert importances_pdf.loc[list(COMPONENTS), "importance"].sum() > 0.5
    assert importances_pdf.loc[most_discriminative_feature, "importance_rank"] <= 5


def test_boosting_stops_early_when_validation_loss_does_not_improve(data):
    learner = Boosting(trees=300, max_depth=2)
    scaling = Scaling.identity(data.inputs)
    train_df = data.train_points(scaling)
    flipped_labels_df = train_df.withColumn("class", 1 - F.col("class")).withColumn(
        "id", -F.col("id") - 1
    )
    model = learners.fit(
        learner,
        train_df,
        data.train_counts,
        learners.ClassWeights(),
        scaling,
        validation=flipped_labels_df,
    )
    assert model.stages[-1].getNumTrees < 5


def test_training_succeeds_without_fraud_in_train_set(spark, tmp_path):
    df = small_table(
        spark,
        id=range(20),
        time_seconds=np.arange(20.0),
        x=range(20),
        **{"class": [0] * 19 + [1]},
    )
    grid = [
        *QUICK_EXPERIMENTS[:-1],
        dataclasses.replace(experiments.BOOSTED, learner=Boosting(trees=2)),
    ]
    log_df = experiments.compare_experiments(
        Dataset.from_features(df, ["x"]), Results(spark, str(tmp_path)), grid
    )
    assert log_df.select("fn_default", "tn_default").collect() == [(1, 3)] * len(grid)
