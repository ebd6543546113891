"""Test concurrency and partition balance in model training and scoring."""

import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from swipewatch.models import experiments, learners
from swipewatch.models.dataset import ClassCounts, Dataset
from swipewatch.models.learners import Boosting, Forest
from swipewatch.plans import operations
from swipewatch.sources.results import Results
from tests import support


@pytest.fixture(scope="module")
def in_time_order(spark):
    """Build a dataset in arrival order, so that all test rows fall in the last of four partitions."""
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "id", "double(id) AS time_seconds", "int(id % 10 = 0) AS class", "id % 10 AS x"
    )
    return Dataset.from_features(df, ["x"], F.col("id") < 80_000)


def _run_comparison(dataset, output_dir, monkeypatch, fit_stub):
    """Compare the standard experiments using ``fit_stub`` for training, and return its results in recorded order."""
    monkeypatch.setattr(experiments, "fit", fit_stub)
    monkeypatch.setattr(experiments, "log_scores", lambda *_: None)
    monkeypatch.setattr(experiments, "deploy_best", lambda fitted, *_: tuple(fitted))
    return experiments.compare_experiments(
        dataset, Results(dataset.rows.sparkSession, str(output_dir))
    )


def test_logistic_and_boosting_fits_run_concurrently_and_preserve_log_order(
    in_time_order, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=10)
    completed = []

    def fit_stub(experiment, _):
        if experiment in (experiments.LR_UNDERSAMPLED, experiments.BOOSTED):
            barrier.wait()
        completed.append(experiment)
        return experiment

    assert (
        _run_comparison(in_time_order, tmp_path, monkeypatch, fit_stub)
        == experiments.STANDARD_EXPERIMENTS
    )
    assert completed[5:] == [experiments.FOREST]


def test_fits_run_sequentially_when_dataset_is_too_large(
    in_time_order, tmp_path, monkeypatch
):
    large_dataset = replace(in_time_order, train_counts=ClassCounts(10**7, 10**9))
    threads = _run_comparison(
        large_dataset, tmp_path, monkeypatch, lambda *_: threading.current_thread()
    )
    assert threads == (threading.current_thread(),) * 6


def _spy_on_task_row_counts(monkeypatch, module, scorer_name: str) -> list[list[int]]:
    """Patch a scoring function and return a list that records each call's held-out row counts per task."""
    original_scorer = getattr(module, scorer_name)
    calls = []

    def spy(df, *args):
        task_counts_df = (
            df.withColumn("task", F.spark_partition_id())
            .filter("split = 'test'")
            .groupBy("task")
            .count()
        )
        calls.append([size for _, size in task_counts_df.collect()])
        return original_scorer(df, *args)

    monkeypatch.setattr(module, scorer_name, spy)
    return calls


@pytest.mark.parametrize(
    "learner", [Boosting(trees=2, max_depth=1), Forest(trees=2, max_depth=1)]
)
def test_tree_models_score_test_rows_in_balanced_partitions(
    spark, in_time_order, tmp_path, monkeypatch, learner
):
    fitted = experiments.fit(
        replace(experiments.BOOSTED, learner=learner), in_time_order
    )
    expected = learners.with_probability(in_time_order.test, fitted.model).selectExpr(
        "id AS txn_id", "fraud_prob"
    )
    calls = _spy_on_task_row_counts(monkeypatch, learners, "with_probability")
    scores_df = experiments.log_scores([fitted], Results(spark, str(tmp_path)))
    (partition_sizes,) = calls
    assert max(partition_sizes) < sum(partition_sizes) / 6
    support.assert_same_table(scores_df.select(expected.columns), expected)


def test_deployed_forest_scores_test_rows_in_balanced_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(experiments, "_MIN_TREE_SCORING_ROWS", 1)
    calls = _spy_on_task_row_counts(monkeypatch, learners, "with_probability")
    stump_experiment = replace(experiments.FOREST, learner=Forest(trees=1, max_depth=1))
    scored_df = operations.score_new_transactions(
        spark, awkward_dir, str(tmp_path), experiment=stump_experiment
    )
    assert [sum(partition_sizes) for partition_sizes in calls] == [
        scored_df.filter("split = 'test'").count()
    ] * 2
    assert all(
        max(partition_sizes) < sum(partition_sizes) / 3 for partition_sizes in calls
    )
