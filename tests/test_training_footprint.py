"""Tests for the disk and cache footprint of model training."""

import dataclasses
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from swipewatch.models import experiments, learners
from swipewatch.models.dataset import ClassCounts, Dataset
from swipewatch.models.learners import Boosting, Forest, ClassWeights
from swipewatch.models.scaling import Scaling
from swipewatch.session import free_cache_bytes
from swipewatch.sources.tables import small_table


@pytest.mark.parametrize(
    "rows, sizes",
    [
        (1, [200]),
        (2_000_000, [200]),
        (5_000_000, [66, 67, 67]),
        (8_000_000, [50] * 4),
        (10**9, [25] * 8),
    ],
)
def test_forest_uses_smaller_tree_batches_for_larger_datasets(rows, sizes):
    parts = Forest().parts(rows)
    assert [part.trees for part in parts] == sizes
    assert len({part.seed for part in parts}) == len(parts)
    assert dataclasses.replace(parts[0], trees=200) == Forest()


def test_batched_forest_weights_trees_equally_after_loading(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(learners, "_MAX_ROW_TREE_PAIRS", 1)
    monkeypatch.setattr(learners, "_MIN_TREES_AT_ONCE", 2)
    x, y, noise = np.random.default_rng(1).normal(size=(3, 100))
    labels = {"class": (x + y + noise > 1).astype(int)}
    features_df = small_table(
        spark, id=range(100), time_seconds=np.arange(100.0), x=x, y=y, **labels
    )
    dataset = Dataset.from_features(features_df, ["x", "y"])
    fitted = experiments.fit(
        dataclasses.replace(experiments.FOREST, learner=Forest(trees=5, max_depth=2)),
        dataset,
    )
    assert [
        part.getNumTrees for part, _ in learners.get_weighted_classifiers(fitted.model)
    ] == [2, 3]

    trees = [
        tree
        for part, _ in learners.get_weighted_classifiers(fitted.model)
        for tree in part.trees
    ]
    for row in learners.with_probability(
        dataset.test, experiments.save(fitted.model, f"{tmp_path}/forest")
    ).collect():
        tree_probs = [
            tree.predictProbability(Vectors.dense(row.x, row.y))[1] for tree in trees
        ]
        assert row.fraud_prob == pytest.approx(np.mean(tree_probs))
    expected = np.mean([tree.featureImportances.toArray() for tree in trees], axis=0)
    assert [
        row.importance
        for row in sorted(experiments.feature_importances(fitted).collect())
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "learner", [Forest(trees=2, max_depth=1), Boosting(trees=2, max_depth=1)]
)
def test_tree_fit_evaluates_input_once_and_drops_training_summary(spark, learner):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def vectorize_and_count(value):
        read_count.add(1)
        return [float(value)]

    train_df = spark.range(20).select(
        "id",
        (F.col("id") % 2).alias("class"),
        vectorize_and_count("id").alias("vector"),
    )
    model = learners.fit(
        learner, train_df, ClassCounts(10, 10), ClassWeights(), Scaling.identity(["x"])
    )
    assert read_count.value == 20
    assert not getattr(model.stages[-1], "hasSummary", False)


def test_forest_trains_identical_trees_without_node_id_cache(spark):
    samples = np.random.default_rng(2).normal(size=(300, 5))
    train_df = spark.createDataFrame(
        [(Vectors.dense(sample[:4]), float(sample.sum() > 1)) for sample in samples],
        ["features", "label"],
    )
    estimator = Forest(trees=4, max_depth=4).estimator(1.0)
    uncached_model = estimator.fit(train_df)
    cached_model = estimator.fit(train_df, {estimator.cacheNodeIds: True})
    assert not uncached_model.getCacheNodeIds()
    assert (
        uncached_model.toDebugString.splitlines()[1:]
        == cached_model.toDebugString.splitlines()[1:]
    )
    assert uncached_model.featureImportances == cached_model.featureImportances


@pytest.mark.parametrize(
    "rows, cached",
    [(80_000, True), (5_000_000, True), (8_000_000, False), (10**9, False)],
)
def test_forest_caches_node_ids_only_for_large_tree_batches_by_default(
    spark, rows, cached
):
    assert {
        part.estimator(rows).getCacheNodeIds() for part in Forest().parts(rows)
    } == {cached}


@pytest.mark.parametrize(
    "rows, free_gb, cached",
    [
        (8_000_000, 17, True),
        (9_000_000, 17, True),
        (8_000_000, 9, False),
        (10**8, 17, False),
    ],
)
def test_small_tree_batches_cache_node_ids_when_memory_allows(
    spark, rows, free_gb, cached
):
    parts = Forest().parts(rows, free_gb * 10**9)
    assert {part.estimator(rows).getCacheNodeIds() for part in parts} == {cached}
    assert [
        dataclasses.replace(part, cache_fits=False) for part in parts
    ] == Forest().parts(rows)


def test_free_memory_controls_node_id_caching_without_changing_trees(
    spark, monkeypatch
):
    train_df = spark.range(200).selectExpr(
        "id", "id % 2 AS class", "array(sin(id), cos(3 * id) + id % 2) AS vector"
    )
    fit_args = (
        Forest(trees=3, max_depth=3),
        train_df,
        ClassCounts(100, 100),
        ClassWeights(),
        Scaling.identity(["x", "y"]),
    )
    assert 0 < free_cache_bytes(spark) < spark._jvm.Runtime.getRuntime().maxMemory()
    cached_model = learners.fit(*fit_args).stages[-1]
    monkeypatch.setattr(learners, "free_cache_bytes", lambda _: 0)
    uncached_model = learners.fit(*fit_args).stages[-1]
    assert (cached_model.getCacheNodeIds(), uncached_model.getCacheNodeIds()) == (
        True,
        False,
    )
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
