"""Logistic regression, random forest and GBT learners, fitted as pipelines that include feature assembly and scaling."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.outcomes import is_fraud
from swipewatch.models.dataset import ClassCounts, Dataset
from swipewatch.models.scaling import Scaling
from swipewatch.policy import SEED
from swipewatch.session import free_cache_bytes, task_count
from swipewatch.sources.workspace import materialize, release_shuffles, shared_dir

# Label metadata declaring two classes, so tree models skip the label scan and can train even if one class is missing.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Training launches hundreds of short tasks. Below this many rows per task, scheduling overhead dominates.
_MIN_LOGISTIC_TASK_ROWS = 32_000
# Rows per task for tree training scale with the dataset size, within these bounds.
_MIN_TREE_TASK_ROWS = 2_000
_MAX_TREE_TASK_ROWS = 500_000
# Large tree fits use a multiple of this many partitions, which divides evenly across most core counts.
_TREE_TASK_SET = 24
# Upper bounds on MLlib's cache usage: bytes per row, plus bytes per row for each tree trained concurrently.
_CACHED_ROW_BYTES = 320
_CACHED_ROW_TREE_BYTES = 16
# Caching this many (row, tree) pairs takes about 6 GB.
_MAX_ROW_TREE_PAIRS = 400_000_000
# Below this many trees per batch, row data dominates the cache, so extra passes with smaller batches save little memory.
_MIN_TREES_AT_ONCE = 25
# At this many trees, traversal from the root is about 30% slower than the node ID cache. The gap grows with more trees.
_MAX_WALKED_TREES = 50
# Maximum fraction of free memory a forest may use for caching. Its histograms need part of the remainder.
_MAX_CACHE_SHARE = 2 / 3
# MLlib adds the partition index to the seed, so sub-forest seeds must differ by more than the partition count.
_SEED_STEP = 1_000_003
# Early stopping tolerance: the minimum relative improvement in validation loss for boosting to continue.
_MIN_VALIDATION_GAIN = 1e-4


class ClassWeights(NamedTuple):
    """Per-row loss weight for each class."""

    fraud: float = 1.0
    legit: float = 1.0


class Learner(ABC):
    """Base class for a classifier type and its hyperparameters."""

    @abstractmethod
    def estimator(self, total_weight: float) -> Estimator:
        """Build the unfitted MLlib estimator for training data with the given total sample weight."""

    @abstractmethod
    def scaling(self, dataset: Dataset) -> Scaling:
        """Return the feature scaling for this learner."""

    @abstractmethod
    def arrange(self, train_df: DataFrame, row_count: int) -> DataFrame:
        """Partition the training data for fitting."""

    def parts(self, row_count: int, free_bytes: int = 0) -> list["Learner"]:
        """Return the sub-learners to fit sequentially, each on all rows, given ``free_bytes`` of cache memory."""
        return [self]

    def class_weights(self, counts: ClassCounts) -> ClassWeights:
        """Return balanced class weights, giving each class half of the total weight."""
        if not counts.has_both:
            return ClassWeights()
        return ClassWeights(
            counts.total / (2 * counts.fraud), counts.total / (2 * counts.legit)
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression minimising ``c`` times the summed log loss plus half the coefficients' squared L2 norm."""

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-5

    def estimator(self, total_weight: float) -> Estimator:
        """Build the estimator. MLlib averages the loss over the total weight, so the penalty is scaled to match."""
        return LogisticRegression(
            regParam=1 / (self.c * total_weight),
            maxIter=self.max_iterations,
            tol=self.tolerance,
            standardization=False,
        )

    def scaling(self, dataset: Dataset) -> Scaling:
        """Return standard scaling, so that regularisation treats all features equally."""
        return dataset.scaling

    def arrange(self, train_df: DataFrame, row_count: int) -> DataFrame:
        """Coalesce without a shuffle, since the optimum does not depend on partitioning."""
        return train_df.coalesce(
            task_count(train_df.sparkSession, row_count, _MIN_LOGISTIC_TASK_ROWS)
        )


class _TreeEnsemble(Learner):
    def scaling(self, dataset: Dataset) -> Scaling:
        """Return identity scaling, since tree splits are scale-invariant."""
        return Scaling.identity(dataset.inputs)

    def arrange(self, train_df: DataFrame, row_count: int) -> DataFrame:
        """Repartition and sort deterministically, because tree sampling depends on partition and row order.

        The same seed then gives the same trees on any cluster, and lost partitions are recomputed identically. Each
        partition builds and shuffles its own histograms at every tree level, so large fits use few partitions.
        The result is materialized, because MLlib would otherwise repeat the shuffle and sort on every read.
        """
        aligned_partitions = _TREE_TASK_SET * math.ceil(
            row_count / (_TREE_TASK_SET * _MAX_TREE_TASK_ROWS)
        )
        sqrt_partitions = math.ceil(math.sqrt(row_count / _MIN_TREE_TASK_ROWS))
        num_partitions = (
            sqrt_partitions if sqrt_partitions <= _TREE_TASK_SET else aligned_partitions
        )
        partitioned_df = train_df.repartition(
            num_partitions, "id"
        ).sortWithinPartitions("id")
        return materialize(partitioned_df).withMetadata("label", _BINARY_LABEL)


@dataclass(frozen=True)
class Forest(_TreeEnsemble):
    """Random forest with bootstrap sampling, Gini impurity and sqrt(n_features) candidate features per split.

    Depth is the only growth limit, and each level costs one pass over the data. ``cache_fits`` indicates that the
    node ID cache fits in memory, which affects training speed but not the fitted trees.
    """

    trees: int = 200
    max_depth: int = 8
    seed: int = SEED
    cache_fits: bool = False

    def estimator(self, total_weight: float) -> Estimator:
        """Build an unfitted MLlib random forest.

        The node ID cache competes with the cached rows for memory. Unless both fit, the small sub-forests of a
        large fit disable it and traverse each tree from the root on every pass.
        """
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            cacheNodeIds=self.cache_fits or self.trees > _MAX_WALKED_TREES,
            seed=self.seed,
        )

    def parts(self, row_count: int, free_bytes: int = 0) -> list[Learner]:
        """Split the trees into sub-forests on large datasets, so that only one cache is in memory at a time."""
        target_parts = math.ceil(row_count * self.trees / _MAX_ROW_TREE_PAIRS)
        num_parts = max(1, min(target_parts, self.trees // _MIN_TREES_AT_ONCE))
        part_sizes = [(self.trees + i) // num_parts for i in range(num_parts)]
        cached_bytes = row_count * (
            _CACHED_ROW_BYTES + max(part_sizes) * _CACHED_ROW_TREE_BYTES
        )
        base_forest = replace(
            self,
            cache_fits=self.cache_fits or cached_bytes <= _MAX_CACHE_SHARE * free_bytes,
        )
        return [
            replace(base_forest, trees=size, seed=self.seed + i * _SEED_STEP)
            for i, size in enumerate(part_sizes)
        ]


@dataclass(frozen=True)
class Boosting(_TreeEnsemble):
    """Gradient-boosted trees with logistic loss. ``min_leaf_share`` is the minimum weight fraction per leaf."""

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 6
    min_leaf_share: float = 0.01
    seed: int = SEED

    def estimator(self, total_weight: float) -> Estimator:
        """Build an unfitted MLlib GBT classifier."""
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=self.min_leaf_share,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )

    def class_weights(self, counts: ClassCounts) -> ClassWeights:
        """Give legit rows weight 1 and weight fraud rows so that both classes have the same total."""
        return (
            ClassWeights(fraud=counts.legit / counts.fraud)
            if counts.has_both
            else ClassWeights()
        )


def _to_training_data(points: DataFrame, weights: ClassWeights) -> DataFrame:
    return points.select(
        "id",
        array_to_vector("vector").alias("features"),
        F.col("class").cast("double").alias("label"),
        F.when(is_fraud(), weights.fraud).otherwise(weights.legit).alias("weight"),
    )


def _fit_sequentially(estimators: list[Estimator], train_df: DataFrame) -> list[Model]:
    """Fit each estimator and return model copies. Copying drops a forest's summary, which pins its data on disk."""
    classifiers = []
    for estimator in estimators:
        if len(estimators) > 1:
            release_shuffles(train_df.sparkSession)
        classifiers.append(estimator.fit(train_df).copy())
    return classifiers


def fit(
    learner: Learner,
    points: DataFrame,
    counts: ClassCounts,
    weights: ClassWeights,
    scaling: Scaling,
    validation: DataFrame | None = None,
) -> PipelineModel:
    """Fit on ``id``, ``class`` and a ``vector`` built by ``scaling``, returning a pipeline that scores raw features.

    If ``validation`` is given, boosting stops early once the unweighted validation loss stops improving.
    """
    if counts.total == 0:
        raise ValueError("there are no train rows to fit on")
    # MLlib checkpoints long fits to truncate lineage, but only if a checkpoint directory is set.
    shared_dir(points.sparkSession)
    total_weight = counts.fraud * weights.fraud + counts.legit * weights.legit
    sub_learners = learner.parts(counts.total, free_cache_bytes(points.sparkSession))
    estimators = [
        sub_learner.estimator(total_weight).setWeightCol("weight")
        for sub_learner in sub_learners
    ]
    train_df = _to_training_data(points, weights)
    if validation is not None:
        for estimator in estimators:
            estimator.setParams(
                validationIndicatorCol="validates", validationTol=_MIN_VALIDATION_GAIN
            )
        validation_df = _to_training_data(validation, ClassWeights()).withColumn(
            "validates", F.lit(True)
        )
        train_df = train_df.withColumn("validates", F.lit(False)).union(validation_df)
    for index, estimator in enumerate(estimators[1:], 1):
        estimator.setParams(
            probabilityCol=f"probability_{index}",
            rawPredictionCol=f"rawPrediction_{index}",
        )
        estimator.setPredictionCol(f"prediction_{index}")
    classifiers = _fit_sequentially(estimators, learner.arrange(train_df, counts.total))

    input_cols = [f"{name}_input" for name in scaling.inputs]
    scaled_sql = ", ".join(
        f"{sql} AS `{name}`" for sql, name in zip(scaling.expressions(), input_cols)
    )
    scaler = SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__")
    return PipelineModel(
        [
            scaler,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            *classifiers,
        ]
    )


def get_weighted_classifiers(model: PipelineModel) -> list[tuple[Model, float]]:
    """Return the pipeline's classifiers with their ensemble weights. Sub-forests are weighted by tree count."""
    forests = [stage for stage in model.stages if stage.hasParam("numTrees")]
    total_trees = sum(forest.getNumTrees for forest in forests)
    return [(forest, forest.getNumTrees / total_trees) for forest in forests] or [
        (model.stages[-1], 1.0)
    ]


def with_probability(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the rows and add an unrounded ``fraud_prob`` column."""
    classifiers = get_weighted_classifiers(model)
    weighted_sum = sum(
        vector_to_array(clf.getProbabilityCol())[1] * w for clf, w in classifiers
    )
    # Normalise, because floating-point rounding can make the weights sum to slightly more than 1.
    scored_df = model.transform(rows).withColumn(
        "fraud_prob", weighted_sum / sum(F.lit(w) for _, w in classifiers)
    )
    return scored_df.selectExpr(
        *[f"`{column}`" for column in rows.columns], "fraud_prob"
    )
