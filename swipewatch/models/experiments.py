"""Experiments: a learner and a class imbalance strategy, fitted on the training set and evaluated on the test set."""

import functools
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.analytics.evaluation import report_from_levels
from swipewatch.analytics.features import DOCUMENTED
from swipewatch.analytics.thresholds import sweep_from_score_counts
from swipewatch.models import learners, resampling
from swipewatch.models.dataset import ClassCounts, Dataset
from swipewatch.models.learners import Boosting, Forest, Learner, Logistic, ClassWeights
from swipewatch.operators.balance import spread
from swipewatch.operators.curves import count_by_score
from swipewatch.policy import DEFAULT_COSTS, OPERATING_THRESHOLD, Costs
from swipewatch.session import run_concurrently
from swipewatch.sources.results import Results
from swipewatch.sources.tables import small_table
from swipewatch.sources.workspace import materialize

log = logging.getLogger(__name__)

NO_HANDLING = "none"
CLASS_WEIGHT = "class_weight"
SMOTE = "smote"
UNDERSAMPLE = "undersample"

METADATA_SCHEMA = (
    "best_model string, pr_auc double, optimal_threshold double, feature_form string, feature_cols array<string>, "
    "fn_cost int, fp_cost int"
)

# Boosting and a logistic fit with SMOTE together cache about 1 KB per training row, which must fit in memory.
_SIDE_BY_SIDE_ROWS_PER_CORE = 1_000_000
# Each row is scored by hundreds of trees, so even this few rows justify the overhead of a task.
_MIN_TREE_SCORING_ROWS = 2_000


@dataclass(frozen=True)
class Experiment:
    """A learner and imbalance strategy named ``label``. ``approximate`` lets SMOTE use approximate neighbour search."""

    label: str
    learner: Learner
    imbalance: str
    approximate: bool = False

    def __post_init__(self) -> None:
        if self.imbalance not in (NO_HANDLING, CLASS_WEIGHT, SMOTE, UNDERSAMPLE):
            raise ValueError(f"unknown imbalance handling: {self.imbalance}")


LR_PLAIN = Experiment("LR_no_handling", Logistic(), NO_HANDLING)
LR_WEIGHTED = Experiment("LR_class_weight", Logistic(), CLASS_WEIGHT)
LR_SMOTE = Experiment("LR_SMOTE", Logistic(), SMOTE)
LR_UNDERSAMPLED = Experiment("LR_undersample", Logistic(), UNDERSAMPLE)
FOREST = Experiment("RF_class_weight", Forest(), CLASS_WEIGHT)
BOOSTED = Experiment("GBT_class_weight", Boosting(), CLASS_WEIGHT)

STANDARD_EXPERIMENTS = (
    LR_PLAIN,
    LR_WEIGHTED,
    LR_SMOTE,
    LR_UNDERSAMPLED,
    FOREST,
    BOOSTED,
)


@dataclass(frozen=True)
class FittedExperiment:
    """An experiment with its dataset, fitted model and training time in seconds, including resampling."""

    experiment: Experiment
    data: Dataset
    model: PipelineModel
    seconds: float

    def test_rows(self) -> DataFrame:
        """Return the test set, partitioned for scoring.

        In a table stored in time order, test rows occupy only the last few partitions. Scoring with tree models is
        expensive enough to justify repartitioning them.
        """
        if isinstance(self.experiment.learner, Logistic):
            return self.data.test
        return spread(self.data.test, "id", min_rows=_MIN_TREE_SCORING_ROWS)


@dataclass(frozen=True)
class DeployedModel:
    """A saved model with its ``label``, its F1-optimal ``threshold`` and the feature variant it expects."""

    label: str
    model: PipelineModel
    threshold: float
    feature_form: str

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``model`` and the unrounded ``fraud_prob`` to a feature table."""
        return learners.with_probability(features, self.model).withColumn(
            "model", F.lit(self.label)
        )


def fit(experiment: Experiment, dataset: Dataset) -> FittedExperiment:
    """Resample or weight the training set as configured, then fit the model. The test set is not used."""
    learner = experiment.learner
    counts = dataset.train_counts
    scaling = learner.scaling(dataset)
    start_time = time.perf_counter()
    points, resampled_counts = _resample(
        experiment, dataset.train_points(scaling), counts
    )
    if resampled_counts != counts:
        log.info(
            "%s resampled train from %s to %s",
            experiment.label,
            counts,
            resampled_counts,
        )
    weights = (
        learner.class_weights(counts)
        if experiment.imbalance == CLASS_WEIGHT
        else ClassWeights()
    )
    model = learners.fit(learner, points, resampled_counts, weights, scaling)
    elapsed_seconds = time.perf_counter() - start_time
    log.info("%s fitted in %.1f s", experiment.label, elapsed_seconds)
    return FittedExperiment(experiment, dataset, model, elapsed_seconds)


def fit_all(
    experiments: Sequence[Experiment], dataset: Dataset
) -> list[FittedExperiment]:
    """Fit all experiments and return them in input order.

    Boosting and logistic regression run as sequences of short jobs that leave cores idle in between, so the two run
    concurrently if their combined data fits in memory. A random forest saturates all cores and runs alone.
    """
    spark, fitted = dataset.rows.sparkSession, {}

    def fit_remaining(learner_type: type[Learner]) -> None:
        for index, experiment in enumerate(experiments):
            if isinstance(experiment.learner, learner_type) and index not in fitted:
                fitted[index] = fit(experiment, dataset)

    if (
        dataset.train_counts.total
        <= spark.sparkContext.defaultParallelism * _SIDE_BY_SIDE_ROWS_PER_CORE
    ):
        run_concurrently(
            spark, lambda: fit_remaining(Logistic), lambda: fit_remaining(Boosting)
        )
    fit_remaining(Learner)
    return [fitted[index] for index in range(len(experiments))]


def _resample(
    experiment: Experiment, points: DataFrame, counts: ClassCounts
) -> tuple[DataFrame, ClassCounts]:
    """Return the resampled points and their class counts. Single-class data cannot be balanced and is unchanged."""
    if experiment.imbalance == UNDERSAMPLE and counts.has_both:
        return materialize(resampling.undersample(points, counts)), ClassCounts(
            min(counts), min(counts)
        )
    num_synthetic = resampling.synthetic_count(counts)
    if experiment.imbalance == SMOTE and num_synthetic:
        synthetic = resampling.generate_smote_samples(
            points, counts, approximate=experiment.approximate
        )
        balanced = points.unionByName(
            synthetic.select(F.col("synthetic_no").alias("id"), "class", "vector")
        )
        return materialize(balanced), ClassCounts(
            counts.fraud + num_synthetic, counts.legit
        )
    return points, counts


def log_scores(
    fitted: Sequence[FittedExperiment], results: Results, decimals: int | None = None
) -> DataFrame:
    """Write each model's test scores and the true ``class`` to ``model_scores``. Scores are unrounded by default."""
    score = (
        F.col("fraud_prob")
        if decimals is None
        else F.round("fraud_prob", decimals).alias("fraud_prob")
    )
    scores = [
        learners.with_probability(run.test_rows(), run.model).select(
            F.col("id").alias("txn_id"),
            F.lit(run.experiment.label).alias("model"),
            score,
            "class",
        )
        for run in fitted
    ]
    return results.write_table(
        functools.reduce(DataFrame.union, scores), "model_scores"
    )


def record_experiments(
    fitted: Sequence[FittedExperiment],
    scores: DataFrame,
    results: Results,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Evaluate logged scores, write the threshold sweeps, ``model_runs`` and the experiment log, and return the log.

    ``is_best`` marks the highest PR-AUC, with ties going to the earliest experiment.
    """
    score_counts = count_by_score(scores, ["model"])
    runs = small_table(
        results.spark,
        model=[run.experiment.label for run in fitted],
        run_order=range(1, len(fitted) + 1),
        imbalance=[run.experiment.imbalance for run in fitted],
        train_time_s=[round(run.seconds, 2) for run in fitted],
    ).withColumn("run_order", F.col("run_order").cast("int"))
    experiment_log, _, _ = run_concurrently(
        results.spark,
        lambda: results.write_log(
            _build_log_entries(
                report_from_levels(score_counts, costs),
                runs,
                fitted[0].data.test_counts,
            )
        ),
        lambda: results.write_sweeps(sweep_from_score_counts(score_counts, costs)),
        lambda: results.write_table(runs, "model_runs"),
    )
    for row in experiment_log.select(
        "label", "pr_auc", "f1_at_05", "f1_optimal", "cost_at_optimal_t", "min_cost"
    ).collect():
        log.info(
            "%s: PR-AUC %.4f, F1 %.4f at 0.50 and %.4f at best, cost there $%d, lowest cost $%d",
            *row,
        )
    return experiment_log


def _build_log_entries(
    report: DataFrame, runs: DataFrame, test_counts: ClassCounts
) -> DataFrame:
    return (
        report.join(runs, "model")
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("pr_auc"), "run_order")) == 1,
        )
        .orderBy("run_order")
        .select(
            F.col("model").alias("label"),
            "imbalance",
            F.lit(test_counts.total).cast("long").alias("test_rows"),
            F.lit(test_counts.fraud).cast("long").alias("test_fraud"),
            *report.columns[1:],
            "train_time_s",
            "is_best",
        )
    )


def save(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model with its feature list and scaling, and return the reloaded model."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def compare_experiments(
    dataset: Dataset,
    results: Results,
    experiments: Sequence[Experiment] = STANDARD_EXPERIMENTS,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Fit and record the experiments, then save the best model. Training times of concurrent fits overlap."""
    if len({experiment.label for experiment in experiments}) < len(experiments):
        raise ValueError("every experiment needs a label of its own")
    fitted = fit_all(experiments, dataset)
    return deploy_best(fitted, log_scores(fitted, results), results, costs)


def deploy_best(
    fitted: Sequence[FittedExperiment],
    scores: DataFrame,
    results: Results,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Run ``record_experiments``, then save the best model and its metadata for ``load_best``."""
    experiment_log = record_experiments(fitted, scores, results, costs)
    best_entry = experiment_log.filter("is_best")
    label = best_entry.first()["label"]
    best_run = next(run for run in fitted if run.experiment.label == label)
    best_run.model.write().overwrite().save(results.model_path())
    results.write_metadata(
        best_entry.select(
            F.col("label").alias("best_model"),
            "pr_auc",
            F.col("optimal_threshold").cast("double"),
            F.lit(best_run.data.feature_form).alias("feature_form"),
            F.lit(list(best_run.data.inputs)).alias("feature_cols"),
            "fn_cost",
            "fp_cost",
        )
    )
    return experiment_log


def load_best(results: Results) -> DeployedModel:
    """Load the model saved by ``deploy_best``, falling back to the operating threshold if the metadata has none."""
    metadata = results.read_metadata(METADATA_SCHEMA).first()
    threshold = (
        OPERATING_THRESHOLD
        if metadata.optimal_threshold is None
        else metadata.optimal_threshold
    )
    model = PipelineModel.load(results.model_path())
    return DeployedModel(
        metadata.best_model, model, threshold, metadata.feature_form or DOCUMENTED
    )


def feature_importances(run: FittedExperiment) -> DataFrame:
    """Return a tree model's impurity-based feature importances, ranked from 1 with ties broken by feature name."""
    importances = sum(
        classifier.featureImportances.toArray() * weight
        for classifier, weight in learners.get_weighted_classifiers(run.model)
    ).tolist()
    importance_df = small_table(
        run.data.rows.sparkSession, feature=run.data.inputs, importance=importances
    )
    return importance_df.withColumn(
        "importance_rank",
        F.row_number().over(Window.orderBy(F.desc("importance"), "feature")),
    )
