"""Production model jobs: score new transactions, monitor drift, backtest thresholds and retrain."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import (
    cost_backtest,
    dashboard,
    drift,
    evaluation,
    features,
    warehouse,
)
from swipewatch.functions.outcomes import SCORE_PLACES, flagged
from swipewatch.functions.rounding import round_with_tolerance
from swipewatch.models import experiments, scoring, split
from swipewatch.models.dataset import MODEL_INPUTS, Dataset
from swipewatch.models.experiments import Experiment
from swipewatch.models.scaling import Scaling
from swipewatch.plans.preparation import read_dataset
from swipewatch.plans.scoring import store_predictions
from swipewatch.policy import DEFAULT_THRESHOLD
from swipewatch.session import run_concurrently
from swipewatch.sources import files
from swipewatch.sources.results import Results
from swipewatch.sources.tables import COMPONENTS, read_table, read_transactions
from swipewatch.sources.workspace import materialize, output_folder

__all__ = [
    "score_new_transactions",
    "feature_drift",
    "backtest_cost_thresholds",
    "retrain_and_promote",
]

log = logging.getLogger(__name__)

NEW = "new"
NEW_PREDICTIONS_TABLE = "new_predictions"
CURRENT, CANDIDATE = "current", "candidate"
PROMOTION_SCHEMA = "winner string, current_pr_auc double, candidate_pr_auc double, feature_cols array<string>"


def _read_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid feed transactions that are not yet in the transactions table."""
    return warehouse.get_new_records(
        read_table(spark, data_dir, "transaction_feed"),
        read_transactions(spark, data_dir),
    )


def _published_probability(model: DataFrame) -> Column:
    return F.round(scoring.predict_probability(model), SCORE_PLACES)


def score_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    experiment: Experiment = experiments.FOREST,
) -> DataFrame:
    """Train and deploy a model with its F1-optimal threshold, then score new feed transactions and the test set.

    The default model is the random forest. If ``model_dir`` is given, training is skipped and the model saved there
    scores only the new rows. ``threshold`` overrides the saved threshold. Predictions for the new rows overwrite
    the ``new_predictions`` table.
    """
    folder = output_folder(spark, "new-predictions", output_dir)
    new_features = features.arrival_features(
        read_transactions(spark, data_dir), _read_new(spark, data_dir)
    )
    rows = (
        Scaling.identity(MODEL_INPUTS)
        .apply(new_features)
        .withColumn("split", F.lit(NEW))
    )
    if model_dir is None:
        results = Results(spark, folder)
        fitted = [experiments.fit(experiment, read_dataset(spark, data_dir))]
        experiments.deploy_best(
            fitted, experiments.log_scores(fitted, results, SCORE_PLACES), results
        )
        rows = rows.unionByName(fitted[0].test_rows(), allowMissingColumns=True)

    deployed = experiments.load_best(Results(spark, model_dir or folder))
    if deployed.feature_form != features.DOCUMENTED:
        raise ValueError(
            f"new rows get {features.DOCUMENTED} features, but the model needs {deployed.feature_form}"
        )
    optimal_threshold = deployed.threshold if threshold is None else threshold
    scored = materialize(deployed.score(rows).drop(*COMPONENTS))
    new_scored = scored.filter(F.col("split") == NEW)
    store_predictions(
        new_scored,
        f"{folder}/{NEW_PREDICTIONS_TABLE}",
        optimal_threshold,
        NEW_PREDICTIONS_TABLE,
    )
    return scored.select(
        "id",
        "split",
        "class",
        *MODEL_INPUTS[len(COMPONENTS) :],
        F.round("fraud_prob", SCORE_PLACES).alias("fraud_prob"),
        F.lit(optimal_threshold).cast("decimal(5,4)").alias("optimal_threshold"),
        flagged(DEFAULT_THRESHOLD).cast("int").alias("pred_05"),
        flagged(optimal_threshold).cast("int").alias("pred_optimal"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each component and in the amount between the training set and new feed transactions."""
    transactions = read_transactions(spark, data_dir)
    is_train, new_rows = run_concurrently(
        spark,
        lambda: split.is_in_train_split(transactions),
        lambda: _read_new(spark, data_dir),
    )
    return drift.measure_feature_drift(transactions.filter(is_train), new_rows)


def backtest_cost_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the saved model's minimum-cost thresholds on new transactions.

    One threshold is selected on the test set for each cost setting in ``dashboard_requests``. The thresholds overwrite
    the ``chosen_thresholds`` table in the output folder, and the backtest uses the values read back from it.
    """
    transactions = read_transactions(spark, data_dir)
    probability = _published_probability(read_table(spark, data_dir, "saved_model"))

    def score_period(df: DataFrame) -> cost_backtest.Period:
        return cost_backtest.Period.of(
            scoring.with_row_level_features(df).withColumn("fraud_prob", probability)
        )

    test_period, new_period = run_concurrently(
        spark,
        lambda: score_period(
            transactions.filter(~split.is_in_train_split(transactions))
        ),
        lambda: score_period(_read_new(spark, data_dir)),
    )
    requests = dashboard.with_defaults(
        read_table(spark, data_dir, "dashboard_requests")
    )
    thresholds = cost_backtest.select_min_cost_thresholds(
        requests.select("fn_cost", "fp_cost").distinct(), test_period
    )
    results = Results(spark, output_folder(spark, "results", output_dir))
    return cost_backtest.backtest_thresholds(
        results.write_table(thresholds, "chosen_thresholds"), new_period
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the saved model with late-arriving label updates, and promote the candidate if its test PR-AUC is higher.

    The selected model is written to ``saved_model`` in the output folder, with both PR-AUCs in its metadata. The
    current model is kept on a tie. It is also kept if the training set is missing a class, in which case the
    candidate's columns are null.
    """
    results = Results(spark, output_folder(spark, "deployment", output_dir))
    if files.qualify_path(spark, results.path) == files.qualify_path(spark, data_dir):
        raise ValueError(
            f"{data_dir} holds the current model, which would be lost; choose another output folder"
        )
    transactions = read_transactions(spark, data_dir)
    relabelled = warehouse.with_verdicts_applied(
        transactions, read_table(spark, data_dir, "label_updates")
    )
    feature_rows = scoring.with_row_level_features(relabelled)
    dataset = Dataset.from_features(
        feature_rows, scoring.ROW_LEVEL_FEATURES, split.is_in_train_split(transactions)
    )

    models = {CURRENT: read_table(spark, data_dir, "saved_model")}
    if dataset.train_counts.has_both:
        models[CANDIDATE] = scoring.build_model_table(
            spark, experiments.fit(experiments.LR_PLAIN, dataset).model, dataset.scaling
        )
    probabilities = [
        _published_probability(model).alias(name) for name, model in models.items()
    ]
    scores = materialize(dataset.test.select("id", "class", *probabilities))
    metrics = evaluation.pr_auc(
        scores.unpivot("class", list(models), "model", "fraud_prob")
    )
    pr_auc = dict(
        metrics.select("model", round_with_tolerance(F.col("pr_auc"), 4)).collect()
    )

    winner = CANDIDATE if pr_auc.get(CANDIDATE, 0) > pr_auc.get(CURRENT, 0) else CURRENT
    log.info("test PR-AUC %s; deploying the %s model", pr_auc, winner)
    pr_auc_cols = [
        F.lit(pr_auc.get(name)).cast("double").alias(f"{name}_pr_auc")
        for name in (CURRENT, CANDIDATE)
    ]
    deployed = results.write_table(models[winner], "saved_model").filter(
        F.col("feature").isin(*scoring.ROW_LEVEL_FEATURES)
    )
    feature_names = F.sort_array(F.collect_list("feature")).alias("feature_cols")
    results.write_metadata(
        deployed.agg(F.lit(winner).alias("winner"), *pr_auc_cols, feature_names)
    )
    return scores.select(
        "id",
        "class",
        F.col(CURRENT).alias("current_prob"),
        (F.col(CANDIDATE) if CANDIDATE in models else F.lit(None).cast("double")).alias(
            "candidate_prob"
        ),
        *pr_auc_cols,
        F.lit(winner == CANDIDATE).alias("promoted"),
    )
