"""Test model operations: scoring new rows, alternative feature sets, reports on stored predictions, and retraining."""

import dataclasses

import numpy as np
import pandas as pd
import pytest

from swipewatch.analytics.evaluation import full_report
from swipewatch.analytics.features import VELOCITY_FEATURES
from swipewatch.models import experiments
from swipewatch.models.learners import Forest
from swipewatch.models.scoring import (
    ROW_LEVEL_FEATURES,
    predict_probability,
    with_row_level_features,
)
from swipewatch.plans import (
    common_sql,
    evaluation,
    features_sql,
    operations,
    scoring,
    warehouse_sql,
)
from swipewatch.policy import Costs
from swipewatch.sources.results import Results
from swipewatch.sources.tables import read_table, read_transactions
from tests import made_up, support
from tests.support import average_precision, run_sql

SMALL_FOREST = dataclasses.replace(
    experiments.FOREST, learner=Forest(trees=20, max_depth=4)
)


def query_indexed_by_id(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas().set_index("id").sort_index()


def compute_exact_test_scores(
    features_pdf: pd.DataFrame, feature_cols, data_dir: str, balance_classes: bool
):
    """Fit the exact reference logistic regression on standardized training rows and score the test rows."""
    is_train = (
        query_indexed_by_id(f"SELECT id, split FROM {common_sql.SPLIT_ROWS}", data_dir)[
            "split"
        ]
        == "train"
    ).to_numpy()
    values = features_pdf[list(feature_cols)].astype(float).fillna(0).to_numpy()
    labels = features_pdf["class"].to_numpy()[is_train]
    scaled = (values - values[is_train].mean(0)) / np.where(
        np.ptp(values[is_train], axis=0) > 0, values[is_train].std(0), 1
    )
    weights = (
        support.balanced_weights(labels) if balance_classes else np.ones(len(labels))
    )
    return support.logistic_probabilities(
        scaled[~is_train],
        support.fit_reference_logistic(scaled[is_train], labels, weights),
    )


def test_new_transactions_are_scored_with_training_features_and_stored_threshold(
    spark, awkward_dir, tmp_path
):
    scored_df = operations.score_new_transactions(
        spark, awkward_dir, str(tmp_path), experiment=SMALL_FOREST
    )
    scored_pdf = scored_df.toArrow().to_pandas().set_index("id").sort_index()
    new_pdf = scored_pdf[scored_pdf["split"] == "new"]
    expected = query_indexed_by_id(
        features_sql.APPEND_FEED_FEATURES, awkward_dir
    ).astype(float)
    historical_amounts = query_indexed_by_id(
        "SELECT id, amount FROM card_transactions", awkward_dir
    )["amount"].astype(float)
    expected["amount_zscore"] = (
        expected["amount"] - historical_amounts.mean()
    ) / historical_amounts.std()
    expected["amount_percentile"] = [
        min(1, (historical_amounts < amount).sum() / (len(historical_amounts) - 1))
        for amount in expected["amount"]
    ]
    feature_cols = ["amount_zscore", "amount_percentile", *VELOCITY_FEATURES]
    assert new_pdf.index.tolist() == expected.index.tolist()
    assert new_pdf[feature_cols].to_numpy() == pytest.approx(
        expected[feature_cols].fillna(0).to_numpy()
    )
    assert average_precision(new_pdf["class"], new_pdf["fraud_prob"]) >= 0.7

    threshold = (
        full_report(scored_df.where("split = 'test'").selectExpr("*", "'' AS model"))
        .first()
        .optimal_threshold
    )
    assert set(scored_pdf["optimal_threshold"]) == {threshold}
    assert (
        scored_pdf["pred_optimal"] == (scored_pdf["fraud_prob"] >= float(threshold))
    ).all()

    rescored_df = operations.score_new_transactions(
        spark, awkward_dir, str(tmp_path), str(tmp_path), threshold=0.9
    )
    published = spark.table(operations.NEW_PREDICTIONS_TABLE).orderBy("id").toArrow()
    assert rescored_df.count() == published.num_rows == len(new_pdf)
    assert published["fraud_prob"].to_pylist() == new_pdf["fraud_prob"].tolist()
    assert (
        published["pred_optimal"].to_pylist() == (new_pdf["fraud_prob"] >= 0.9).tolist()
    )


def test_retraining_on_corrected_labels_promotes_better_candidate(
    spark, awkward_dir, tmp_path
):
    actual = (
        operations.retrain_and_promote(spark, awkward_dir, str(tmp_path))
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )
    features_pdf = query_indexed_by_id(
        features_sql.BUILD_TRANSACTION_FEATURES, awkward_dir
    )
    features_pdf["class"] = query_indexed_by_id(
        warehouse_sql.MERGE_LABEL_UPDATES, awkward_dir
    )["class"]
    assert actual["class"].tolist() == features_pdf.loc[actual["id"], "class"].tolist()
    assert (
        np.abs(
            actual["candidate_prob"]
            - compute_exact_test_scores(
                features_pdf, ROW_LEVEL_FEATURES, awkward_dir, False
            )
        ).mean()
        < 0.001
    )

    metadata = (
        Results(spark, str(tmp_path)).read_metadata(operations.PROMOTION_SCHEMA).first()
    )
    for model in ("current", "candidate"):
        expected = round(average_precision(actual["class"], actual[f"{model}_prob"]), 4)
        assert (
            set(actual[f"{model}_pr_auc"])
            == {metadata[f"{model}_pr_auc"]}
            == {expected}
        )
    assert (metadata.winner, metadata.feature_cols, set(actual["promoted"])) == (
        "candidate",
        sorted(ROW_LEVEL_FEATURES),
        {True},
    )

    deployed_prob = predict_probability(read_table(spark, str(tmp_path), "saved_model"))
    scores_by_id = dict(
        with_row_level_features(read_transactions(spark, awkward_dir))
        .select("id", deployed_prob)
        .collect()
    )
    assert actual["id"].map(scores_by_id).to_numpy() == pytest.approx(
        actual["candidate_prob"].to_numpy(), abs=1e-6
    )


def test_retraining_on_single_class_data_keeps_current_model(spark, lone_dir, tmp_path):
    actual = operations.retrain_and_promote(spark, lone_dir, str(tmp_path))
    assert actual.collect() == [(1, 0, 0.5, None, 0, None, False)]
    support.assert_same_table(
        *(
            read_table(spark, model_dir, "saved_model")
            for model_dir in (str(tmp_path), lone_dir)
        )
    )
    with pytest.raises(ValueError, match="would be lost"):
        operations.retrain_and_promote(spark, lone_dir, lone_dir)


def test_reports_read_scoring_output_and_use_stored_predictions(spark, tmp_path):
    model_just_below_half = [("intercept", 0.0, 1.0, -1e-7)]
    data_dir = made_up.write_tables(
        tmp_path / "data",
        made_up.single_row_tables() | {"saved_model": model_just_below_half},
    )
    scoring.score_transactions(spark, data_dir, str(tmp_path), threshold=0.3)
    assert (
        evaluation.confusion_at_default(spark, str(tmp_path)).first().false_positives
        == 1
    )

    reports_df = scoring.report_published_predictions(
        spark, str(tmp_path), costs=Costs(9, 7)
    )
    metrics = {row[:3]: row.value for row in reports_df.collect()}
    assert metrics["confusion_at_default", "all", "false_positives"] == 0
    assert metrics["confusion_at_default", "all", "precision_pct"] is None
    assert metrics["threshold_sweep_10", "0.50", "fp"] == 1
    assert metrics["review_queue_composition", "micro|Legit", "txn_count"] == 1
    assert (
        metrics[
            "cost_default_versus_optimal", "0.30 (F1-optimal)", "total_cost_dollars"
        ]
        == 7
    )
