"""Tests for the error bounds of approximate jobs and the size, uniformity and reproducibility of samples."""

import numpy as np
import pandas as pd
import pytest

from swipewatch.analytics.evaluation import estimated_pr_auc
from swipewatch.analytics.exploration import CUTOFF_QUANTILES
from swipewatch.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
)
from swipewatch.sources.tables import small_table
from tests.support import (
    assert_uniform_over_time,
    assert_same_table,
    average_precision,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "lone_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_transactions(data_dir: str) -> pd.DataFrame:
    return run_sql("SELECT * FROM card_transactions", data_dir).to_pandas()


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    actual = (
        features.approx_amount_percentile(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("amount")
    )
    assert sorted(actual["id"]) == sorted(load_transactions(data_dir)["id"])
    amounts = actual["amount"].to_numpy()
    expected = np.searchsorted(amounts, amounts) / max(len(actual) - 1, 1)
    assert np.all(
        np.abs(actual["amount_percentile"] - expected)
        <= 0.0022 + 1 / max(len(actual), 1)
    )
    assert actual["amount_percentile"].is_monotonic_increasing
    assert (actual.groupby("amount")["amount_percentile"].nunique() == 1).all()


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    actual = exploration.approx_amount_quantiles(spark, data_dir).collect()
    transactions_pdf = load_transactions(data_dir)
    assert len(actual) == len(CUTOFF_QUANTILES) * transactions_pdf["class"].nunique()
    for label, quantile, count, amount in actual:
        amounts = transactions_pdf["amount"][transactions_pdf["class"] == label]
        assert count == len(amounts)
        assert amount in set(amounts)
        assert (amounts < amount).sum() <= (float(quantile) + 0.001) * count + 1
        assert (amounts <= amount).sum() >= (float(quantile) - 0.001) * count - 1


def test_pr_auc_bounds_contain_estimate_and_exact_value(spark, data_dir):
    expected_by_model = {
        row["model"]: row
        for row in run_sql(evaluation_sql.AVERAGE_PRECISION, data_dir).to_pylist()
    }
    actual = evaluation.approx_average_precision(spark, data_dir).collect()
    assert sorted(row.model for row in actual) == sorted(expected_by_model)
    for row in actual:
        expected = expected_by_model[row.model]
        assert (row.scored_rows, row.fraud_count) == (
            expected["scored_rows"],
            expected["fraud_count"],
        )
        assert 0 <= row.pr_auc_low <= min(row.pr_auc, expected["pr_auc"])
        assert (
            max(row.pr_auc, expected["pr_auc"])
            <= row.pr_auc_high
            <= min(1, row.pr_auc_low + 0.02)
        )
        assert row.pr_auc == pytest.approx(expected["pr_auc"], abs=0.01)


def test_pr_auc_is_exact_for_scores_closer_than_bin_width(spark):
    rng = np.random.default_rng(7)
    labels = (rng.random(400) < 0.2).astype(int)
    scores = 0.3 + 1e-7 * (rng.random(400) + labels / 2)
    scored_df = small_table(
        spark, model=["crowded"] * 400, fraud_prob=scores, **{"class": labels}
    )
    assert estimated_pr_auc(scored_df).first()["pr_auc"] == pytest.approx(
        average_precision(labels, scores)
    )


def test_scatter_sample_keeps_all_fraud_and_samples_legit_rows_uniformly(
    spark, data_dir
):
    actual = exploration.eda_scatter_sample(spark, data_dir).toArrow()
    transactions_pdf = load_transactions(data_dir)
    ids = actual["id"].to_pylist()
    legit_pdf = transactions_pdf[transactions_pdf["class"] == 0]
    sampled_legit_ids = legit_pdf["id"][legit_pdf["id"].isin(ids)]
    assert len(sampled_legit_ids) == min(3000, len(legit_pdf))
    assert_uniform_over_time(sampled_legit_ids, legit_pdf)

    ranking_query = f"SELECT feature FROM ({exploration_sql.EDA_FEATURE_SEPARATION}) ORDER BY separation_rank LIMIT 2"
    feature_1, feature_2 = run_sql(ranking_query, data_dir)["feature"].to_pylist()
    query = f"""
    SELECT id, class, amount, '{feature_1}' AS feature_1, {feature_1} AS value_1, '{feature_2}' AS feature_2, {feature_2} AS value_2
    FROM card_transactions WHERE class = 1 OR list_contains({ids}, id)"""
    assert_same_table(actual, run_sql(query, data_dir))
