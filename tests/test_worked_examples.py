"""Tests of reports against hand-computed results on small synthetic datasets, covering ties, boundaries and nulls."""

import math
from decimal import Decimal

import pytest

from swipewatch.plans import (
    dashboard,
    evaluation,
    exploration,
    features,
    ingest,
    patterns,
    scoring,
    thresholds,
)
from swipewatch.policy import Costs
from tests import made_up
from tests.made_up import make_payment

FOREST_EXPERIMENT_NAME = "RF_class_weight"


def rows(df, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in selected_df.collect()
    )


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory):
    """Write five scored payments, of which IDs 1 and 2 are fraudulent. The random forest ranks them 1, 3, 4, 2, 5."""
    scores_by_model = {
        FOREST_EXPERIMENT_NAME: [0.9, 0.305, 0.6, 0.4, 0.0],
        "LR_no_handling": [0.9, 0.0, 0.6, 0.4, 0.2],
        "LR_SMOTE": [1.0, 1.0, 0.0, 0.0, 0.0],
    }
    requests = [
        (1, None, None, None, None),
        (2, FOREST_EXPERIMENT_NAME, Decimal("0.99"), 1, 2),
        (3, "retired", None, 1, 1),
    ]
    labels = [1, 1, 0, 0, 0]
    v1_values = [2.0, -1.0, 1.0, None, -2.0]
    score_rows = [
        (id_, model, score)
        for model, scores in scores_by_model.items()
        for id_, score in enumerate(scores, 1)
    ]
    valid_msg = make_payment(10, 0.0, "0", arrival_seconds=0.0)
    tables = {
        "card_transactions": [
            make_payment(n + 1, 3600.0 * (n // 2), "10", labels[n], v1=v1_values[n])
            for n in range(5)
        ],
        "model_scores": [
            *score_rows,
            score_rows[0],
            (99, FOREST_EXPERIMENT_NAME, 0.7),
            (1, "failed", None),
        ],
        "model_runs": [
            (FOREST_EXPERIMENT_NAME, 3, "class_weight"),
            ("LR_no_handling", 1, "none"),
            ("LR_SMOTE", 2, "smote"),
        ],
        "dashboard_requests": requests,
        "saved_model": [("v1", 0.0, 1.0, 1.0)],
        "transaction_feed": [
            valid_msg,
            valid_msg,
            valid_msg | make_payment(11, math.nan, None),
            valid_msg | {"id": 12, "class": 2},
        ],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("scored"), tables, parts=1)


def test_card_testing_run_includes_one_minute_boundary_and_ignores_larger_payments(
    spark, tmp_path
):
    in_run = [
        make_payment(2, 86_340.0, "9.99", 1),
        make_payment(1, 86_340.0, "0"),
        make_payment(3, 86_350.0, "10"),
        make_payment(4, 86_400.0),
    ]
    after_gap = [make_payment(5, 86_460.5), make_payment(6, 86_461.0)]
    null_card_payments = [make_payment(id_, 86_340.0, card=None) for id_ in (7, 8, 9)]
    data_dir = made_up.write_tables(
        tmp_path, {"card_transactions": in_run + after_gap + null_card_payments}
    )
    assert rows(patterns.card_testing_runs(spark, data_dir)) == [
        (1, 1, 86_340, 86_400, 3, 14.99, 1)
    ]


def test_cash_out_matches_probes_in_preceding_hour_excluding_same_timestamp(
    spark, tmp_path
):
    probes = [
        make_payment(1, 399.5),
        make_payment(2, 400.0, "9.99"),
        make_payment(4, 1000.0),
        make_payment(3, 1000.0),
        make_payment(5, 4000.0),
    ]
    other_payments = [
        make_payment(6, 2000.0, "10"),
        make_payment(7, 3000.0, card=2),
        make_payment(8, 4000.0, "99.99"),
    ]
    cash_outs = [
        make_payment(9, 4000.0, "100", 1),
        make_payment(10, 4000.0, "100", card=None),
        make_payment(11, 7600.5, "100"),
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"card_transactions": probes + other_payments + cash_outs}
    )
    assert rows(patterns.probe_then_cash_out(spark, data_dir)) == [
        (9, 1, 100, 1, 3, 4, 3000)
    ]


def test_score_that_rounds_up_to_threshold_is_not_flagged(spark, scored_dir):
    result_df = (
        thresholds.break_even_thresholds(spark, scored_dir)
        .filter(f"model = '{FOREST_EXPERIMENT_NAME}'")
        .drop("model")
    )
    assert rows(result_df) == [
        (0.00, 2, 3, 0, 15, 100.0, 40.0),
        (0.31, 1, 2, 1, 510, 50.0, 33.3),
        (0.40, 1, 2, 1, 510, 50.0, 33.3),
        (0.60, 1, 1, 1, 505, 50.0, 50.0),
        (0.90, 1, 0, 1, 500, 50.0, 100.0),
    ]


def test_readout_applies_defaults_rounds_ties_down_and_skips_unknown_models(
    spark, scored_dir
):
    assert rows(dashboard.dashboard_threshold_readout(spark, scored_dir)) == [
        (
            1,
            FOREST_EXPERIMENT_NAME,
            0.4975,
            1,
            1,
            1,
            2,
            0.5,
            0.5,
            0.5,
            2,
            40.0,
            505,
            495,
            0.01,
            10,
        ),
        (
            2,
            FOREST_EXPERIMENT_NAME,
            0.99,
            0,
            0,
            2,
            3,
            0.0,
            0.0,
            0.0,
            0,
            0.0,
            2,
            0,
            0.601,
            1,
        ),
    ]


def test_optimal_thresholds_use_custom_costs_and_pick_lowest_on_ties(spark, scored_dir):
    result_df = thresholds.optimal_thresholds(spark, scored_dir, Costs(1, 2)).filter(
        f"model = '{FOREST_EXPERIMENT_NAME}'"
    )
    operating_points = rows(result_df, "objective", "threshold", "f1", "total_cost")
    assert operating_points == [("cost", 0.601, 0.6667, 1), ("f1", 0.01, 0.6667, 4)]


def test_confusion_report_flags_scores_at_or_above_custom_threshold(spark, scored_dir):
    result_df = evaluation.confusion_at_optimal(
        spark, scored_dir, threshold=0.4
    ).filter(f"model = '{FOREST_EXPERIMENT_NAME}'")
    assert rows(result_df) == [(FOREST_EXPERIMENT_NAME, 1, 2, 1, 1, 33.33, 50.0)]


def test_confusion_grid_and_business_impact_at_cost_optimal_threshold(
    spark, scored_dir
):
    cost_optimal_filter = f"model = '{FOREST_EXPERIMENT_NAME}' AND objective = 'cost'"
    grid_df = dashboard.dashboard_confusion_grid(spark, scored_dir).filter(
        cost_optimal_filter
    )
    grid_rows = rows(grid_df, "actual", "predicted", "txn_count")
    assert grid_rows == [
        ("Fraud", "Fraud", 2),
        ("Fraud", "Legit", 0),
        ("Legit", "Fraud", 2),
        ("Legit", "Legit", 1),
    ]
    impact_df = dashboard.dashboard_business_impact(spark, scored_dir).filter(
        cost_optimal_filter
    )
    assert rows(
        impact_df,
        "review_rate_pct",
        "missed_fraud_loss",
        "cost_without_model",
        "savings",
    ) == [(80, 0, 1000, 990)]


def test_imbalance_tradeoff_lists_only_logistic_models(spark, scored_dir):
    result_df = dashboard.dashboard_imbalance_tradeoff(spark, scored_dir)
    assert rows(result_df, "model", "pr_auc") == [
        ("LR_SMOTE", 1.0),
        ("LR_no_handling", 0.7),
    ]


def test_profiles_report_class_balance_null_counts_and_domain_violations(
    spark, scored_dir
):
    class_balance = rows(exploration.eda_class_balance(spark, scored_dir))
    assert class_balance == [(0, "Legit", 3, 60, 2 / 3), (1, "Fraud", 2, 40, 1.5)]
    null_counts = dict(
        rows(
            ingest.transaction_null_profile(spark, scored_dir),
            "column_name",
            "null_count",
        )
    )
    assert (null_counts["amount"], null_counts["v1"], null_counts["v2"]) == (0, 1, 5)
    assert rows(ingest.feed_domain_checks(spark, scored_dir)) == [(3, 1, 1, 1, 1)]


def test_window_includes_tied_timestamps_and_one_hour_boundary(spark, scored_dir):
    feature_rows = rows(
        features.feature_preview(spark, scored_dir),
        "id",
        "seconds_since_last_txn",
        "txn_count_last_1hr",
    )
    assert feature_rows == [
        (1, None, 1),
        (2, 0, 1),
        (3, 3600, 3),
        (4, 0, 3),
        (5, 3600, 2),
    ]


def test_published_model_report_uses_only_test_split(spark, scored_dir):
    result_df = scoring.published_model_report(spark, scored_dir, costs=Costs(9, 7))
    assert rows(
        result_df, "pr_auc", "tn_default", "min_cost", "cost_opt_threshold", "fp_cost"
    ) == [(0, 1, 0, 0.1233, 7)]
