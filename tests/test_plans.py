"""Check physical plans for scalability: column pruning, predicate pushdown and minimal shuffles."""

import re

import pytest

from swipewatch.analytics import features as feature_analytics
from swipewatch.analytics.warehouse import warehouse_rows
from swipewatch.models import split
from swipewatch.operators.lookup import join_on_id
from swipewatch.plans import evaluation, features, patterns
from swipewatch.sources.tables import read_transactions
from tests.support import get_physical_plan


def find_operators(plan: str, name: str) -> list[str]:
    """Return the plan's detail block for each operator with the given name."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {name}\b", block)
    ]


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, small_dir):
    plan = get_physical_plan(patterns.fraud_summary(spark, small_dir))
    assert "ReadSchema: struct<amount:decimal(12,2),class:int>" in plan
    assert len(find_operators(plan, "Exchange")) == 1
    assert "partial_sum" in plan


def test_model_report_pushes_filters_down_to_both_scans(spark, small_dir):
    plan = get_physical_plan(evaluation.false_positives_by_bucket(spark, small_dir))
    assert "GreaterThanOrEqual(fraud_prob,0.5)" in plan
    assert "EqualTo(class,0)" in plan
    assert "v1" not in "".join(re.findall(r"ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "build, wide_shuffles",
    [
        (feature_analytics.transaction_features, 0),
        (split.with_split, 0),
        (warehouse_rows, 1),
    ],
)
def test_component_columns_are_shuffled_only_for_renumbering(
    spark, small_dir, build, wide_shuffles
):
    plan = get_physical_plan(build(read_transactions(spark, small_dir)))
    assert (
        sum("v28" in exchange for exchange in find_operators(plan, "Exchange"))
        == wide_shuffles
    )


def test_component_columns_and_score_log_are_shuffled_once_without_broadcasts(
    cramped, small_dir
):
    plan = get_physical_plan(
        feature_analytics.transaction_features(read_transactions(cramped, small_dir))
    )
    assert sum("v28" in exchange for exchange in find_operators(plan, "Exchange")) == 1
    plan = get_physical_plan(evaluation.read_scored(cramped, small_dir))
    assert (
        sum(
            "hashpartitioning(txn_id" in exchange
            for exchange in find_operators(plan, "Exchange")
        )
        == 1
    )
    assert (
        sum(
            "hashpartitioning" in exchange
            for exchange in find_operators(plan, "Exchange")
        )
        == 2
    )


@pytest.mark.parametrize(
    "job", [features.card_velocity_features, features.build_features_row_windows]
)
def test_transactions_are_never_shuffled_to_single_partition(spark, small_dir, job):
    exchanges = find_operators(get_physical_plan(job(spark, small_dir)), "Exchange")
    transaction_exchanges = [
        exchange for exchange in exchanges if re.search(r"\bid#", exchange)
    ]
    assert transaction_exchanges
    assert not any("SinglePartition" in exchange for exchange in transaction_exchanges)


def test_per_card_windows_shuffle_transactions_once(spark, small_dir):
    exchanges = find_operators(
        get_physical_plan(features.card_velocity_features(spark, small_dir)), "Exchange"
    )
    assert sum(bool(re.search(r"\bid#", exchange)) for exchange in exchanges) == 1


def test_join_on_small_id_set_does_not_shuffle_history(spark, small_dir):
    assert not find_operators(
        get_physical_plan(
            join_on_id(read_transactions(spark, small_dir), spark.range(50))
        ),
        "Exchange",
    )


def test_approximate_percentiles_need_no_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        features.approx_amount_percentile(spark, small_dir)
    )
