"""Check that undersampling and SMOTE balance the training set using only training rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.models import resampling
from swipewatch.models.dataset import MODEL_INPUTS, ClassCounts
from swipewatch.plans import common_sql, preparation, preparation_sql
from tests.support import (
    assert_uniform_over_time,
    assert_same_table,
    distance_matrix,
    get_physical_plan,
    run_sql,
)

INPUT_COLUMNS = list(MODEL_INPUTS)


def make_collinear_points(
    spark, fraud_count: int, legit_count: int, partitions: int = 2
):
    df = spark.range(fraud_count + legit_count, numPartitions=partitions)
    vector = F.array(F.sqrt("id"), F.col("id") * 2.0)
    return df.select(
        "id",
        (F.col("id") < fraud_count).cast("int").alias("class"),
        vector.alias("vector"),
    )


def load_train_frauds(data_dir: str):
    query = f"SELECT * FROM ({preparation_sql.STANDARDIZE_FEATURES}) WHERE class = 1 AND split = 'train'"
    return run_sql(query, data_dir).to_pandas().set_index("id")[INPUT_COLUMNS]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "lone_dir"])
def test_undersampling_keeps_all_train_frauds_and_balances_classes(
    spark, data, request
):
    data_dir = request.getfixturevalue(data)
    sampled_pdf = preparation.undersample_legit(spark, data_dir).toArrow().to_pandas()
    train_pdf = run_sql(
        f"SELECT * FROM {common_sql.SPLIT_ROWS} WHERE split = 'train'", data_dir
    ).to_pandas()

    assert sampled_pdf["id"].is_unique
    assert (
        len(sampled_pdf.merge(train_pdf))
        == len(sampled_pdf)
        == 2 * train_pdf["class"].sum()
    )
    assert sampled_pdf["class"].sum() == train_pdf["class"].sum()
    assert_uniform_over_time(
        sampled_pdf["id"][sampled_pdf["class"] == 0], train_pdf[train_pdf["class"] == 0]
    )


def test_undersampling_reduces_fraud_when_it_is_the_majority_class(spark):
    balanced_df = resampling.undersample(
        make_collinear_points(spark, 30, 4), ClassCounts(fraud=30, legit=4)
    )
    assert ClassCounts.of(balanced_df) == ClassCounts(4, 4)


@pytest.mark.parametrize(
    "data, session", [("small_dir", "spark"), ("awkward_dir", "cramped")]
)
def test_smote_interpolates_between_train_frauds_and_their_nearest_neighbors(
    data, session, request, tmp_path
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    synthetic_pdf = (
        preparation.smote_oversample(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    frauds_pdf = load_train_frauds(data_dir)

    stored_counts = ClassCounts.of(spark.read.parquet(f"{tmp_path}/balanced_train"))
    assert (
        stored_counts.fraud
        == stored_counts.legit
        == len(synthetic_pdf) + len(frauds_pdf)
    )
    assert sorted(synthetic_pdf["synthetic_no"]) == list(
        range(1, len(synthetic_pdf) + 1)
    )

    base, neighbor = (
        frauds_pdf.loc[synthetic_pdf[column]].to_numpy()
        for column in ("base_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        synthetic_pdf[INPUT_COLUMNS],
        base + synthetic_pdf[["gap"]].to_numpy() * (neighbor - base),
        atol=1e-6,
    )
    kth_neighbor_distances = np.sort(distance_matrix(frauds_pdf.to_numpy()), axis=1)[
        :, resampling.NEIGHBORS - 1
    ]
    max_distances = kth_neighbor_distances[
        frauds_pdf.index.get_indexer(synthetic_pdf["base_id"])
    ]
    assert np.all(np.linalg.norm(neighbor - base, axis=1) <= max_distances + 1e-6)
    assert (synthetic_pdf["base_id"] != synthetic_pdf["neighbor_id"]).all()

    assert synthetic_pdf["gap"].between(0, 1).all()
    assert synthetic_pdf["gap"].mean() == pytest.approx(
        0.5, abs=2 / math.sqrt(len(synthetic_pdf))
    )
    assert synthetic_pdf["base_id"].nunique() >= 0.95 * len(frauds_pdf)


def test_smote_is_deterministic_regardless_of_partitioning(spark):
    counts = ClassCounts(fraud=3, legit=40)
    first = resampling.generate_smote_samples(
        make_collinear_points(spark, *counts, partitions=1), counts
    ).toArrow()
    second = resampling.generate_smote_samples(
        make_collinear_points(spark, *counts, partitions=5), counts
    )
    assert first.num_rows == 37
    assert_same_table(first, second)


def test_smote_supports_approximate_neighbors(spark, small_dir):
    exact_df, approximate_df = (
        preparation.smote_oversample(spark, small_dir, approximate=flag)
        for flag in (False, True)
    )
    assert_same_table(approximate_df, exact_df)


@pytest.mark.parametrize("frauds, legits", [(0, 5), (1, 5), (6, 5)])
def test_smote_generates_no_samples_with_fewer_than_two_frauds_or_fraud_majority(
    spark, frauds, legits
):
    assert (
        resampling.generate_smote_samples(
            make_collinear_points(spark, frauds, legits), ClassCounts(frauds, legits)
        ).count()
        == 0
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approximate_fraud_neighbors_have_high_recall(spark, data, request):
    data_dir = request.getfixturevalue(data)
    actual = preparation.approx_fraud_neighbors(spark, data_dir).toArrow().to_pandas()
    frauds_pdf = load_train_frauds(data_dir)
    distances = distance_matrix(frauds_pdf.to_numpy())
    query_idx, neighbor_idx = (
        frauds_pdf.index.get_indexer(actual[column]) for column in ("id", "neighbor_id")
    )
    assert len(actual) == resampling.NEIGHBORS * len(frauds_pdf)
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[query_idx, neighbor_idx]
    )
    assert (
        np.mean(
            distances[query_idx, neighbor_idx]
            <= np.sort(distances, axis=1)[query_idx, resampling.NEIGHBORS - 1]
        )
        >= 0.85
    )


def test_smote_interpolates_without_higher_order_functions(spark):
    synthetic_df = resampling.generate_smote_samples(
        make_collinear_points(spark, 3, 10), ClassCounts(3, 10)
    )
    assert "lambdafunction" not in get_physical_plan(synthetic_df)
    rows = synthetic_df.collect()
    assert len(rows) == 7
    for row in rows:
        start, end = (
            np.array([math.sqrt(point_id), point_id * 2.0])
            for point_id in (row.base_id, row.neighbor_id)
        )
        assert row.vector == (start + row.gap * (end - start)).tolist()


def test_smote_without_frauds_keeps_double_column_types(spark):
    synthetic_df = resampling.generate_smote_samples(
        make_collinear_points(spark, 0, 5), ClassCounts(0, 5)
    )
    features_df = resampling.expand_vector_column(synthetic_df, ("x", "y")).select(
        "x", "y"
    )
    assert (features_df.dtypes, features_df.collect()) == (
        [("x", "double"), ("y", "double")],
        [],
    )
