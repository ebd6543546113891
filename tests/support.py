"""Test helpers: table assertions, a DuckDB SQL runner, and brute-force references for the numerical jobs."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.made_up import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error does not affect the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) in row {expected_row[:3]}: {mismatches}"


def average_precision(labels, scores) -> float:
    """Compute non-interpolated average precision directly from its definition."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return (
        float(
            np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
        )
        if labels.any()
        else 0.0
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_fraction(df: DataFrame, key: Column | str | None = None) -> float:
    """Return the fraction of rows in the largest partition, or in the largest ``key`` group if given."""
    sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id() if key is None else key)
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def logistic_objective(features, labels, weights, coefficients) -> float:
    """Compute the L2-regularized weighted log loss. The last coefficient is the unpenalized intercept."""
    margins = features @ coefficients[:-1] + coefficients[-1]
    return float(
        weights @ (np.logaddexp(0, margins) - labels * margins)
        + coefficients[:-1] @ coefficients[:-1] / 2
    )


def logistic_probabilities(features, coefficients):
    """Predict positive-class probabilities from logistic regression coefficients."""
    return np.exp(-np.logaddexp(0, -(features @ coefficients[:-1] + coefficients[-1])))


def fit_reference_logistic(features, labels, weights):
    """Return the coefficients that minimize ``logistic_objective``, using Newton's method with step halving."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        probs = logistic_probabilities(features, coefficients)
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefficients
        step = np.linalg.solve(
            (design.T * (weights * probs * (1 - probs))) @ design + penalty, gradient
        )
        candidates = [coefficients - step / 2**halvings for halvings in range(12)]
        coefficients = min(
            candidates,
            key=lambda candidate: logistic_objective(
                features, labels, weights, candidate
            ),
        )
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def balanced_weights(labels):
    """Return sample weights that give each class half of the total weight."""
    return len(labels) / (2 * np.bincount(labels)[labels])


def distance_matrix(vectors):
    """Compute pairwise Euclidean distances, with the diagonal set to infinity."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def assert_uniform_over_time(sampled_ids, population_pdf) -> None:
    """Assert that sampled ids are uniform across the time deciles of a pandas DataFrame, within sampling error."""
    deciles = np.array_split(
        population_pdf.sort_values(["time_seconds", "id"])["id"].to_numpy(), 10
    )
    for decile in deciles:
        assert abs(
            np.isin(decile, sampled_ids).sum() - len(sampled_ids) / 10
        ) <= 2 * math.sqrt(len(sampled_ids))
