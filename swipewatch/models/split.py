"""Chronological train/test split, which prevents future data from leaking into training."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.outcomes import is_fraud
from swipewatch.operators.ordering import (
    is_after_key,
    get_keys_at_positions,
    with_row_number,
)
from swipewatch.policy import TRAIN_FRACTION

TRAIN, TEST = "train", "test"
TIME_ORDER = ("time_seconds", "id")


def is_in_train_split(
    transactions: DataFrame,
    share: Fraction = TRAIN_FRACTION,
    row_count: int | None = None,
) -> Column:
    """Return a predicate matching the first ``floor(share * n)`` rows of ``transactions``, ordered by (time, id).

    The boundary key is looked up once; after that the split is a plain comparison and needs no shuffle.
    """
    row_count = transactions.count() if row_count is None else row_count
    train_size = math.floor(share * row_count)
    if train_size == 0:
        return F.lit(False)
    (last_train_key,) = get_keys_at_positions(
        transactions, TIME_ORDER, [train_size], row_count
    )
    return ~is_after_key(TIME_ORDER, last_train_key)


def split_name(is_train: Column) -> Column:
    """Map a boolean column to ``TRAIN`` or ``TEST``."""
    return F.when(is_train, TRAIN).otherwise(TEST)


def with_split(transactions: DataFrame, share: Fraction = TRAIN_FRACTION) -> DataFrame:
    """Add a ``split`` column labelling each row as train or test."""
    return transactions.withColumn(
        "split", split_name(is_in_train_split(transactions, share))
    )


def positions(transactions: DataFrame, share: Fraction = TRAIN_FRACTION) -> DataFrame:
    """Return each row's 1-based ``position`` in time order and the corresponding ``split``."""
    row_count = transactions.count()
    numbered_df = with_row_number(
        transactions.select("id", "time_seconds"), TIME_ORDER, row_count=row_count
    )
    return numbered_df.withColumn(
        "split", split_name(F.col("position") <= math.floor(share * row_count))
    )


def profile_splits(
    transactions: DataFrame, share: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Summarise each split's size, fraud rate and time range, plus balanced class weights for the train split."""
    row_count = F.count("*")
    fraud_count = F.count_if(is_fraud())
    weights = {
        "legit_weight": F.try_divide(row_count, 2 * (row_count - fraud_count)),
        "fraud_weight": F.try_divide(row_count, 2 * fraud_count),
        "positive_weight": F.try_divide(row_count - fraud_count, fraud_count),
    }
    return (
        with_split(transactions, share)
        .groupBy("split")
        .agg(
            row_count.alias("txn_count"),
            fraud_count.alias("fraud_count"),
            (fraud_count * 100 / row_count).alias("fraud_rate_pct"),
            F.min("time_seconds").alias("first_seconds"),
            F.max("time_seconds").alias("last_seconds"),
            *[
                F.when(F.col("split") == TRAIN, weight).alias(name)
                for name, weight in weights.items()
            ],
        )
    )
