"""Data quality checks and load profiles. Each runs as one aggregation, regardless of column or rule count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money, validity
from swipewatch.functions.outcomes import class_counts, is_fraud
from swipewatch.functions.rounding import percent


class DataQualityError(ValueError):
    """Raised when input fails validation and must not be loaded."""


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if any required column is missing. Names are case-sensitive."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise DataQualityError(f"missing columns: {', '.join(missing_cols)}")


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``total_rows`` and ``null_count``."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    return counts_df.select(
        "total_rows", F.posexplode("filled").alias("index", "filled")
    ).select(
        F.lit(df.columns)[F.col("index")].alias("column_name"),
        "total_rows",
        (F.col("total_rows") - F.col("filled")).alias("null_count"),
    )


def domain_checks(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows``, ``valid_rows`` and violation counts for the time, amount and class rules."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(validity.is_valid()).alias("valid_rows"),
        *[F.count_if(~rule).alias(name) for name, rule in validity.rules().items()],
    )


def load_profile(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary for validating a load: class counts, fraud rate and amount statistics."""
    return transactions.agg(
        F.count("*").alias("total_rows"),
        *class_counts(),
        percent(F.count_if(is_fraud()), F.count("*"), 3).alias("fraud_pct"),
        money.mean_amount().alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
