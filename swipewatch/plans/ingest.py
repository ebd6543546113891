"""Jobs that validate raw CSV exports and turn them into processed transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import exports, quality
from swipewatch.functions.outcomes import class_counts
from swipewatch.session import run_concurrently
from swipewatch.sources import files, storage
from swipewatch.sources.tables import COMPONENTS, read_table, read_transactions
from swipewatch.sources.workspace import output_folder

__all__ = [
    "ingest_csv_files",
    "ingest_csv_with_quarantine",
    "csv_file_checks",
    "csv_null_profile",
    "transaction_null_profile",
    "feed_domain_checks",
]

log = logging.getLogger(__name__)


def read_exports(spark: SparkSession, data_dir: str) -> exports.Exports:
    """Read the exports from a data folder's ``csv_lines`` table, falling back to its ``*.csv`` files."""
    if files.exists(spark, f"{data_dir}/csv_lines.parquet"):
        return exports.Exports.from_lines(read_table(spark, data_dir, "csv_lines"))
    return exports.Exports.from_lines(exports.read_lines(spark, data_dir))


def exports_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the export files' paths, sizes and modification times for change detection."""
    table_path = f"{data_dir}/csv_lines.parquet"
    reader = spark.read.format("binaryFile")
    if files.exists(spark, table_path):
        listing = reader.load(table_path, recursiveFileLookup=True)
    else:
        listing = reader.load(data_dir, pathGlobFilter=exports.FILE_PATTERN)
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, {digest}"


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest transactions from valid exports, rejecting any file with a missing column or an invalid line.

    Writes the transactions to ``processed`` and each file's validation result and reason to ``file_checks``.
    Null component values only log a warning.
    """
    folder = output_folder(spark, "ingest", output_dir)
    raw = read_exports(spark, data_dir)
    checks = storage.overwrite(exports.file_checks(raw), f"{folder}/file_checks")
    total, rejected = checks.agg(F.count("*"), F.count_if(~F.col("accepted"))).first()
    if rejected:
        log.warning(
            "rejected %d of %d files; %s/file_checks gives the reason for each",
            rejected,
            total,
            folder,
        )
    processed = storage.overwrite(
        exports.processed(raw.accepted(checks).with_values()), f"{folder}/processed"
    )
    _log_profile(processed)
    return processed


def _log_profile(transactions: DataFrame) -> None:
    total, fraud, legit, min_amount, max_amount, non_null_counts = transactions.agg(
        F.count("*"),
        *class_counts(),
        F.min("amount"),
        F.max("amount"),
        F.array(*map(F.count, COMPONENTS)),
    ).first()
    log.info(
        "processed %d rows: %d fraud, %d legit, amounts from %s to %s",
        total,
        fraud,
        legit,
        min_amount,
        max_amount,
    )
    null_counts = {
        name: total - count
        for name, count in zip(COMPONENTS, non_null_counts)
        if count < total
    }
    if null_counts:
        log.warning("null values per column: %s", null_counts)


def ingest_csv_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines to ``processed`` and invalid lines, with raw text and rejection reason, to ``quarantine``.

    Returns the ingestion status of each data line, read back from the two tables.
    """
    folder = output_folder(spark, "ingest", output_dir)
    raw = read_exports(spark, data_dir)
    is_valid = F.col("status") == exports.LOADED
    valid = exports.processed(exports.parse_and_validate_lines(raw).filter(is_valid))
    invalid = exports.parse_and_validate_lines(raw, exports.CHECKED_COLUMNS).filter(
        ~is_valid
    )
    loaded, quarantined = run_concurrently(
        spark,
        lambda: storage.overwrite(valid, f"{folder}/processed"),
        lambda: storage.overwrite(
            invalid.select("file_name", "line_no", "status", "line_text"),
            f"{folder}/quarantine",
        ),
    )
    return loaded.select(
        "file_name",
        "line_no",
        F.lit(exports.LOADED).alias("status"),
        "time_seconds",
        "amount",
        "class",
        "hour_of_day",
        "day",
        F.expr(" + ".join(f"int(isnull({name}))" for name in COMPONENTS)).alias(
            "null_components"
        ),
    ).unionByName(quarantined.drop("line_text"), allowMissingColumns=True)


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing columns, invalid line counts, acceptance status, class counts and amount range."""
    return exports.file_checks(read_exports(spark, data_dir)).drop("reason")


def csv_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per export and required column to check completeness before loading."""
    return exports.file_null_counts(read_exports(spark, data_dir))


def transaction_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the stored transactions."""
    return quality.null_profile(read_transactions(spark, data_dir))


def feed_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct feed messages that are valid and those that fail the time, amount or class check."""
    messages = read_table(spark, data_dir, "transaction_feed").select(
        "id", "time_seconds", "amount", "class"
    )
    return quality.domain_checks(messages.distinct())
