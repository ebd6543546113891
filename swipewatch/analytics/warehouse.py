"""Transformations for the warehouse table: full loads, feed upserts and late-arriving verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.analytics.quality import DataQualityError, require_columns
from swipewatch.functions import clock, validity
from swipewatch.operators.lookup import Lookup, join_on_id
from swipewatch.operators.ordering import with_row_number
from swipewatch.sources.tables import COMPONENT_FIELDS, COMPONENTS, TRANSACTION_COLUMNS
from swipewatch.sources.workspace import materialize

WAREHOUSE_SCHEMA = (
    "id bigint, source_id bigint, time_seconds double, hour_of_day int, day int, amount decimal(12,2), class int, "
    f"{COMPONENT_FIELDS}"
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def warehouse_rows(processed: DataFrame) -> DataFrame:
    """Conform processed transactions to ``WAREHOUSE_SCHEMA``, assigning sequential surrogate keys from 1.

    Keys follow the order of the unique input ``id``, which is kept as ``source_id``. Amounts are rounded half up to
    cents. Raises ``DataQualityError`` before anything is written if a time, amount or class is null, an amount
    overflows, or a class is unknown.
    """
    require_columns(processed, ["id", "time_seconds", "amount", "class", *COMPONENTS])
    typed_df = processed.selectExpr(
        "bigint(id) AS source_id",
        "double(time_seconds) AS time_seconds",
        "try_cast(amount AS decimal(12,2)) AS amount",
        "class",
        *[f"double({name}) AS {name}" for name in COMPONENTS],
    )
    is_invalid = F.isnull("time_seconds") | F.isnull("amount") | ~validity.valid_class()
    row_count, invalid_count = typed_df.agg(
        F.count("*"), F.count_if(is_invalid)
    ).first()
    if invalid_count:
        raise DataQualityError(
            f"{invalid_count} of {row_count} rows lack a usable time, amount or class"
        )
    numbered_df = with_row_number(
        typed_df, ["source_id"], "id", row_count=row_count
    ).withColumns(clock.time_parts())
    return numbered_df.selectExpr(
        "id",
        "source_id",
        "time_seconds",
        "hour_of_day",
        "day",
        "amount",
        "int(class) AS class",
        *COMPONENTS,
    )


def get_invalid_messages(feed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid feed messages, with the rejection reason in ``fault``."""
    return (
        feed_df.filter(~validity.is_valid())
        .distinct()
        .withColumn("fault", validity.fault())
    )


def get_valid_ids(feed_df: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of valid feed messages."""
    return feed_df.filter(validity.is_valid()).select("id").distinct()


def get_new_records(
    feed_df: DataFrame,
    existing_df: DataFrame,
    columns: Sequence[str] = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return ``columns`` of the valid messages whose ``id`` is not in ``existing_df``, deduplicated by ``id``."""
    valid_df = materialize(
        feed_df.filter(validity.is_valid()).selectExpr(*columns).dropDuplicates(["id"])
    )
    return materialize(
        valid_df.join(
            join_on_id(existing_df.select("id"), valid_df.select("id")),
            "id",
            "left_anti",
        )
    )


def get_feed_changes(feed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the valid feed messages to upsert, with an ``origin`` that stays the same if the feed is replayed.

    ``existing_df`` holds the ``id`` and ``origin`` of those already stored. Duplicates are dropped before the shuffle.
    """
    valid_df = (
        feed_df.filter(validity.is_valid())
        .selectExpr(*TRANSACTION_COLUMNS)
        .dropDuplicates(["id"])
    )
    origin = F.when(F.col("origin") != INSERTED, UPDATED).otherwise(INSERTED)
    return valid_df.join(existing_df, "id", "left").withColumn("origin", origin)


def get_latest_verdicts(updates: DataFrame) -> DataFrame:
    """Return the latest valid ``verdict`` and its ``verdict_at`` per transaction ``id``. Ties resolve to fraud."""
    latest = F.max(F.struct("reported_at", "class"))
    updates_by_id = updates.filter(validity.valid_class()).groupBy(
        F.col("txn_id").alias("id")
    )
    return updates_by_id.agg(
        latest["reported_at"].alias("verdict_at"), latest["class"].alias("verdict")
    )


def with_verdicts_applied(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each transaction's ``class`` with its latest verdict, if it has one."""
    verdict_lookup = Lookup.measured(
        materialize(get_latest_verdicts(updates).drop("verdict_at")), ["id"]
    )
    relabelled_df = verdict_lookup.attach(transactions, spread_by=None).withColumn(
        "class", F.coalesce("verdict", "class")
    )
    return relabelled_df.drop("verdict")


def get_relabelled_rows(matched_df: DataFrame) -> DataFrame:
    """Return rows whose incoming verdict supersedes the stored one, with ``class`` and ``reported_at`` updated."""
    is_newer = F.isnull("reported_at") | (F.col("verdict_at") > F.col("reported_at"))
    wins_tiebreak = (F.col("verdict_at") == F.col("reported_at")) & (
        F.col("verdict") > F.col("class")
    )
    updated_df = matched_df.filter(is_newer | wins_tiebreak).withColumns(
        {"class": F.col("verdict"), "reported_at": F.col("verdict_at")}
    )
    return updated_df.drop("verdict_at", "verdict")
