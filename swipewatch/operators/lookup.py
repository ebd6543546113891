"""Many-to-one lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.policy import SEED
from swipewatch.session import broadcast_limit, rows_per_task
from swipewatch.sources.workspace import materialize

# Only the most frequent keys are salted. Any key beyond this limit holds less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
# Keep salt buckets well below the target task size, because several can hash to the same partition.
_SALTS_PER_TASK = 32
_SAMPLED_ROWS_PER_SALT = 20


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` that is unique on the join key ``on``, with its size statistics.

    ``extra_bytes`` must be an upper bound on the per-row size of the string and array columns. The join key columns
    must have the same types on both sides of the join.
    """

    table: DataFrame
    on: Sequence[str]
    row_count: int
    extra_bytes: int = 0

    @classmethod
    def measured(
        cls, table: DataFrame, on: Sequence[str], array_bytes: int = 0
    ) -> "Lookup":
        """Build a lookup by measuring row count and string sizes; ``array_bytes`` bounds the array size per row."""
        length_aggs = [
            F.max(F.octet_length(name))
            for name, dtype in table.dtypes
            if dtype == "string"
        ]
        row_count, *max_lengths = table.agg(F.count("*"), *length_aggs).first()
        return cls(table, on, row_count, array_bytes + sum(filter(None, max_lengths)))

    def fits_broadcast(self) -> bool:
        """Return whether the estimated table size is within the session's ``broadcast_limit``."""
        row_bytes = 8 * (len(self.table.columns) + 1) + self.extra_bytes
        return self.row_count * row_bytes <= broadcast_limit(self.table.sparkSession)

    def attach(
        self,
        df: DataFrame,
        *,
        spread_by: str | None,
        how: str = "left",
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``left`` or ``inner``.

        The table is broadcast if it is small enough. Otherwise hot keys, including null, are salted with a hash of
        ``spread_by``, and only their lookup rows are replicated. Hot keys are detected by sampling ``df``, or
        ``sample_from`` if given, which should have the same keys and be cheaper to read. Pass ``spread_by=None`` to
        skip salting when ``df`` is unique on the join key.
        """
        if self.fits_broadcast():
            return df.join(F.broadcast(self.table), list(self.on), how)
        if spread_by is None:
            return df.join(self.table, list(self.on), how)

        hot_keys = F.broadcast(
            _find_hot_keys(df if sample_from is None else sample_from, self.on)
        )
        salt_count = F.coalesce(F.col("_pieces"), F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = side_df.withColumn("_key_hash", F.xxhash64(*self.on)).join(
                hot_keys, "_key_hash", "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_key_hash", "_pieces")

        salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), salt_count))
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_df.join(replicated_df, [*self.on, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, array_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit. ``array_bytes`` bounds the array size per row.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return (
        F.broadcast(df) if Lookup.measured(df, (), array_bytes).fits_broadcast() else df
    )


def join_on_id(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Inner join two tables with unique ids. ``history_df`` is not shuffled if ``batch_df`` can be broadcast."""
    return Lookup.measured(batch_df, ["id"]).attach(
        history_df, spread_by=None, how="inner"
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each hot key, materialized so that both join sides see the same values."""
    rows_per_salt = rows_per_task(df.sparkSession) / _SALTS_PER_TASK
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sample_df = df.select(*on).sample(fraction=fraction, seed=SEED)
    salt_count = F.ceil(F.count("*") / _SAMPLED_ROWS_PER_SALT).alias("_pieces")
    counts_df = sample_df.groupBy(F.xxhash64(*on).alias("_key_hash")).agg(salt_count)
    return materialize(
        counts_df.filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"))
        .limit(_MAX_SALTED_KEYS)
    )
