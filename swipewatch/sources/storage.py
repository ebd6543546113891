"""Parquet output tables with idempotent writes."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.session import WIDE_ROW_SETTINGS, preferring
from swipewatch.sources import files

KEPT_VERSIONS = 3

_COMMITTED = "_COMMITTED"
# Compact a keyed table once its delta exceeds this fraction of the base row count.
_MAX_CHANGED_SHARE = 0.25
# Number of batch log directories merged per compaction.
_FAN_IN = 16
_catalog_lock = threading.Lock()


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def _overwrite_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    with preferring(rows.sparkSession, WIDE_ROW_SETTINGS):
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_by)
        )


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``rows`` and return the data read back."""
    _overwrite_folder(rows, path)
    return read_folder(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.hint("rebalance", partition).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", partition)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition: str | None = None,
) -> None:
    """Register a Parquet directory as the catalog table ``name`` so analysts can query it in SQL.

    The table is external, so replacing it changes only the catalog entry and leaves the data files intact.
    """
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = f"PARTITIONED BY (`{partition}`)" if partition else ""
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION '{location}'"
    with _catalog_lock:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{name} is a managed table and replacing it would destroy its data; choose another name"
            )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.sql(f"CREATE TABLE IDENTIFIER(:name) {table_ddl}", {"name": name})
        if partition:
            spark.catalog.recoverPartitions(name)


def publish_table(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite a Parquet directory, register it as an external table and return the stored rows."""
    stored_df = overwrite(rows, path)
    register_external_table(rows.sparkSession, name, path, stored_df.schema)
    return stored_df


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table with atomic overwrites: each snapshot becomes visible only once committed.

    A failed write leaves the previous snapshot intact, and a new snapshot may be derived from the previous one.
    Versions rotate through ``KEPT_VERSIONS`` directories, so old snapshots do not accumulate.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.path}/slot-{version % KEPT_VERSIONS}"

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None if there is none."""
        markers = [
            files.read_text(self.spark, self._marker(slot))
            for slot in range(KEPT_VERSIONS)
        ]
        versions = [int(marker) for marker in markers if marker]
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. The result is empty if nothing has been committed yet."""
        version = self.latest() if version is None else version
        paths = [] if version is None else [self.folder(version)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Commit ``rows`` as a version, by default the next one, and return the version number."""
        if version is None:
            latest_version = self.latest()
            version = 0 if latest_version is None else latest_version + 1
        _overwrite_folder(rows, self.folder(version))
        files.write_text(self.spark, self._marker(version), str(version))
        return version

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}/{_COMMITTED}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with primary key ``id`` that supports upserts without a full rewrite.

    Updates are scattered across the table, so even a partition overwrite would rewrite nearly everything. Upserts
    instead go to a delta table that overrides the base rows at read time, until it is large enough to ``compact``.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def exists(self) -> bool:
        """Return whether a base snapshot has been committed."""
        return self._loaded().latest() is not None

    def load(self, rows: DataFrame) -> None:
        """Overwrite the entire table, discarding earlier upserts."""
        self._loaded().write(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must contain at most one row per id."""
        delta_table = self._changes()
        if delta_table.latest() is None:
            delta_table.write(rows)
            return
        delta_table.write(_upsert_rows(delta_table.read(), rows))
        if (
            delta_table.read().count()
            > _MAX_CHANGED_SHARE * self._loaded().read().count()
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Read the base snapshot with all upserts applied."""
        base_df = self._loaded().read()
        delta_table = self._changes()
        return (
            base_df
            if delta_table.latest() is None
            else _upsert_rows(base_df, delta_table.read())
        )

    def compact(self) -> None:
        """Merge the delta into a new base snapshot so reads become a plain scan again."""
        self.load(self.read())

    def _loaded(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/loads", self.schema)

    def _changes(self) -> SnapshotTable:
        version = self._loaded().latest()
        return SnapshotTable(
            self.spark,
            f"{self.path}/changes" + ("" if version is None else f"_to_load_{version}"),
            self.schema,
        )


def _upsert_rows(rows: DataFrame, updates_df: DataFrame) -> DataFrame:
    return rows.join(updates_df, "id", "left_anti").unionByName(updates_df)


@dataclass(frozen=True)
class BatchLog:
    """An append-only streaming table whose directory count grows logarithmically with the number of batches.

    Compaction is tiered: each micro-batch gets a level-0 directory, except that every ``fan_in``-th batch is merged
    with those into a level-1 directory, and so on. A batch never overwrites the directories it reads, so replays
    are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    fan_in: int = _FAN_IN

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append one micro-batch. Batch ids must be consecutive, starting at 0."""
        old_paths = self._folders(batch_id)
        new_paths = self._folders(batch_id + 1)
        (target_path,) = new_paths - old_paths
        batch_df = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _overwrite_folder(
            batch_df.unionByName(self._read(old_paths - new_paths)),
            target_path,
            self.partition_by,
        )
        files.write_text(self.spark, f"{self.path}/{_COMMITTED}", str(batch_id + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows with their ``batch_id``. Pass the current batch id as ``before`` for earlier batches only."""
        if before is None:
            before = int(files.read_text(self.spark, f"{self.path}/{_COMMITTED}") or 0)
        return self._read(self._folders(before))

    def latest(self, key: str) -> DataFrame:
        """Return the latest row for each key by ``batch_id``, treating the table as a changelog."""
        log_df = self.read()
        row_struct = F.struct(
            *[column for column in log_df.columns if column != "batch_id"]
        )
        return (
            log_df.groupBy(key)
            .agg(F.max_by(row_struct, "batch_id").alias("row"))
            .select("row.*")
        )

    def _folders(self, batch_count: int) -> set[str]:
        paths, level = set(), 0
        while batch_count:
            batch_count, slot_count = divmod(batch_count, self.fan_in)
            paths |= {
                f"{self.path}/slot=level{level}-{slot}" for slot in range(slot_count)
            }
            level += 1
        return paths

    def _read(self, paths: set[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        return (
            (reader.option("basePath", self.path) if paths else reader)
            .parquet(*paths)
            .drop("slot")
        )
