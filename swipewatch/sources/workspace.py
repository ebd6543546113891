"""Shared checkpoint storage and default output directories for jobs."""

import functools
import gc
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from swipewatch.session import WIDE_ROW_SETTINGS, preferring
from swipewatch.sources.files import scratch_folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"

_setup_lock = threading.Lock()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="swipewatch-", ignore_cleanup_errors=True)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            checkpoint_dir = _local_temp_dir().name
        checkpoint_dir = checkpoint_dir.rstrip("/")
        if active_dir is None or urlparse(checkpoint_dir).path not in active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(
    spark: SparkSession, job_name: str, requested_dir: str | None = None
) -> str:
    """Return a job's output directory: ``requested_dir`` if given, otherwise a unique path in the Spark warehouse."""
    output_dir = (
        requested_dir
        or f"{spark.conf.get(WAREHOUSE_DIR).rstrip('/')}/swipewatch/{job_name}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", job_name, output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_dir(rows.sparkSession)
    with preferring(rows.sparkSession, WIDE_ROW_SETTINGS):
        return rows.checkpoint()


@contextmanager
def compact_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a Parquet-backed ``materialize``, since checkpoints are uncompressed. Its files are deleted on exit."""
    with scratch_folder(spark, shared_dir(spark)) as temp_dir:

        def materialize_to_parquet(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            with preferring(spark, WIDE_ROW_SETTINGS):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize_to_parquet


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, since Spark cleans up unreferenced shuffle files only after a GC."""
    gc.collect()
    spark._jvm.System.gc()
