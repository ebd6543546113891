"""SparkSession defaults and the sizing limits that operators read from the session config."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.swipewatch.rowsPerTask"
BROADCAST_BYTES = "spark.swipewatch.broadcastBytes"
MAX_SLICES = "spark.swipewatch.maxSlices"

# For rows with all 28 components, whole-stage codegen is ten times slower before JIT compilation and no faster
# afterwards. This limit disables it for those rows and keeps it enabled for narrower ones.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "27"}

DEFAULTS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single training job exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8

# Number of active ``preferring`` contexts per (session, config key).
_conf_ref_counts = Counter()
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("swipewatch").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    Settings are reference-counted, so contexts may overlap across threads: the first sets a key, the last unsets it.
    """
    with _conf_lock:
        acquired_keys = [
            key
            for key in settings
            if (spark, key) in _conf_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            _conf_ref_counts[spark, key] += 1
            if _conf_ref_counts[spark, key] == 1:
                spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if _conf_ref_counts[spark, key] == 0:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or join task."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def max_slices(spark: SparkSession) -> int:
    """Return the slice limit per sort order. Increase it for tables above ``max_slices * rows_per_task`` rows."""
    return int(spark.conf.get(MAX_SLICES, str(2**14)))


def task_count(spark: SparkSession, row_count: int, min_rows: int = 1) -> int:
    """Return a task count that respects ``rows_per_task`` and uses every core that would get ``min_rows`` rows."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, usable_cores, math.ceil(row_count / rows_per_task(spark)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table, or -1 if auto-broadcast is disabled.

    The default exceeds Spark's own threshold because it is compared with measured sizes rather than estimates.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024**2)))


def free_cache_bytes(spark: SparkSession) -> int:
    """Return the total free storage memory across executors, in bytes."""
    sc = spark._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        sc.getExecutorMemoryStatus()
    )
    # On a cluster, exclude the driver: it is listed with the executors but caches no rows.
    driver_address = (
        None if sc.isLocal() else sc.env().blockManager().blockManagerId().hostPort()
    )
    return sum(
        memory._2()
        for address, memory in memory_status.items()
        if address != driver_address
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
