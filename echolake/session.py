"""Spark session configuration, shared scratch directories and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CALL_SITES_OPTION = "spark.python.sql.dataFrameDebugging.enabled"

# Required for correctness: when a JSON object has duplicate keys, the last value is used.
REQUIRED_OPTIONS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These only affect performance and memory, so existing session values take precedence.
DEFAULT_OPTIONS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks that write fewer partitions than this use concurrent writers and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Late data is always accepted, so streaming state is never evicted. Store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Applied only to the library's own job sessions, since they would also affect user code.
JOB_OPTIONS = {
    # Python workers normally respond within seconds. A stalled socket would hang the task
    # indefinitely, so kill the idle worker and let Spark retry the task.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "1800",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def build_session(name: str) -> SparkSession:
    """Build a session for a standalone job. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(f"echolake {name}")
    # Capturing the Python call site of every column operation takes longer than building the plan.
    spark = builder.config(CALL_SITES_OPTION, "false").getOrCreate()
    set_defaults(spark, JOB_OPTIONS)
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's session options. Readers and decoders call this automatically."""
    for key, value in REQUIRED_OPTIONS.items():
        spark.conf.set(key, value)
    defaults = dict(DEFAULT_OPTIONS)
    if _is_local(spark):
        # A stateful stream would otherwise open 200 state stores on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    set_defaults(spark, defaults)
    return spark


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set each option that is not already set on the session."""
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session, including its options and catalogs, to isolate an ``Observation``.

    In Spark 4.1, a session that has used one can't be serialized, which breaks Spark ML models.
    """
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cloned.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return cloned


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="echolake-"))
        base_dir = sc.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/echolake/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
