"""Spark session defaults and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonemill.errors import TonemillError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.tonemill.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "tonemill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and connectors come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings. Calls from other threads block until the context exits."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting for the rest of the session, unless it is already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session, unless a limit is already set.

    Spark's default suits small rows. With whole documents or packed blocks it produces batches of tens
    of megabytes, and every task holds several copies off-heap.
    """
    set_defaults(spark, {BATCH_BYTES_SETTING: str(BATCH_BYTES)})


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list files with one task per core instead of Spark's default of one per subdirectory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Larger data is joined instead."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise TonemillError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tonemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for one run's topics, stores and models."""
    return f"{shared_folder(spark)}/tonemill-{uuid.uuid4().hex}"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs can use otherwise idle cores."""

    def make_thread_target(item):
        return inheritable_thread_target(spark)(lambda: func(item))

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(make_thread_target(item)) for item in items]
        return [future.result() for future in futures]
