"""Spark session settings, and checkpointing to shared storage so jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive as listener events, which are dropped if many tasks fill the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A daily run generates more classes than the default cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shared_dir_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("rankflow")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to all executors.

    ``spark.checkpoint.dir`` is required on a cluster. Local sessions default to a temp directory.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        return make_scratch_path().name


@cache
def make_scratch_path() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rankflow-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory."""
    sc = rows.sparkSession.sparkContext
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `checkpoint_with_metric`, but materialize to Parquet in the shared directory.

    A checkpoint inherits its plan's size estimate, which repeated self-joins inflate until query
    planning stalls. A Parquet scan is planned using the actual file size.
    """
    path = scratch_path(rows.sparkSession, "step")
    observation = Observation()
    rows.observe(observation, metric.alias("measure")).write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["measure"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored_briefly(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize the DataFrame to a temporary Parquet directory that is deleted on exit."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    try:
        rows.write.parquet(path, compression=compression)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; raise the first failure after all finish."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def create_small_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small metadata DataFrame from one sequence of values per column."""
    return spark.createDataFrame(pa.table(columns))
