"""Stage intermediate results as Parquet in the shared directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.joins import MAX_BROADCAST_BYTES
from rankflow.runtime import scratch_path, materialize_with_metric

BROADCAST_LIMIT_CONF = "spark.rankflow.llm.maxBroadcastBytes"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to Parquet and read it back, so it is computed only once."""
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame like `store` and also return its row count."""
    return materialize_with_metric(rows, F.count("*"))


def store_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join input, hinting a broadcast join if it is small, else a sort-merge join."""
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(MAX_BROADCAST_BYTES))
    )
    stored, estimated_bytes = materialize_with_metric(
        rows, F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)
    )
    return stored.hint("broadcast" if (estimated_bytes or 0) <= max_bytes else "merge")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
