"""Helpers for measuring Spark shuffle writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffled_by(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle write metrics for the stages run in the block, populated when it exits."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    metrics = ShuffleMetrics()
    yield metrics
    for stage in map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, get_next_stage_id()),
    ):
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
