"""Shared micro-batch utilities for streaming jobs, which keep state in day-partitioned tables.

A row is attributed to its own day however late it arrives, so no watermark can be used and Spark's
state store would grow without bound. Instead, each micro-batch appends its rows to a `BatchLog`,
and the affected results are recomputed. After a restart, Spark replays the unfinished batch with
the same id. Rows from the earlier attempt are rolled back first, so nothing is lost or duplicated.
A job's checkpoint is stored next to its tables, as the two are only valid together.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate
from posixpath import dirname

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.days import Days, build_time_filter
from rankflow.functions.calendar import day_of_hour
from rankflow.jobs.logs import logged_run
from rankflow.runtime import cached, create_small_dataframe
from rankflow.storage.compaction import (
    CombineFn,
    count_files,
    finish_rewrite,
    rewrite_days,
)
from rankflow.storage.table import Field, Table, columns_to_fields
from rankflow.storage.warehouse import Warehouse

BATCH_ID = "batch_id"

# A day is compacted once its file count exceeds twice its target file count plus this margin.
SPARE_FILES = 12

# Large enough to avoid small files, and small enough to sort in memory.
EVENTS_PER_TASK = 500_000

# Approximate number of stored ids that add up to the size of one full event.
_IDS_PER_EVENT = 8

_TASK_COL = "_task"


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a job. With no trigger interval (e.g. '5 minutes'), stop once caught up."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with logged_run(name, f"batch {batch_id}"):
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(run_batch)
        .queryName(f"{warehouse.database}.{name}")
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def define_batch_table(
    name: str,
    comment: str,
    columns: Mapping[str, str],
    day: str = "imp_date",
    sort_by: tuple[str, ...] = (),
    compression: str | None = None,
) -> Table:
    """Define a day-partitioned table with the given columns and a batch id column."""
    metadata_fields = (
        Field(BATCH_ID, "bigint", "Micro-batch that brought the row"),
        Field(day, "bigint", "Day, as yyyyMMdd"),
    )
    return Table(
        name,
        comment,
        (*columns_to_fields(columns), *metadata_fields),
        (day,),
        sort_by,
        compression,
    )


class BatchLog:
    """Reads and writes a table from `define_batch_table` during a single run of a job.

    Day partitions are compacted as small files accumulate. With a ``combine`` function, such as
    one from `make_sum_combiner` or `latest`, compaction also merges rows, so the row count does
    not grow with the number of batches.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, combine: CombineFn | None = None
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._combine = combine
        self._resumed = False

    def add(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> Days:
        """Append ``df`` as the batch's complete output and return the days written."""
        self._resume(batch_id)
        tagged_df = df.withColumn(BATCH_ID, F.lit(batch_id))
        days = self._warehouse.extend(self._table, tagged_df, rebalance)
        self._compact(days, batch_id)
        return days

    def add_new_events(self, events: DataFrame, batch_id: int, hour: str) -> set[int]:
        """Deduplicate events across batches, append the new ones and return the batch's hours.

        Duplicates of an event have the same hour, so only stored events in those hours are read.
        """
        self._resume(batch_id)
        with cached(events):
            hour_sizes = Counter(dict(events.groupBy(hour).count().collect()))
            if not hour_sizes:
                return set()
            stored_ids = self.read_hours(hour, hour_sizes).select(hour, "event_id")
            for hour_value, id_count in stored_ids.groupBy(hour).count().collect():
                hour_sizes[hour_value] += id_count // _IDS_PER_EVENT
            # Deduplication, the anti join and the partitioned write all reuse one shuffle.
            incoming, existing = (
                _repartition_by_hour(df, hour, hour_sizes)
                for df in (events, stored_ids)
            )
            new_events = incoming.distinct().join(
                existing, [_TASK_COL, "event_id"], "left_anti"
            )
            output_df = new_events.withColumn(
                self._table.day_column, day_of_hour(F.col(hour))
            )
            self.add(output_df, batch_id, rebalance=False)
        return set(hour_sizes)

    def read(self, days: Days) -> DataFrame:
        """Read the given days and apply the combiner, if any."""
        df = self.read_parts(days)
        return self._combine(df) if self._combine else df

    def read_parts(self, days: Days) -> DataFrame:
        """Read the given days without combining rows, for callers that aggregate downstream."""
        return self._warehouse.read(self._table, days)

    def read_hours(self, hour: str, hours: Collection[int]) -> DataFrame:
        """Read the rows whose ``hour`` column is in ``hours`` (yyyyMMddHH)."""
        return self.read(Days.of_hours(hours)).where(build_time_filter(hour, hours))

    def _resume(self, batch_id: int) -> None:
        """Roll back a replayed batch. A failure ends a run, so only its first batch is checked."""
        if self._resumed:
            return
        warehouse, table = self._warehouse, self._table
        warehouse.spark.catalog.recoverPartitions(warehouse.open(table))
        if batch_id or warehouse.days(table):
            finish_rewrite(warehouse, table)
            is_replayed = F.col(BATCH_ID) == batch_id
            days = Days.found_in(
                warehouse.read(table).where(is_replayed), table.day_column
            )
            rewrite_days(warehouse, table, days, lambda df: df.where(~is_replayed))
        self._resumed = True

    def _compact(self, days: Days, batch_id: int) -> None:
        """Compact fragmented days, leaving the current batch uncombined to allow a rollback."""

        def combine_earlier_batches(df: DataFrame) -> DataFrame:
            is_earlier = F.col(BATCH_ID) < batch_id
            return self._combine(df.where(is_earlier)).unionByName(
                df.where(~is_earlier)
            )

        paths = self._warehouse.read(self._table, days).inputFiles()
        if max(Counter(map(dirname, paths)).values(), default=0) > SPARE_FILES:
            file_counts = count_files(
                self._warehouse.read(self._table, days), self._table.day_column
            )
            fragmented = file_counts.where(
                F.col("files") > 2 * F.col("need") + SPARE_FILES
            )
            days = Days.found_in(fragmented, self._table.day_column)
            rewrite_days(
                self._warehouse,
                self._table,
                days,
                self._combine and combine_earlier_batches,
            )


def _repartition_by_hour(
    events: DataFrame, hour: str, hour_sizes: Mapping[int, int]
) -> DataFrame:
    """Repartition events evenly by giving each hour an offset range proportional to its size.

    An event's offset within its hour is a hash of its id, so duplicates land in the same partition.
    """
    hours, lengths = zip(*sorted(hour_sizes.items()))
    *start_offsets, total_size = accumulate(lengths, initial=0)
    hour_ranges = create_small_dataframe(
        events.sparkSession, **{hour: hours}, _start=start_offsets, _length=lengths
    )
    offset = F.col("_start") + F.pmod(F.xxhash64("event_id"), F.col("_length"))
    partition_id = (offset / EVENTS_PER_TASK).cast("int").alias(_TASK_COL)
    assigned_df = events.join(F.broadcast(hour_ranges), hour).select(
        *events.columns, partition_id
    )
    return assigned_df.repartitionById(
        (total_size - 1) // EVENTS_PER_TASK + 1, _TASK_COL
    )


def range_partition_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition stored events by ``keys``, the first of which must be a time column.

    Downstream per-key aggregations and day-partitioned writes then need no further shuffle.
    """
    return events.repartitionByRange(events.count() // EVENTS_PER_TASK + 1, *keys)


def make_sum_combiner(*by: str) -> CombineFn:
    """Return a combiner that sums the value columns for each key."""
    return _make_combiner(by, F.sum)


def latest(*by: str) -> CombineFn:
    """Return a combiner that keeps the row from the latest batch for each key."""
    return _make_combiner(by, lambda name: F.max_by(name, BATCH_ID))


def _make_combiner(by: Sequence[str], agg_fn: Callable[[str], Column]) -> CombineFn:
    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(c).alias(c) for c in df.columns if c not in (*by, BATCH_ID))
        return df.groupBy(*by).agg(*agg_exprs, F.max(BATCH_ID).alias(BATCH_ID))

    return combine
