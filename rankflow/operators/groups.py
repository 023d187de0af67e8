"""Skew-tolerant row numbers, running sums and totals per group.

A window function sorts an entire group in one task, and a popular title can account for a third of
all rows. `Groups` therefore computes group sizes first. Small groups use plain windows, which share
one shuffle. Skewed groups are split into chunks of bounded size; each chunk is processed separately
and then offset by the sums of the other chunks. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.operators.joins import checkpoint_and_broadcast_if_small
from rankflow.runtime import (
    checkpoint,
    checkpoint_with_metric,
    get_shuffle_partitions,
    create_small_dataframe,
)

MAX_GROUP_ROWS_KEY = "spark.rankflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

ROWS_PER_TASK_KEY = "spark.rankflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Group sizes are computed per hash bucket, which bounds the broadcast of oversized buckets.
# A small group that collides with a skewed one just takes the slower path.
_NUM_BUCKETS = 1 << 20

_ROW_COL = "_row"
_CHUNK_COL = "_piece"

Order = Sequence[Column | str]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split into chunks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Estimate the number of partitions needed to process ``size`` rows in memory."""
    return math.ceil(
        size / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], size: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``size`` rows.

    Spark would size partitions by compressed bytes, far below the memory that several sorts need.
    ``in_ranges`` keeps each value of the first key, such as a day, in few partitions and therefore
    few files. Range partitioning samples the input first, so it should be cheap to re-read.
    """
    spark = df.sparkSession
    min_partitions = estimate_num_partitions(spark, size)
    if min_partitions <= 1:
        return df.repartition(*(keys[:1] if in_ranges else keys))
    num_partitions = max(
        min_partitions,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    return (
        df.repartitionByRange(num_partitions, *keys)
        if in_ranges
        else df.repartition(num_partitions, *keys)
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by the ``by`` columns; null is treated as a regular key.

    ``short`` holds the small groups, which had at most `get_max_group_rows` rows when measured.
    ``long`` holds the skewed groups, if any, and ``pieces`` is how many chunks to split them into.
    ``size`` is the total row count when measured.
    Methods that accept ``within`` use those columns as additional grouping keys.
    """

    by: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    pieces: int = 0
    size: int = 0

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], weight: Column | int = 1) -> Groups:
        """Checkpoint the input so that it is computed once, then detect skewed groups.

        Each row counts as ``weight`` rows, to account for downstream fan-out.
        """
        checkpointed_df, total_rows = checkpoint_with_metric(
            df, F.coalesce(F.sum(F.lit(weight)), F.lit(0))
        )
        if total_rows <= get_max_group_rows(df.sparkSession):
            return cls(tuple(by), checkpointed_df, size=total_rows)
        return cls.of_stored(checkpointed_df, by, weight)

    @classmethod
    def of_stored(
        cls, df: DataFrame, by: Sequence[str], weight: Column | int = 1
    ) -> Groups:
        """Detect skewed groups in a DataFrame that is cheap to re-read, such as a table."""
        max_rows = get_max_group_rows(df.sparkSession)
        bucket = F.pmod(F.xxhash64(*by), F.lit(_NUM_BUCKETS))
        bucket_sizes = df.groupBy(bucket.alias("_bucket")).agg(
            F.sum(F.lit(weight)).alias("_size")
        )
        # Buckets within the limit are summed under a null key, which matches no row in the join.
        bucket_if_skewed = F.when(F.col("_size") > max_rows, F.col("_bucket")).alias(
            "_bucket"
        )
        skewed_buckets, (total_rows, skewed_rows) = checkpoint_with_metric(
            bucket_sizes.groupBy(bucket_if_skewed).agg(F.sum("_size").alias("_size")),
            F.array(
                F.sum("_size"),
                F.sum(F.when(F.col("_bucket").isNotNull(), F.col("_size"))),
            ),
        )
        if not skewed_rows:
            return cls(tuple(by), df, size=total_rows or 0)
        small_df, skewed_df = (
            df.join(F.broadcast(skewed_buckets), bucket == F.col("_bucket"), how)
            for how in ("left_anti", "left_semi")
        )
        # Cap at a few chunks per shuffle partition, unless more are needed to bound chunk size.
        target_chunks = min(
            2 * skewed_rows / max_rows, 4 * get_shuffle_partitions(df.sparkSession)
        )
        min_chunks = 2 * skewed_rows / max(max_rows, DEFAULT_MAX_GROUP_ROWS)
        return cls(
            tuple(by),
            small_df,
            skewed_df,
            math.ceil(max(target_chunks, min_chunks)),
            total_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def gathered(self, in_ranges: bool = False) -> Groups:
        """Repartition small groups by key, so that later steps ``within`` them need no shuffle."""
        return replace(
            self, short=repartition_by_keys(self.short, self.by, self.size, in_ranges)
        )

    def spread(self, within: Sequence[str]) -> Groups:
        """Repartition skewed groups by subgroup into ``pieces`` partitions."""
        if self.long is None:
            return self
        return replace(self, long=self.long.repartition(self.pieces, *self.by, *within))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply ``func``, which must process groups independently with at most a small fan-out."""
        skewed_df = None if self.long is None else func(self.long)
        return replace(self, short=func(self.short), long=skewed_df)

    def where(self, condition: Column) -> Groups:
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Groups:
        return self.transform(lambda df: df.select(*columns))

    def with_columns(self, **columns: Column) -> Groups:
        return self.transform(lambda df: df.withColumns(columns))

    def dropna(self) -> Groups:
        return self.transform(lambda df: df.dropna())

    def join(self, lookup_df: DataFrame, key: str) -> Groups:
        """Inner join a lookup table that has one row per key."""
        return self.transform(lambda df: df.join(lookup_df, key))

    def summarise(self, *aggregates: Column, within: Sequence[str] = ()) -> DataFrame:
        """Return one row per group, with its keys and the given aggregates."""
        return self.transform(
            lambda df: df.groupBy(*self.by, *within).agg(*aggregates)
        ).rows

    def with_totals(self, within: Sequence[str] = (), **values: Column) -> Groups:
        """Add the per-group sum of each value to every row."""
        if within:
            return self._subdivided(
                within, lambda subgroups: subgroups.with_totals(**values)
            )
        group_window = Window.partitionBy(*self.by)
        small_df = self.short.withColumns(
            {name: F.sum(v).over(group_window) for name, v in values.items()}
        )
        skewed_df = (
            None
            if self.long is None
            else _join_totals(checkpoint(self.long), self.by, values)
        )
        return replace(self, short=small_df, long=skewed_df)

    def numbered(
        self, name: str, order: Order, within: Sequence[str] = (), **totals: Column
    ) -> Groups:
        """Add row numbers 1..n within each group, in the given order.

        Any ``totals`` are added as in `with_totals`, but without an extra pass over skewed groups.
        """
        keys = [*self.by, *within]
        increments = {name: F.lit(1)}
        numbered_groups = self._accumulate(
            keys, order, increments, lambda _: F.row_number(), totals
        )
        return numbered_groups.with_columns(**{name: F.col(name).cast("long")})

    def with_running_sums(
        self, order: Order, within: Sequence[str] = (), **values: Column
    ) -> Groups:
        """Add a running sum of each value, including the current row. Values must not be null."""
        if within:
            return self._subdivided(
                within, lambda subgroups: subgroups.with_running_sums(order, **values)
            )
        return self._accumulate(self.by, order, values, F.sum, totals={})

    def _subdivided(
        self, within: Sequence[str], func: Callable[[Groups], Groups]
    ) -> Groups:
        """Apply ``func`` to subgroups. Those of skewed groups are measured, as most are small."""
        keys = (*self.by, *within)
        skewed_df = (
            None
            if self.long is None
            else func(Groups.of(self.long, keys).gathered()).rows
        )
        return replace(self, short=func(Groups(keys, self.short)).rows, long=skewed_df)

    def _accumulate(
        self,
        keys: Sequence[str],
        order: Order,
        values: Mapping[str, Column],
        window_func: Callable[[Column], Column],
        totals: Mapping[str, Column],
    ) -> Groups:
        def build_running_cols(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: window_func(value).over(frame) for name, value in values.items()
            }

        total_cols = {
            name: F.sum(v).over(Window.partitionBy(*keys)) for name, v in totals.items()
        }
        small_df = self.short.withColumns(build_running_cols(*keys) | total_cols)
        if self.long is None:
            return replace(self, short=small_df)
        chunked_df = _split_into_chunks(self.long, keys, order, self.pieces)
        adjusted_cols = {
            name: col + F.col("_earlier")[name]
            for name, col in build_running_cols(_CHUNK_COL).items()
        }
        offsets_df = _compute_chunk_offsets(chunked_df, keys, values, totals)
        skewed_df = chunked_df.join(offsets_df, _CHUNK_COL).withColumns(adjusted_cols)
        return replace(
            self, short=small_df, long=skewed_df.drop(_CHUNK_COL, "_earlier")
        )


def _split_into_chunks(
    df: DataFrame, keys: Sequence[str], order: Order, num_chunks: int
) -> DataFrame:
    """Assign each row to a chunk: a contiguous range of its group's sort order.

    Range boundaries are sampled. Checkpointing keeps them stable when the rows are re-read or a
    task is retried.
    """
    # Break ties by source partition ID so that runs of equal rows can also be split.
    tagged_df = df.withColumn(_CHUNK_COL, F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(num_chunks, *keys, *order, _CHUNK_COL)
    # Wrapping the keys in a struct makes joins on them null-safe.
    chunk_id = F.struct(*keys, F.spark_partition_id().alias("_number"))
    return checkpoint(partitioned_df.withColumn(_CHUNK_COL, chunk_id))


def _compute_chunk_offsets(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Return each chunk's group totals and, in ``_earlier``, the sums of the preceding chunks."""
    sum_cols = (
        F.sum(value).alias(name) for name, value in {**values, **totals}.items()
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_CHUNK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = (
        F.zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in values
    )
    total_cols = (F.sum(name).over(group_window).alias(name) for name in totals)
    chunk_sums = df.groupBy(*keys, _CHUNK_COL).agg(*sum_cols)
    return chunk_sums.select(
        _CHUNK_COL, F.struct(*offset_cols).alias("_earlier"), *total_cols
    )


def _join_totals(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Join group totals to each row. Skewed groups are few, so this is usually a broadcast join."""
    key_aliases = {key: f"_{key}" for key in keys}
    totals = df.groupBy(*keys).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        checkpoint_and_broadcast_if_small(totals.withColumnsRenamed(key_aliases)),
        join_condition,
    )
    return joined_df.drop(*key_aliases.values())


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, size: int, name: str
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in the column ``name``.

    Skewed groups need no chunking here: for a size of up to 1,000, Spark applies the limit within
    each partition before the shuffle.
    """
    ranked_df = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(F.col(name) <= size).withColumn(
        name, F.col(name).cast("long")
    )


def sort_with_row_numbers(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort globally and add row numbers 1..N with one shuffle. Partitions stay in sorted order."""
    id_cols = {
        _CHUNK_COL: F.spark_partition_id(),
        _ROW_COL: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(id_cols))
    # Collect one row per partition. IDs are consecutive within a partition.
    partition_stats = sorted(
        sorted_df.groupBy(_CHUNK_COL).agg(F.min(_ROW_COL), F.count("*")).collect()
    )
    if not partition_stats:
        return sorted_df.select(F.col(_ROW_COL).alias(name), *df.columns)
    partition_ids, first_ids, row_counts = zip(*partition_stats)
    offsets = [
        start - first_id
        for start, first_id in zip(accumulate(row_counts, initial=1), first_ids)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, _piece=partition_ids, _shift=offsets
    )
    return sorted_df.join(F.broadcast(offsets_df), _CHUNK_COL).select(
        (F.col(_ROW_COL) + F.col("_shift")).alias(name), *df.columns
    )
