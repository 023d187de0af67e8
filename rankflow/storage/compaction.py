"""Crash-safe compaction and rewriting of daily partitions, without data loss or duplicates.

New rows are written to a staging table and their days recorded in a journal before the target
partitions are overwritten. If the overwrite is interrupted, `finish_rewrite` replays it from the
staging table, so the next writer must call it before writing to the table.
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import Days
from rankflow.runtime import create_small_dataframe
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000

# Adjacent rows are similar, so keeping runs of 2^10 rows together improves compression.
_RUN_BITS = 10

CombineFn = Callable[[DataFrame], DataFrame]


def count_files(table_df: DataFrame, day: str) -> DataFrame:
    """Count actual (``files``) and target (``need``) files per day of a direct table scan."""
    file_row_counts = table_df.groupBy(day, "_metadata.file_path").count()
    target_files = F.ceil(F.sum("count") / ROWS_PER_FILE)
    return file_row_counts.groupBy(day).agg(
        F.count("*").alias("files"), target_files.alias("need")
    )


def rewrite_days(
    warehouse: Warehouse, table: Table, days: Days, transform: CombineFn | None = None
) -> None:
    """Rewrite the given days of a table partitioned only by day, applying ``transform`` if set."""
    if days:
        df = warehouse.read(table, days)
        warehouse.overwrite(
            _get_staging_table(table), transform(df) if transform else df
        )
        warehouse.append(
            _journal(table), create_small_dataframe(warehouse.spark, day=list(days))
        )
        finish_rewrite(warehouse, table)


def finish_rewrite(warehouse: Warehouse, table: Table) -> None:
    """Overwrite any partitions listed in the journal with their compacted staged rows."""
    if not (pending_days := Days.found_in(warehouse.read(_journal(table)), "day")):
        return
    repartitioned_df = _repartition_for_output_files(
        warehouse.read(_get_staging_table(table)), table.day_column
    )
    warehouse.replace(
        table, repartitioned_df, table.day_column, pending_days, rebalance=False
    )
    warehouse.clear(_journal(table))
    warehouse.clear(_get_staging_table(table))


def _repartition_for_output_files(staged_df: DataFrame, day: str) -> DataFrame:
    """Repartition so that each day has one dedicated Spark partition per target output file."""
    if not (
        target_files_by_day := count_files(staged_df, day).select(day, "need").collect()
    ):
        return staged_df
    days, file_counts = zip(*target_files_by_day)
    *offsets, num_partitions = accumulate(file_counts, initial=0)
    offsets_df = create_small_dataframe(
        staged_df.sparkSession, **{day: days}, _first=offsets, _need=file_counts
    )
    run_hash = F.xxhash64(
        "_metadata.file_path", F.shiftright("_metadata.row_index", _RUN_BITS)
    )
    partition_id = (F.col("_first") + F.pmod("_run", "_need")).cast("int")
    joined_df = staged_df.withColumn("_run", run_hash).join(
        F.broadcast(offsets_df), day
    )
    return joined_df.repartitionById(num_partitions, partition_id)


def _get_staging_table(table: Table) -> Table:
    comment = f"Rows that are about to replace days of {table.name}"
    return replace(
        table, name=f"{table.name}_staged", comment=comment, partition_by=(), sort_by=()
    )


def _journal(table: Table) -> Table:
    comment = (
        f"Days of {table.name} whose staged rows are complete, and not yet in place"
    )
    return Table(
        f"{table.name}_journal", comment, (Field("day", "bigint"),), partition_by=()
    )
