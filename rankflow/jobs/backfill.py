"""Resumable backfill of the four rank tables over a historical date range."""

from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import Days, DaysLike
from rankflow.jobs import daily
from rankflow.jobs.logs import logged_run
from rankflow.runtime import create_small_dataframe
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import DAY_FIELD
from rankflow.storage.table import Table
from rankflow.storage.warehouse import Warehouse

FINISHED_DAYS = Table(
    "backfill_finished_days",
    "Days for which the backfill has stored all four rank tables, with rows or without",
    (DAY_FIELD,),
    partition_by=(),
)


def backfill(
    sources: Sources,
    warehouse: Warehouse,
    days: DaysLike,
    days_per_step: int = 15,
    max_steps: int | None = None,
) -> Days:
    """Backfill days not completed by an earlier run, oldest first; return the days still pending.

    A day is marked complete only after all four tables are written. On restart, the interrupted
    batch is rewritten and completed days are skipped. ``max_steps`` limits the number of batches
    so that a run can fit a maintenance window.
    """
    days = Days.parse(days)
    completed_days = {day for (day,) in warehouse.read(FINISHED_DAYS).collect()}
    pending_days = [day for day in days if day not in completed_days]
    with logged_run("backfill", Days.of(pending_days)):
        for batch in islice(batched(pending_days, days_per_step), max_steps):
            daily.store_all_ranks(sources, warehouse, Days.of(batch))
            warehouse.append(
                FINISHED_DAYS, create_small_dataframe(warehouse.spark, imp_date=batch)
            )
            completed_days.update(batch)
    return Days.of(set(pending_days) - completed_days)


def summarize_backfill(warehouse: Warehouse, days: DaysLike) -> DataFrame:
    """Return the row count and rank sum per day and table, with zeros for empty partitions."""
    days = Days.parse(days)
    expected_partitions = create_small_dataframe(
        warehouse.spark, imp_date=list(days)
    ).select(
        "imp_date", F.explode(F.lit(list(daily.MANIFEST_TABLES))).alias("table_name")
    )
    return (
        daily.read_stored_entries(warehouse, days)
        .unionByName(expected_partitions, allowMissingColumns=True)
        .groupBy("imp_date", "table_name")
        .agg(
            F.count("rank_sum").alias("row_count"),
            F.coalesce(F.sum("rank_sum"), F.lit(0)).alias("rank_sum"),
        )
    )
