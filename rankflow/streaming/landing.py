"""Ingest the action stream into a deduplicated landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.functions.calendar import hour_number
from rankflow.sources.schemas import APP_ACTIONS
from rankflow.storage.table import TEXT_COMPRESSION
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming.batches import BatchLog, define_batch_table, start_job

DISTINCT_ACTIONS = define_batch_table(
    "distinct_actions",
    "Each action once, by the day of its imp_hour",
    APP_ACTIONS,
    sort_by=("imp_hour",),
    compression=TEXT_COMPRESSION,
)


def start_landing(
    actions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate actions into distinct_actions, however late the duplicates arrive."""
    action_log = BatchLog(warehouse, DISTINCT_ACTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        action_log.add_new_events(batch_df, batch_id, "imp_hour")

    return start_job(actions, warehouse, DISTINCT_ACTIONS.name, process_batch, interval)


def compute_hourly_lateness(actions: DataFrame) -> DataFrame:
    """Compute total and late-arriving counts and the maximum delay per hour and action type."""
    load_counts = actions.groupBy("imp_hour", "ei", "load_hour").count()
    delay_hours = hour_number(F.col("load_hour")) - hour_number(F.col("imp_hour"))
    return load_counts.groupBy("imp_hour", "ei").agg(
        F.sum("count").alias("actions"),
        F.sum(F.when(delay_hours > 0, F.col("count")).otherwise(0)).alias(
            "late_actions"
        ),
        F.greatest(F.max(delay_hours), F.lit(0)).alias("max_delay_hours"),
    )
