"""Compact the small files left by frequent loads in the action log's closed daily partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import FIRST_DAY, Days, shift_day
from rankflow.jobs.logs import logged_run
from rankflow.sources.schemas import APP_ACTIONS
from rankflow.storage.compaction import count_files, finish_rewrite, rewrite_days
from rankflow.storage.rank_tables import DAY_FIELD
from rankflow.storage.table import TEXT_COMPRESSION, Table, columns_to_fields
from rankflow.storage.warehouse import Warehouse

HOURLY_ACTION_LOG = Table(
    "hourly_app_actions",
    "The action log by the day of each action, to which every hourly load adds files",
    (*columns_to_fields(APP_ACTIONS), DAY_FIELD),
    sort_by=("pgid", "eid", "ei", "imp_hour"),
    compression=TEXT_COMPRESSION,
)

# Maximum number of days between an action's event date and its load date.
ALLOWED_LATENESS_DAYS = 3


def compact_action_log(warehouse: Warehouse) -> Days:
    """Compact closed hourly_app_actions partitions with too many files; return the compacted days.

    All rows are preserved, including duplicates. An interrupted run is completed by the next run.
    """
    finish_rewrite(warehouse, HOURLY_ACTION_LOG)
    closed_partitions = warehouse.read(HOURLY_ACTION_LOG, get_closed_days(warehouse))
    days_to_compact = Days.found_in(
        count_files(closed_partitions, "imp_date").where("files > need")
    )
    with logged_run("action log compaction", days_to_compact):
        rewrite_days(warehouse, HOURLY_ACTION_LOG, days_to_compact)
    return days_to_compact


def get_closed_days(warehouse: Warehouse) -> Days:
    """Return the days past the allowed lateness, relative to the latest load."""
    (latest_load_hour,) = (
        warehouse.read(HOURLY_ACTION_LOG).agg(F.max("load_hour")).first()
    )
    if latest_load_hour is None:
        return Days.of([])
    return Days.between(
        FIRST_DAY, shift_day(latest_load_hour // 100, -ALLOWED_LATENESS_DAYS - 1)
    )


def summarize_action_log(warehouse: Warehouse) -> DataFrame:
    """Return the closed status, data volume and file count of each daily action log partition."""
    action_log = warehouse.read(HOURLY_ACTION_LOG)
    is_closed = get_closed_days(warehouse).covers("imp_date").alias("closed")
    load_stats = action_log.groupBy("imp_date", "load_hour").agg(
        F.count("*").alias("rows"), F.sum(F.length("udf_kv")).alias("chars")
    )
    daily_stats = load_stats.groupBy("imp_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("load_hour").alias("loads"),
        F.zeroifnull(F.sum("chars")).alias("payload_chars"),
    )
    # Count distinct event IDs separately to keep the other aggregates out of that shuffle.
    action_counts = action_log.groupBy("imp_date").agg(
        F.count_distinct("event_id").alias("actions")
    )
    return (
        daily_stats.join(action_counts, "imp_date")
        .join(count_files(action_log, "imp_date"), "imp_date")
        .select(
            "imp_date",
            is_closed,
            "row_count",
            "actions",
            "loads",
            "payload_chars",
            "files",
        )
    )
