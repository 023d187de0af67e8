"""Ingest raw files into the tables that the rank jobs read, and quarantine invalid records.

The tables are named after the sources, so ``Sources.from_database`` can find them.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.days import Days, DaysLike
from rankflow.functions.calendar import is_valid_hour
from rankflow.jobs.logs import logged_run
from rankflow.operators.groups import repartition_by_keys
from rankflow.operators.impressions import parse_actions
from rankflow.operators.orders import is_payment_record, has_pay_time
from rankflow.runtime import run_concurrently, stored_briefly
from rankflow.sources import schemas
from rankflow.sources.files import read_action_lines, read_order_extracts
from rankflow.storage.table import TEXT_COMPRESSION, Field, Table, columns_to_fields
from rankflow.storage.warehouse import Warehouse

ACCEPTED = "accepted"

_LOAD_DATE = Field(
    "load_date", "bigint", "Day of the folder that the line came in, as yyyyMMdd"
)

ACTION_LOG = Table(
    "app_actions",
    "The action log by the day of each action, and within it by the day of its delivery",
    (
        *columns_to_fields(schemas.APP_ACTIONS),
        Field(
            "cid",
            "string",
            "Content id in udf_kv, so that no query has to parse that again",
        ),
        Field("slot", "bigint", "item_idx plus 1, if it is an integer"),
        Field("imp_date", "bigint", "Day of imp_hour"),
        _LOAD_DATE,
    ),
    partition_by=("imp_date", "load_date"),
    sort_by=("pgid", "eid", "ei", "imp_hour"),
    compression=TEXT_COMPRESSION,
)

ACTION_QUARANTINE = Table(
    "app_actions_quarantine",
    "Delivered lines that are not a well-formed action",
    (
        _LOAD_DATE,
        Field("file", "string", "Folder and name of the delivered file"),
        Field("line", "string", "The whole line as delivered"),
    ),
    partition_by=("load_date",),
)

ACCEPTED_ORDERS = Table(
    "trade_orders",
    "Order rows that passed validation",
    columns_to_fields(schemas.TRADE_ORDERS),
    sort_by=("order_id",),
)

ORDER_QUARANTINE = Table(
    "trade_orders_quarantine",
    "Order rows that the sales ranking can't trust",
    (
        *columns_to_fields(schemas.TRADE_ORDERS),
        Field("outcome", "string", "The first check that the row failed"),
        Field("unparsed", "string", "The record as delivered, if it is malformed"),
    ),
    sort_by=("order_id",),
)


@contextmanager
def _stage_records(
    job: str, records: DataFrame, day_column: str, days: DaysLike | None
) -> Iterator[tuple[DataFrame, Days]]:
    """Stage the records so they are parsed only once, and yield them with the days to load."""
    if days is not None:
        days = Days.parse(days)
        records = records.where(days.covers(day_column))
    # A cache would keep the records uncompressed, at many times the size of the stored table.
    with stored_briefly(records, TEXT_COMPRESSION) as staged:
        load_days = Days.found_in(staged, day_column) if days is None else days
        with logged_run(job, load_days):
            yield staged, load_days


def ingest_action_log(
    warehouse: Warehouse, folder: str, days: DaysLike | None = None
) -> None:
    """Ingest JSON lines from the given days' subfolders, or from all subfolders by default.

    Actions are partitioned by event date, even if they arrive late. Reloading a subfolder replaces
    its previously loaded rows. Lines without a valid hour have no date and are also quarantined.
    """
    hour = F.col("action.imp_hour")
    is_valid = is_valid_hour(hour)
    quarantine_columns = {
        name: F.when(~is_valid, F.col(name)) for name in ("file", "line")
    }
    all_lines = read_action_lines(warehouse.spark, folder).withColumns(
        quarantine_columns
    )
    with _stage_records("action log ingest", all_lines, "load_date", days) as (
        lines,
        load_days,
    ):
        actions = lines.where(is_valid).select("action.*", "load_date")
        keys = ["load_date", "imp_hour", "event_id"]
        parsed = parse_actions(
            repartition_by_keys(actions, keys, lines.count(), in_ranges=True)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                ACTION_LOG, parsed, "load_date", load_days, rebalance=False
            ),
            lambda: warehouse.replace_days(
                ACTION_QUARANTINE, lines.where(~is_valid), load_days
            ),
        )


def summarize_action_loads(warehouse: Warehouse) -> DataFrame:
    """Return statistics on the stored and quarantined actions for each load_date."""
    stored = (
        warehouse.read(ACTION_LOG)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("stored"),
            F.count_distinct("imp_date").alias("action_days"),
            F.count_if(F.col("item_idx").isNull()).alias("null_slots"),
            F.sum(F.length("udf_kv")).alias("payload_chars"),
        )
    )
    quarantine_by_date = warehouse.read(ACTION_QUARANTINE).groupBy("load_date")
    quarantined = quarantine_by_date.agg(F.count("*").alias("quarantined"))
    return quarantined.join(stored, "load_date", "full").fillna(0)


def order_validation_outcome() -> Column:
    """Return the first validation check that an order record fails, or `ACCEPTED`."""
    units = F.col("product_num")
    return (
        F.when(F.col("unparsed").isNotNull() | F.col("order_id").isNull(), "malformed")
        .when(F.col("product_title").isNull(), "no_product")
        .when(units.isNull() | (units < 1), "bad_units")
        .when(is_payment_record() & ~has_pay_time(), "bad_pay_time")
        .otherwise(ACCEPTED)
    )


def ingest_trade_orders(
    warehouse: Warehouse,
    folder: str,
    days: DaysLike | None = None,
    line_end: str | None = None,
) -> None:
    """Ingest CSV extracts from the given days' subfolders, or from all subfolders by default.

    Reloading a day overwrites both its accepted and its quarantined rows.
    """
    extracts = read_order_extracts(warehouse.spark, folder, line_end)
    validated = extracts.withColumn("outcome", order_validation_outcome())
    with _stage_records("trade order ingest", validated, "imp_date", days) as (
        records,
        load_days,
    ):
        is_valid = F.col("outcome") == ACCEPTED
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_days(
                ACCEPTED_ORDERS, records.where(is_valid), load_days
            ),
            lambda: warehouse.replace_days(
                ORDER_QUARANTINE, records.where(~is_valid), load_days
            ),
        )


def read_loaded_orders(warehouse: Warehouse) -> DataFrame:
    """Return all accepted and quarantined order rows with their validation ``outcome``."""
    accepted = warehouse.read(ACCEPTED_ORDERS).withColumn("outcome", F.lit(ACCEPTED))
    return accepted.unionByName(warehouse.read(ORDER_QUARANTINE).drop("unparsed"))
