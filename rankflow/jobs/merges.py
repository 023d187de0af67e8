"""Merge changes and snapshots into the order state, goods catalog and title history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import Days, DaysLike
from rankflow.jobs.logs import logged_run
from rankflow.operators.history import build_title_history
from rankflow.operators.joins import prefilter_by_keys
from rankflow.runtime import checkpoint_with_metric
from rankflow.sources.tables import Sources
from rankflow.storage.table import Field, Table
from rankflow.storage.versioned import VERSION_FIELD, VersionedTable
from rankflow.storage.warehouse import Warehouse

_LATEST_STATE_FIELDS = (
    Field("order_status", "string", "Status on last_date"),
    Field("product_title", "string", "Product title on last_date"),
    Field("product_num", "bigint", "Units on last_date"),
    Field("cid", "string", "Content id on last_date"),
    Field("order_pay_time", "string", "Pay time on last_date, as delivered"),
)

ORDER_STATE = Table(
    "order_state",
    "Each order's latest state",
    (
        Field("order_id", "bigint", "Order"),
        Field(
            "change_dates", "array<bigint>", "The days on which it changed, ascending"
        ),
        *_LATEST_STATE_FIELDS,
        Field("last_date", "bigint", "Day of its latest change"),
        VERSION_FIELD,
    ),
    partition_by=("last_date", VERSION_FIELD.name),
    sort_by=("order_id",),
)

GOODS_CATALOG = Table(
    "goods_catalog",
    "All goods that were ever listed",
    (
        Field("goods_id", "bigint", "Goods"),
        Field("first_date", "bigint", "First day listed"),
        Field("last_date", "bigint", "Latest day listed"),
        Field("days_listed", "bigint", "Number of days listed"),
        Field("title", "string", "Last known product title"),
        Field("title_date", "bigint", "Day on which that title was last seen"),
        Field("listed", "boolean", "Whether the newest snapshot has the goods"),
        VERSION_FIELD,
    ),
    partition_by=("last_date", VERSION_FIELD.name),
    sort_by=("goods_id",),
)

TITLE_HISTORY = Table(
    "content_title_history",
    "The periods in which each content id kept one title",
    (
        Field("cid", "string", "Content id"),
        Field(
            "valid_from", "bigint", "Hour of the period's first snapshot, as yyyyMMddHH"
        ),
        Field(
            "valid_to",
            "bigint",
            "Hour of the first snapshot after it; null if there is none",
        ),
        Field("b_title", "string", "Content title"),
        Field("snapshots", "bigint", "Number of snapshots in the period"),
    ),
    partition_by=(),
    sort_by=("cid", "valid_from"),
)


def merge_order_changes(sources: Sources, warehouse: Warehouse, days: DaysLike) -> Days:
    """Upsert the given days' order changes into the state table; return the rewritten partitions.

    Batches may arrive out of order or be replayed: an older change never overwrites a newer state.
    Orders are partitioned by their latest change date, so unaffected partitions are not rewritten.
    The stored states are prefiltered by the batch's order ids before the shuffle.
    """
    changes = sources.on(Days.parse(days)).trade_orders
    table = VersionedTable(warehouse, ORDER_STATE)
    existing = prefilter_by_keys(
        table.read().select("order_id", "change_dates", "last_date"),
        changes,
        "order_id",
    )
    already_merged = F.array_contains("change_dates", F.col("imp_date")).eqNullSafe(
        True
    )
    state_columns = [field.name for field in _LATEST_STATE_FIELDS]
    deduplicated = changes.select("order_id", "imp_date", *state_columns).distinct()
    new_changes, partition_dates = checkpoint_with_metric(
        deduplicated.join(existing, "order_id", "left").where(~already_merged),
        F.array_union(F.collect_set("imp_date"), F.collect_set("last_date")),
    )
    affected_days = Days.of(partition_dates)
    if not affected_days:
        return affected_days

    incoming = new_changes.select(
        "order_id",
        F.array("imp_date").alias("change_dates"),
        *state_columns,
        F.col("imp_date").alias("last_date"),
    )
    change_dates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("change_dates")))
    )
    merged = (
        table.read(affected_days)
        .unionByName(incoming)
        .groupBy("order_id")
        .agg(
            change_dates.alias("change_dates"),
            F.max_by(F.struct(*state_columns, "last_date"), "last_date").alias(
                "latest"
            ),
        )
        .select("order_id", "change_dates", "latest.*")
    )
    with logged_run(ORDER_STATE.name, days):
        table.replace_days(merged, affected_days)
    return affected_days


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per merged order, with its latest state and a summary of its change dates."""
    return (
        VersionedTable(warehouse, ORDER_STATE)
        .read()
        .select(
            "order_id",
            F.array_min("change_dates").alias("first_date"),
            "last_date",
            F.size("change_dates").cast("long").alias("change_days"),
            *(field.name for field in _LATEST_STATE_FIELDS),
        )
    )


def merge_goods_snapshots(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> Days:
    """Merge the given days' goods snapshots into the catalog; return the newly merged days."""
    snapshots = sources.on(Days.parse(days)).goods_snapshots
    table = VersionedTable(warehouse, GOODS_CATALOG)
    existing_days = table.days
    new_days = Days.of(
        day for day in Days.found_in(snapshots) if day not in existing_days
    )
    if not new_days:
        return new_days

    listings = snapshots.where(
        new_days.covers("imp_date") & F.col("goods_id").isNotNull()
    )
    day = F.col("imp_date")
    incoming = (
        listings.groupBy("goods_id", "imp_date")
        .agg(F.min("title").alias("title"))
        .select(
            "goods_id",
            day.alias("first_date"),
            day.alias("last_date"),
            F.lit(1).alias("days_listed"),
            "title",
            F.when(F.col("title").isNotNull(), day).alias("title_date"),
        )
    )
    affected_days = new_days
    if existing_days:
        # Goods in the latest stored partition may be delisted, and delisted goods may be relisted.
        matched = table.read().join(listings.select("goods_id").distinct(), "goods_id")
        affected_days |= Days.of([existing_days.last]) | Days.found_in(
            matched, "last_date"
        )
    merged = (
        table.read(affected_days)
        .drop("listed")
        .unionByName(incoming)
        .groupBy("goods_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days_listed").alias("days_listed"),
            F.max_by("title", "title_date").alias("title"),
            F.max("title_date").alias("title_date"),
        )
        .withColumn("listed", F.col("last_date") == affected_days.last)
    )
    with logged_run(GOODS_CATALOG.name, new_days):
        table.replace_days(merged, affected_days)
    return new_days


def read_current_goods(warehouse: Warehouse) -> DataFrame:
    """Return the current catalog, with one row per goods_id in the merged snapshots."""
    return VersionedTable(warehouse, GOODS_CATALOG).read().drop("title_date")


def store_title_history(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Rebuild the content title history from all snapshots and return the stored table."""
    with logged_run(TITLE_HISTORY.name, "all snapshots"):
        warehouse.overwrite(
            TITLE_HISTORY, build_title_history(sources.content_snapshots)
        )
    return warehouse.read(TITLE_HISTORY)
