"""Restate stored ranks after late-arriving actions or refunds, or an SPU mapping correction.

Each job identifies the affected daily partitions and rewrites only those.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days, DaysLike
from rankflow.functions.calendar import day_of_hour
from rankflow.jobs.daily import store_position_ranks, store_rank_collection
from rankflow.jobs.logs import logged_run
from rankflow.operators.collection import build_rank_collection
from rankflow.operators.groups import Groups
from rankflow.operators.joins import prefilter_by_keys, union_by_name
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.operators.orders import filter_paid_orders, get_refunds
from rankflow.operators.rankings import (
    compute_position_ranks,
    compute_sales_ranks,
    union_rankings,
)
from rankflow.runtime import (
    checkpoint_with_metric,
    run_concurrently,
    create_small_dataframe,
)
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import (
    DAY_FIELD,
    POSITION_RANK,
    PREFERENCE_RANK,
    RANK_COLLECTION,
    SALES_RANK,
    TITLE_FIELD,
)
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse

PROCESSED_LOADS = Table(
    "position_rank_loads",
    "The newest load hour that each catch-up of the position ranks has processed",
    (
        Field("load_hour", "bigint", "Load hour, as yyyyMMddHH"),
        Field("actions", "bigint", "Rows of that load hour at the time"),
    ),
    partition_by=(),
)

NET_SALES_RANK = Table(
    "net_sales_rank",
    "The sales ranks without repeated order rows and without refunded orders",
    SALES_RANK.fields,
    sort_by=SALES_RANK.sort_by,
)

REFUNDED_ORDERS = Table(
    "net_sales_refunds",
    "The refunded orders, by the day on which the refund was booked",
    (DAY_FIELD, Field("order_id", "bigint", "Order")),
    sort_by=("order_id",),
)

MAPPING_CHANGES = Table(
    "mapping_rank_changes",
    "Every rank that a restatement of the SPU mapping changed, added or removed",
    (
        Field("ranking", "string", "'position' or 'sales'"),
        DAY_FIELD,
        TITLE_FIELD,
        Field("spu", "string", "SPU"),
        Field("old_rank", "bigint", "Null if the SPU had no rank"),
        Field("new_rank", "bigint", "Null if the SPU has no rank now"),
        Field("restatement", "bigint", "Number of the restatement"),
    ),
    partition_by=("imp_date", "restatement"),
    sort_by=("cid_title", "spu"),
)


def catch_up_position_ranks(sources: Sources, warehouse: Warehouse) -> Days:
    """Recompute position ranks for days with new actions since the last run; return those days.

    Affected days already in the rank collection are rebuilt there too. The watermark is written
    last, so an interrupted run can safely be retried.
    """
    latest_load = F.max(F.struct("load_hour", "actions"))
    watermark = tuple(
        warehouse.read(PROCESSED_LOADS).agg(latest_load).first()[0] or (0, 0)
    )
    # One row per load hour. Recount the last processed hour, as it may have been incomplete.
    loads = (
        filter_loaded_since(sources.app_actions, watermark[0])
        .groupBy("load_hour")
        .agg(F.count("*"), F.collect_set(day_of_hour(F.col("imp_hour"))))
        .collect()
    )
    new_loads = {
        (hour, count): days for hour, count, days in loads if (hour, count) != watermark
    }
    affected_days = Days.of(day for days in new_loads.values() for day in days)
    if affected_days:
        store_position_ranks(sources, warehouse, affected_days)
        if collection_days := _get_collection_days(warehouse, affected_days):
            store_rank_collection(warehouse, collection_days)
        hour, count = max(new_loads)
        record = create_small_dataframe(
            warehouse.spark, load_hour=[hour], actions=[count]
        )
        warehouse.append(PROCESSED_LOADS, record)
    return affected_days


def filter_loaded_since(actions: DataFrame, hour: int) -> DataFrame:
    """Return actions loaded at or after ``hour``, pruning load_date partitions if present."""
    if "load_date" in actions.columns:
        actions = actions.where(F.col("load_date") >= hour // 100)
    return actions.where(F.col("load_hour") >= hour)


def store_net_sales_ranks(
    sources: Sources, warehouse: Warehouse, loaded: DaysLike
) -> Days:
    """Store sales ranks net of refunds for newly loaded days and the days their refunds affect.

    ``sources`` holds all orders loaded so far. Refunds are tracked in a separate table, and
    earlier orders are prefiltered by the new refunds' order ids. Returns the days written.
    """
    loaded = Days.parse(loaded)
    orders = sources.trade_orders
    # The first run backfills all existing refunds.
    refund_days = loaded if warehouse.days(NET_SALES_RANK) else ALL_DAYS
    warehouse.replace_days(REFUNDED_ORDERS, get_refunds(orders), refund_days)
    new_refunds = warehouse.read(REFUNDED_ORDERS, loaded)
    prior_orders = prefilter_by_keys(
        orders.where(~loaded.covers("imp_date")), new_refunds, "order_id"
    )
    days = loaded | Days.found_in(
        filter_paid_orders(prior_orders).join(new_refunds, "order_id", "left_semi")
    )
    paid_orders = filter_paid_orders(orders.where(days.covers("imp_date")))
    refunds = prefilter_by_keys(
        warehouse.read(REFUNDED_ORDERS), paid_orders, "order_id"
    )
    net_orders = paid_orders.join(refunds, "order_id", "left_anti").distinct()
    with logged_run(NET_SALES_RANK.name, days):
        ranks = compute_sales_ranks(sources.on(days).replace(trade_orders=net_orders))
        warehouse.replace_days(NET_SALES_RANK, ranks, days)
    return days


def restate_mapping(
    sources: Sources, warehouse: Warehouse, days: DaysLike = ALL_DAYS
) -> DataFrame:
    """Restate the stored position and sales ranks using the sources' current SPU mapping.

    Returns (ranking, imp_date, cid_title, spu, old_rank, new_rank) for every changed, added or
    removed rank. These rows are also saved to mapping_rank_changes, and the rank collection is
    updated. The rank tables are written last, so an interrupted run can safely be retried.
    """
    days = Days.parse(days)
    scoped = sources.on(days)
    position_diff, sales_diff = run_concurrently(
        warehouse.spark,
        lambda: _diff_ranks(
            warehouse, POSITION_RANK, "position", compute_position_ranks(scoped), days
        ),
        lambda: _diff_ranks(
            warehouse, SALES_RANK, "sales", compute_sales_ranks(scoped), days
        ),
    )
    rank_changes = position_diff.moves.unionByName(sales_diff.moves)
    if affected_days := position_diff.days | sales_diff.days:
        with logged_run("restatement of the mapping", affected_days):
            _store_mapping_changes(warehouse, rank_changes)
            if collection_days := _get_collection_days(warehouse, affected_days):
                ranks = (
                    position_diff.ranks,
                    sales_diff.ranks,
                    warehouse.read(PREFERENCE_RANK),
                )
                unioned = union_rankings(
                    *(r.where(collection_days.covers("imp_date")) for r in ranks)
                )
                warehouse.replace_days(
                    RANK_COLLECTION,
                    build_rank_collection(unioned).rows,
                    collection_days,
                )
            for table, diff in (
                (POSITION_RANK, position_diff),
                (SALES_RANK, sales_diff),
            ):
                if diff.days:
                    warehouse.replace_days(
                        table, diff.ranks, diff.days, rebalance=False
                    )
    return rank_changes


class _RankDiff(NamedTuple):
    ranks: DataFrame  # All recomputed ranks
    moves: DataFrame
    days: Days  # Days on which a rank or score changed


def _diff_ranks(
    warehouse: Warehouse, table: Table, ranking: str, ranks: DataFrame, days: Days
) -> _RankDiff:
    value_columns = [column for column in table.columns if column not in ENTRY_KEYS]
    old_names = {column: f"old_{column}" for column in value_columns}
    stored = warehouse.read(table, days).withColumnsRenamed(old_names)
    # Checkpoint the old and new ranks first, because the write replaces the old ranks' files.
    lists = Groups.of(union_by_name(stored, ranks), LIST_KEYS).gathered(in_ranges=True)
    aggs = (
        F.max(column).alias(column) for column in (*value_columns, *old_names.values())
    )
    is_changed = ~F.struct(*value_columns).eqNullSafe(F.struct(*old_names.values()))
    merged, changed_days = checkpoint_with_metric(
        lists.summarise(*aggs, within=["spu"]),
        F.collect_set(F.when(is_changed, F.col("imp_date"))),
    )
    old = F.col("old_rank_num")
    new = F.col("rank_num")
    rank_changes = merged.where(~old.eqNullSafe(new)).select(
        F.lit(ranking).alias("ranking"),
        *ENTRY_KEYS,
        old.alias("old_rank"),
        new.alias("new_rank"),
    )
    return _RankDiff(
        merged.where(new.isNotNull()).select(*table.columns),
        rank_changes,
        Days.of(changed_days),
    )


def _store_mapping_changes(warehouse: Warehouse, rank_changes: DataFrame) -> None:
    restatement_id = 1 + (
        warehouse.read(MAPPING_CHANGES).agg(F.max("restatement")).first()[0] or 0
    )
    records = rank_changes.withColumn("restatement", F.lit(restatement_id))
    warehouse.replace(MAPPING_CHANGES, records, "restatement", {restatement_id})


def _get_collection_days(warehouse: Warehouse, days: Days) -> Days:
    return Days.of(day for day in warehouse.days(RANK_COLLECTION) if day in days)
