"""Use the impression stream to detect when operators move goods to a different slot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.days import FIRST_DAY, LAST_DAY, Days, shift_day
from rankflow.operators.groups import repartition_by_keys
from rankflow.operators.impressions import get_card_impressions
from rankflow.storage.rank_tables import DAY_FIELD
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming.batches import (
    BATCH_ID,
    BatchLog,
    define_batch_table,
    range_partition_events,
    latest,
    start_job,
)

_ITEM_KEYS = ["cid", "goods_id"]

_ITEM_HOUR_FIELDS = (
    Field("cid", "string", "Content id"),
    Field("goods_id", "bigint", "Goods"),
    Field("imp_hour", "bigint", "Hour, as yyyyMMddHH"),
)

_SLOT_FIELD = Field("slot", "bigint", "Most frequent slot of the hour, counted from 1")

_SLOT_COLUMNS = {field.name: field.type for field in (*_ITEM_HOUR_FIELDS, _SLOT_FIELD)}

SLOT_CHANGES = Table(
    "slot_changes",
    "The hours in which goods were mostly shown in a clearly different slot than before",
    (
        *_ITEM_HOUR_FIELDS,
        Field("previous_hour", "bigint", "The latest earlier hour with impressions"),
        Field("old_slot", "bigint", "Most frequent slot in previous_hour"),
        Field("new_slot", "bigint", "Most frequent slot in imp_hour"),
        DAY_FIELD,
    ),
    sort_by=("cid", "goods_id", "imp_hour"),
)

_MODAL_SLOTS = define_batch_table(
    "slot_changes_usual_slots",
    "The most frequent slot per content id, goods and hour; the latest row holds",
    _SLOT_COLUMNS,
)

_OPENING_SLOTS = Table(
    "slot_changes_opening_slots",
    "For some days, each item's usual slot in its last hour before that day",
    (*_ITEM_HOUR_FIELDS, _SLOT_FIELD, DAY_FIELD),
)

_IMPRESSIONS = define_batch_table(
    "slot_changes_impressions",
    "Each card impression with a content id, goods and slot once",
    {"event_id": "bigint", **_SLOT_COLUMNS},
    sort_by=("imp_hour",),
)


def start_slot_changes(
    actions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    min_move: int = 2,
) -> StreamingQuery:
    """Start a query that maintains slot_changes from all impressions received so far.

    A late impression can add or retract a change in its own hour and in the next hour with
    impressions, which may fall on any later day. Changes are therefore recomputed from that day
    onwards using the hourly modal slots. Raw impressions are read only for the batch's hours.
    """
    impression_log = BatchLog(warehouse, _IMPRESSIONS)
    keep_latest = latest(*_ITEM_KEYS, "imp_hour", "imp_date")
    modal_slot_log = BatchLog(warehouse, _MODAL_SLOTS, keep_latest)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hours := impression_log.add_new_events(
            batch_df.dropna(), batch_id, "imp_hour"
        ):
            days = _append_modal_slots(
                modal_slot_log, impression_log.read_hours("imp_hour", hours), batch_id
            )
            affected_days = Days.between(days.first, LAST_DAY)
            opening_slots = _get_opening_slots(warehouse, modal_slot_log, days.first)
            slots = _union_opening_slots(
                modal_slot_log.read_parts(affected_days), opening_slots
            )
            hourly_slots = keep_latest(
                repartition_by_keys(slots, _ITEM_KEYS, slots.count())
            )
            warehouse.replace_days(
                SLOT_CHANGES, detect_slot_changes(hourly_slots, min_move), affected_days
            )

    impressions = get_card_impressions(actions).select("event_id", *_SLOT_COLUMNS)
    return start_job(impressions, warehouse, SLOT_CHANGES.name, process_batch, interval)


def compute_modal_slots(impressions: DataFrame) -> DataFrame:
    """Return the most frequent slot per content id, goods and hour; ties go to the lowest slot."""
    group_keys = [*_ITEM_KEYS, "imp_hour", "imp_date"]
    slot_counts = impressions.groupBy(*group_keys, "slot").count()
    modal_slot = F.min_by("slot", F.struct(-F.col("count"), "slot"))
    return slot_counts.groupBy(*group_keys).agg(modal_slot.alias("slot"))


def detect_slot_changes(modal_slots: DataFrame, min_move: int) -> DataFrame:
    """Return the hours whose modal slot is at least ``min_move`` from the item's previous one."""
    item_window = Window.partitionBy(*_ITEM_KEYS).orderBy("imp_hour")
    return (
        modal_slots.withColumn("previous_hour", F.lag("imp_hour").over(item_window))
        .withColumn("old_slot", F.lag("slot").over(item_window))
        .withColumnRenamed("slot", "new_slot")
        .where(F.abs(F.col("new_slot") - F.col("old_slot")) >= min_move)
    )


def _append_modal_slots(
    modal_slot_log: BatchLog, impressions: DataFrame, batch_id: int
) -> Days:
    """Append modal slots to the log and return the days written.

    Shuffles the raw impressions once or their counts three times, whichever moves fewer rows.
    """
    approx_distinct = F.approx_count_distinct(F.xxhash64(*_SLOT_COLUMNS))
    impression_count, group_count = impressions.agg(
        F.count("*"), approx_distinct
    ).first()
    if 3 * group_count < impression_count:
        return modal_slot_log.add(compute_modal_slots(impressions), batch_id)
    return modal_slot_log.add(
        compute_modal_slots(
            range_partition_events(impressions, ["imp_hour", *_ITEM_KEYS])
        ),
        batch_id,
        rebalance=False,
    )


def _union_opening_slots(slots: DataFrame, opening_slots: DataFrame) -> DataFrame:
    """Union in the opening slots with batch id -1, so that any real batch takes precedence."""
    return slots.unionByName(opening_slots.withColumn(BATCH_ID, F.lit(-1)))


def _get_opening_slots(
    warehouse: Warehouse, modal_slot_log: BatchLog, day: int
) -> DataFrame:
    """Return each item's last modal slot before ``day``, the first day changed by the batch.

    The slots are rolled forward from the latest stored snapshot, so a batch never scans the full
    history. Snapshots for later days are now stale and are cleared.
    """
    snapshot_day = warehouse.latest_day(_OPENING_SLOTS, up_to=day) or FIRST_DAY
    opening_slots = warehouse.read(_OPENING_SLOTS, Days.of([snapshot_day]))
    if snapshot_day == day:
        stale_days = Days.between(shift_day(day, 1), LAST_DAY)
    else:
        stale_days = Days.between(day, LAST_DAY)
        slot_updates = modal_slot_log.read_parts(
            Days.between(snapshot_day, shift_day(day, -1))
        )
        latest_slot = F.max(F.struct("imp_hour", BATCH_ID, "slot")).alias("last")
        item_slots = (
            _union_opening_slots(slot_updates, opening_slots)
            .groupBy(*_ITEM_KEYS)
            .agg(latest_slot)
        )
        opening_slots = item_slots.select(
            *_ITEM_KEYS, "last.*", F.lit(day).cast("long").alias("imp_date")
        )
    warehouse.replace_days(_OPENING_SLOTS, opening_slots, stale_days)
    return warehouse.read(_OPENING_SLOTS, Days.of([day]))
