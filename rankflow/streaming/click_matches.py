"""Join clicks to their preceding card impressions, regardless of arrival order.

Matches are never retracted, so each batch only appends the pairs involving its new events. Any
batch may supply the impression for an unmatched click, so unmatched clicks are derived at read time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.days import ALL_DAYS, Days, shift_hour
from rankflow.functions.calendar import epoch_micros, floor_div, hour_of
from rankflow.operators.impressions import (
    CLICK,
    CLICK_WINDOW_MICROS,
    IMPRESSION,
    is_card_action,
)
from rankflow.operators.joins import salted_join
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming import batches
from rankflow.streaming.batches import BATCH_ID, BatchLog

CLICK_MATCHES = batches.define_batch_table(
    "click_matches",
    "Each click with every impression of the same user and goods in the ten minutes before it",
    {
        "click_id": "bigint",
        "impression_id": "bigint",
        "item_idx": "string",
        "delay_ms": "bigint",
    },
    day="event_date",
    sort_by=("click_id",),
)

_EVENT_COLUMNS = {
    "event_id": "bigint",
    "ei": "string",
    "user_id": "bigint",
    "goods_id": "bigint",
    "item_idx": "string",
    "micros": "bigint",
    "event_hour": "bigint",
}

_EVENTS = batches.define_batch_table(
    "click_matches_events",
    "Each click and impression of a goods card once, by the day of its event_time",
    _EVENT_COLUMNS,
    day="event_date",
    sort_by=("event_hour", "ei"),
)

_MATCH_JOIN_KEYS = ["user_id", "goods_id", "period", "new_impression"]


def start_click_matches(
    actions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends click-impression pairs to click_matches as actions arrive."""
    event_log = BatchLog(warehouse, _EVENTS)
    match_log = BatchLog(warehouse, CLICK_MATCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hours := event_log.add_new_events(batch_df, batch_id, "event_hour"):
            scan_hours = {
                shift_hour(hour, offset) for hour in hours for offset in (-1, 0, 1)
            }
            match_log.add(
                _find_new_matches(
                    event_log.read_hours("event_hour", scan_hours), batch_id
                ),
                batch_id,
            )

    event_time = F.col("event_time")
    events = actions.where(is_card_action(IMPRESSION, CLICK)).withColumns(
        {
            "micros": epoch_micros(event_time),
            "event_hour": F.coalesce(hour_of(event_time), "imp_hour"),
        }
    )
    stream = events.select(*_EVENT_COLUMNS)
    return batches.start_job(
        stream, warehouse, CLICK_MATCHES.name, process_batch, interval
    )


def read_matched_clicks(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Left join clicks to their stored matches; unmatched clicks have a null impression_id."""
    events = warehouse.read(_EVENTS, days)
    clicks = events.where(F.col("ei") == CLICK).select(
        F.col("event_id").alias("click_id")
    )
    matches = warehouse.read(CLICK_MATCHES, days).drop(
        BATCH_ID, CLICK_MATCHES.day_column
    )
    return clicks.join(matches, "click_id", "left")


def _find_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the matches whose click, impression or both arrived in this batch.

    The join key includes a time bucket, so a heavy user's clicks join only to nearby impressions.
    It also includes the new_impression flag, so two events from earlier batches are never rejoined.
    """
    is_new = F.col(BATCH_ID) == batch_id
    time_bucket = floor_div(F.col("micros"), CLICK_WINDOW_MICROS)

    def build_join_side(
        action: str, alias: str, bucket: Column, new_impression: Column
    ) -> DataFrame:
        return (
            events.where(F.col("ei") == action)
            .withColumn("period", bucket)
            .withColumn("new_impression", new_impression)
            .dropna(subset=_MATCH_JOIN_KEYS)
            .select(
                F.struct(*_MATCH_JOIN_KEYS).alias("meeting"),
                F.struct("event_id", "item_idx", "micros", "event_date").alias(alias),
            )
        )

    candidate_buckets = F.explode(F.array(time_bucket, time_bucket - 1))
    new_impression_flags = F.explode(F.array_distinct(F.array(F.lit(True), ~is_new)))
    clicks = build_join_side(CLICK, "click", candidate_buckets, new_impression_flags)
    delay_micros = F.col("click.micros") - F.col("shown.micros")
    return (
        salted_join(
            build_join_side(IMPRESSION, "shown", time_bucket, is_new), clicks, "meeting"
        )
        .where(delay_micros.between(0, CLICK_WINDOW_MICROS))
        .select(
            F.col("click.event_id").alias("click_id"),
            F.col("shown.event_id").alias("impression_id"),
            "shown.item_idx",
            floor_div(delay_micros, 1000).alias("delay_ms"),
            "click.event_date",
        )
    )
