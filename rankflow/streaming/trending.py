"""Rank the most clicked goods over sliding windows, for intraday list reordering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.days import build_time_filter, shift_hour
from rankflow.functions.calendar import add_hours, day_of_hour, hour_of
from rankflow.operators.groups import get_top_n_per_group
from rankflow.operators.impressions import CLICK, is_card_action
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming.batches import BatchLog, define_batch_table, latest, start_job

WINDOW_HOURS = 3

TRENDING_GOODS = Table(
    "trending_goods",
    "The most clicked goods in the three hours from each full hour",
    (
        Field("window_start", "bigint", "First hour of the window, as yyyyMMddHH"),
        Field("place", "bigint", "1 is clicked most"),
        Field("goods_id", "bigint", "Goods"),
        Field("click_count", "bigint", "Distinct clicks on its card"),
        Field("window_date", "bigint", "Day of window_start"),
    ),
    partition_by=("window_date",),
    sort_by=("window_start", "place"),
)

_CLICKS = define_batch_table(
    "trending_goods_clicks",
    "Each click on a goods card once, by the day of its event_time",
    {"event_id": "bigint", "goods_id": "bigint", "event_hour": "bigint"},
    day="event_date",
    sort_by=("event_hour",),
)

_WINDOW_RANKS = define_batch_table(
    "trending_goods_places",
    "The places of the windows that each batch touched; a place's latest row holds",
    {name: "bigint" for name in TRENDING_GOODS.data_columns},
    day="window_date",
)


def get_most_clicked_goods(clicks: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` goods by click count in each sliding window.

    ``clicks`` must be deduplicated and have goods_id and event_hour columns.
    """
    click_counts = (
        clicks.groupBy("event_hour", "goods_id")
        .count()
        .withColumn("step", F.explode(F.sequence(F.lit(1 - WINDOW_HOURS), F.lit(0))))
        .groupBy(
            add_hours(F.col("event_hour"), F.col("step")).alias("window_start"),
            "goods_id",
        )
        .agg(F.sum("count").alias("click_count"))
    )
    sort_order = [F.col("click_count").desc(), "goods_id"]
    return get_top_n_per_group(
        click_counts, ["window_start"], sort_order, size, "place"
    )


def start_trending_goods(
    actions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    size: int = 10,
) -> StreamingQuery:
    """Start a query that maintains trending_goods, including windows that are still open.

    Each batch recomputes only the windows that contain its clicks.
    """
    click_log = BatchLog(warehouse, _CLICKS)
    rank_log = BatchLog(
        warehouse, _WINDOW_RANKS, latest("window_date", "window_start", "place")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hours := click_log.add_new_events(batch_df, batch_id, "event_hour"):
            window_starts = {
                shift_hour(hour, -offset)
                for hour in hours
                for offset in range(WINDOW_HOURS)
            }
            scan_hours = {
                shift_hour(start, offset)
                for start in window_starts
                for offset in range(WINDOW_HOURS)
            }
            top_goods = get_most_clicked_goods(
                click_log.read_hours("event_hour", scan_hours), size
            )
            output_df = top_goods.withColumn(
                "window_date", day_of_hour(F.col("window_start"))
            )
            days = rank_log.add(
                output_df.where(build_time_filter("window_start", window_starts)),
                batch_id,
            )
            warehouse.replace_days(TRENDING_GOODS, rank_log.read(days), days)

    clicks = actions.where(is_card_action(CLICK)).dropna(
        subset=["goods_id", "event_time"]
    )
    stream = clicks.select(
        "event_id", "goods_id", hour_of(F.col("event_time")).alias("event_hour")
    )
    return start_job(stream, warehouse, TRENDING_GOODS.name, process_batch, interval)
