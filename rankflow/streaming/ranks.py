"""Streaming versions of the position ranks, the sales leaderboard and the rank distances.

Batches store partial sums by content id and goods. The catalogs in ``sources`` are joined only when
a day is recomputed, so a snapshot that arrives after the day's first actions still applies to them.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.analytics.sales import get_best_sellers
from rankflow.days import Days
from rankflow.operators import impressions, orders, rankings
from rankflow.operators.collection import build_rank_collection
from rankflow.operators.disagreement import compute_collection_distances
from rankflow.operators.joins import union_by_name
from rankflow.runtime import cached, run_concurrently
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import POSITION_RANK, RANK_DISTANCES, SALES_RANK
from rankflow.storage.table import Table
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming.batches import (
    BatchLog,
    define_batch_table,
    start_job,
    make_sum_combiner,
)

LIVE_POSITION_RANK = replace(POSITION_RANK, name="live_position_rank")

SALES_BOARD = replace(
    SALES_RANK, name="sales_board", comment="Each title's best sellers per day"
)

LIVE_DISTANCES = replace(RANK_DISTANCES, name="live_distances")


def _create_display_log(warehouse: Warehouse, result: Table) -> BatchLog:
    columns = {
        "cid": "string",
        "goods_id": "bigint",
        "slot_sum": "bigint",
        "slot_count": "bigint",
    }
    table = define_batch_table(
        f"{result.name}_displays", "Partial sums of display slots", columns
    )
    return BatchLog(warehouse, table, make_sum_combiner(*impressions.DISPLAY_KEYS))


def _create_sales_log(warehouse: Warehouse, result: Table) -> BatchLog:
    columns = {"cid": "string", "product_title": "string", "product_num": "bigint"}
    table = define_batch_table(
        f"{result.name}_sales", "Partial sums of paid units", columns
    )
    return BatchLog(
        warehouse, table, make_sum_combiner("imp_date", "cid", "product_title")
    )


def _create_grade_log(warehouse: Warehouse, result: Table) -> BatchLog:
    columns = {
        "prefer_type": "string",
        "prefer_name": "string",
        "spu": "string",
        "grade": "double",
    }
    return BatchLog(
        warehouse,
        define_batch_table(f"{result.name}_grades", "Preference grades", columns),
    )


def _select_impressions(actions: DataFrame) -> DataFrame:
    return impressions.get_card_impressions(actions).select(
        *impressions.DISPLAY_KEYS, "item_idx", "slot"
    )


def _select_paid_orders(trade_orders: DataFrame) -> DataFrame:
    paid_orders = orders.filter_paid_orders(trade_orders)
    return paid_orders.select("imp_date", "cid", "product_title", "product_num")


def _compute_mean_positions(display_totals: DataFrame, sources: Sources) -> DataFrame:
    return rankings.mean_positions(
        impressions.attach_entry_weights(display_totals, sources)
    )


def start_position_ranks(
    actions: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains live_position_rank from all actions received so far."""
    display_log = _create_display_log(warehouse, LIVE_POSITION_RANK)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := display_log.add(impressions.display_totals(batch_df), batch_id):
            positions = _compute_mean_positions(
                display_log.read_parts(days), sources.on(days)
            )
            warehouse.replace_days(
                LIVE_POSITION_RANK, rankings.rank_by_position(positions), days
            )

    return start_job(
        _select_impressions(actions),
        warehouse,
        LIVE_POSITION_RANK.name,
        process_batch,
        interval,
    )


def start_sales_board(
    trade_orders: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
    size: int = 10,
) -> StreamingQuery:
    """Start a query that maintains each title's best sellers in sales_board as orders arrive.

    Totals are retained for all SPUs, so one that drops off the leaderboard can re-enter it.
    """
    sales_log = _create_sales_log(warehouse, SALES_BOARD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := sales_log.add(orders.product_totals(batch_df), batch_id):
            units_sold = orders.units_sold(sales_log.read_parts(days), sources.on(days))
            warehouse.replace_days(
                SALES_BOARD, get_best_sellers(units_sold, size), days
            )

    return start_job(
        _select_paid_orders(trade_orders),
        warehouse,
        SALES_BOARD.name,
        process_batch,
        interval,
    )


def start_distances(
    actions: DataFrame,
    trade_orders: DataFrame,
    preference_grades: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains live_distances from three independent streams.

    The streams are unioned into one query so that they never recompute the same day concurrently.
    """
    streams = (
        _select_impressions(actions),
        _select_paid_orders(trade_orders),
        rankings.ranked_grades(preference_grades),
    )
    reducers = impressions.display_totals, orders.product_totals, rankings.ranked_grades
    logs = [
        create_log(warehouse, LIVE_DISTANCES)
        for create_log in (_create_display_log, _create_sales_log, _create_grade_log)
    ]

    def append_to_log(stream_id: int, batch_df: DataFrame, batch_id: int) -> Days:
        return logs[stream_id].add(
            reducers[stream_id](batch_df.where(F.col("stream") == stream_id)), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            writers = (
                partial(append_to_log, stream_id, batch_df, batch_id)
                for stream_id in range(len(logs))
            )
            display_days, sales_days, grade_days = run_concurrently(
                warehouse.spark, *writers
            )
        if days := display_days | sales_days | grade_days:
            displays, sales, grades = (log.read_parts(days) for log in logs)
            ranks = rankings.rank_scores(
                _compute_mean_positions(displays, sources.on(days)),
                orders.units_sold(sales, sources.on(days)),
                rankings.ranked_grades(grades),
            )
            warehouse.replace_days(
                LIVE_DISTANCES,
                compute_collection_distances(build_rank_collection(ranks)),
                days,
            )

    tagged_streams = (
        df.withColumn("stream", F.lit(stream_id))
        for stream_id, df in enumerate(streams)
    )
    return start_job(
        union_by_name(*tagged_streams),
        warehouse,
        LIVE_DISTANCES.name,
        process_batch,
        interval,
    )
