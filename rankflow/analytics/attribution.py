"""Last-touch attribution of each paid order to the buyer's latest impression of the product.

This is an as-of join. Instead of joining every order to every earlier impression, both are unioned
into one timeline per buyer, product and day, with one row per second. This limits a timeline to
86,400 rows, regardless of how active the buyer is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    floor_div,
)
from rankflow.functions.parsing import pay_time
from rankflow.operators.groups import repartition_by_keys
from rankflow.operators.impressions import get_card_impressions
from rankflow.operators.orders import filter_paid_orders

_PURCHASE_KEY = ["user_id", "goods_id"]
_EVENT_TIME_KEY = [*_PURCHASE_KEY, "second"]
_TIMELINE_KEY = [*_PURCHASE_KEY, "day"]


def attribute_orders(trade_orders: DataFrame, app_actions: DataFrame) -> DataFrame:
    """Match each distinct paid order to its latest card impression in the 24 hours up to payment."""
    paid_second = floor_div(
        epoch_micros(pay_time(F.col("order_pay_time"))), MICROS_PER_SECOND
    )
    paid_orders = (
        filter_paid_orders(trade_orders)
        .select("order_id", "imp_date", *_PURCHASE_KEY, paid_second.alias("second"))
        .distinct()
    )
    payments = paid_orders.select(*_EVENT_TIME_KEY).dropna().distinct()
    card_events = get_card_impressions(app_actions).where(
        F.col("event_time").isNotNull()
    )
    impression = F.struct(
        epoch_micros(F.col("event_time")).alias("micros"), "event_id", "slot"
    )
    impressions = card_events.select(
        *_PURCHASE_KEY, impression.alias("impression")
    ).dropna(subset=_PURCHASE_KEY)
    row_count = app_actions.count() + trade_orders.count()
    latest_impressions = _match_latest_impressions(
        payments,
        _filter_candidate_impressions(impressions, payments, row_count),
        row_count,
    )
    return paid_orders.join(latest_impressions, _EVENT_TIME_KEY, "left").select(
        "order_id", "imp_date", "event_id", "slot", "wait_seconds"
    )


def _filter_candidate_impressions(
    impressions: DataFrame, payments: DataFrame, row_count: int
) -> DataFrame:
    """Keep the few impressions whose user paid for the product on the same day or the next."""
    pay_day = floor_div(F.col("second"), SECONDS_PER_DAY)
    candidate_keys = payments.select(
        *_PURCHASE_KEY, F.explode(F.array(pay_day - 1, pay_day)).alias("day")
    )
    day = floor_div(F.col("impression.micros"), SECONDS_PER_DAY * MICROS_PER_SECOND)
    partitioned = repartition_by_keys(
        impressions.withColumn("day", day), _TIMELINE_KEY, row_count
    )
    return partitioned.join(
        repartition_by_keys(candidate_keys, _TIMELINE_KEY, row_count),
        _TIMELINE_KEY,
        "left_semi",
    ).drop("day")


def _match_latest_impressions(
    payments: DataFrame, impressions: DataFrame, row_count: int
) -> DataFrame:
    # Payment times have second precision, so round impression times up to a whole second.
    # Repeat each impression at the following midnight so it can match the next day's payments.
    effective_second = floor_div(
        F.col("impression.micros") + (MICROS_PER_SECOND - 1), MICROS_PER_SECOND
    )
    next_midnight = (floor_div(effective_second, SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    events = (
        impressions.withColumn(
            "second", F.explode(F.array(effective_second, next_midnight))
        )
        .unionByName(payments.withColumn("paid", F.lit(True)), allowMissingColumns=True)
        .withColumn("day", floor_div(F.col("second"), SECONDS_PER_DAY))
    )
    timeline = (
        repartition_by_keys(events, _TIMELINE_KEY, row_count)
        .groupBy(*_TIMELINE_KEY, "second")
        .agg(F.max("impression").alias("impression"), F.bool_or("paid").alias("paid"))
    )
    latest = F.max("impression").over(
        Window.partitionBy(*_TIMELINE_KEY).orderBy("second")
    )
    wait_micros = F.col("second") * MICROS_PER_SECOND - F.col("impression.micros")
    return (
        timeline.withColumn("impression", latest)
        .where(F.col("paid") & (wait_micros <= SECONDS_PER_DAY * MICROS_PER_SECOND))
        .withColumn("wait_seconds", floor_div(wait_micros, MICROS_PER_SECOND))
        .select(
            *_EVENT_TIME_KEY, "impression.event_id", "impression.slot", "wait_seconds"
        )
    )
