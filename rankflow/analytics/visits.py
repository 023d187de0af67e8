"""Sessionize goods list actions into visits, with scroll depth and first-click position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    hour_of,
)
from rankflow.operators import impressions
from rankflow.operators.groups import repartition_by_keys
from rankflow.operators.impressions import CART, CLICK, IMPRESSION, is_card_action

_VIEWER_KEY = ["user_id", "cid"]
_PERIOD_KEY = [*_VIEWER_KEY, "period"]

# The aggregate function that merges partial results for each visit measure.
_MEASURES = {
    "start_hour": F.min,
    "began": F.min,
    "ended": F.max,
    "actions": F.sum,
    "impressions": F.sum,
    "click_count": F.sum,
    "cart_count": F.sum,
    "deepest_slot": F.max,
    "first_click": F.min,
}


def sessionize_actions(app_actions: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Return one row per user, cid and visit, splitting on gaps longer than ``max_gap_minutes``.

    Actions are pre-aggregated into periods of that length, which cannot contain a visit boundary.
    Sessionizing the periods bounds the window size by the time range, however active a user is.
    """
    max_gap_micros = max_gap_minutes * 60 * MICROS_PER_SECOND
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in _MEASURES.items()]
    row_count = app_actions.count()
    actions = _prepare_actions(app_actions, max_gap_micros, row_count)
    periods = actions.groupBy(*_PERIOD_KEY).agg(
        *agg_exprs, F.collect_set("seen").alias("seen")
    )

    viewer_window = Window.partitionBy(*_VIEWER_KEY).orderBy("period")
    visit_window = Window.partitionBy(*_VIEWER_KEY, "visit_no")
    return (
        repartition_by_keys(periods, _VIEWER_KEY, row_count)
        .withColumn(
            "after_gap",
            F.col("began") - F.lag("ended").over(viewer_window) > max_gap_micros,
        )
        .withColumn("visit_no", F.count_if("after_gap").over(viewer_window) + 1)
        .withColumns(
            {
                name: agg_func(name).over(visit_window)
                for name, agg_func in _MEASURES.items()
            }
        )
        .withColumn("seen", F.explode_outer("seen"))
        .groupBy(*_VIEWER_KEY, "visit_no", *_MEASURES)
        .agg(F.count_distinct("seen").alias("goods_seen"))
        .select(
            *_VIEWER_KEY,
            "visit_no",
            "start_hour",
            floor_div(F.col("ended") - F.col("began"), 1000).alias("duration_ms"),
            "actions",
            "impressions",
            "click_count",
            "cart_count",
            "goods_seen",
            "deepest_slot",
            F.col("first_click.slot").alias("first_click_slot"),
        )
    )


def _prepare_actions(
    app_actions: DataFrame, period_micros: int, row_count: int
) -> DataFrame:
    """Repartition goods list actions by period, deduplicate them and derive the visit measures."""
    list_actions = app_actions.where(F.col("pgid") == impressions.GOODS_LIST_PAGE)
    is_impression = is_card_action(IMPRESSION)
    is_click = is_card_action(CLICK)
    count_conditions = {
        "impressions": is_impression,
        "click_count": is_click,
        "cart_count": F.col("ei") == CART,
    }
    event_micros = epoch_micros(F.col("event_time"))
    actions_with_period = (
        impressions.parse_actions(list_actions)
        .select(
            "event_id",
            *_VIEWER_KEY,
            "event_time",
            "pgid",
            "eid",
            "ei",
            "goods_id",
            "slot",
        )
        .dropna(subset=[*_VIEWER_KEY, "event_time"])
        .withColumn("period", floor_div(event_micros, period_micros))
    )
    return (
        repartition_by_keys(actions_with_period, _PERIOD_KEY, row_count)
        .distinct()
        .select(
            *_PERIOD_KEY,
            hour_of(F.col("event_time")).alias("start_hour"),
            event_micros.alias("began"),
            event_micros.alias("ended"),
            F.lit(1).alias("actions"),
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.when(is_impression, F.col("goods_id")).alias("seen"),
            F.when(is_impression, F.col("slot")).alias("deepest_slot"),
            F.when(is_click, F.struct("event_time", "event_id", "slot")).alias(
                "first_click"
            ),
        )
    )
