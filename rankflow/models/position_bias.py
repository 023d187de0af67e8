"""Estimate each slot's position bias, controlling for the attractiveness of the goods shown in it.

The model is clicks = impressions * item attractiveness * slot factor, where an item is a
(cid, goods_id) pair. The two terms are fitted by alternating updates. Only the initial aggregation
reads the action log; the fit runs on counts per item and slot.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups
from rankflow.operators.impressions import (
    CLICK,
    IMPRESSION,
    count_distinct_actions,
    is_card_action,
)
from rankflow.operators.joins import checkpoint_and_broadcast_if_small
from rankflow.runtime import cached, checkpoint_with_metric

_ITEM_KEYS = ["cid", "goods_id"]


def estimate_slot_biases(app_actions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each slot's impressions, clicks and ``bias`` (its factor relative to slot 1)."""
    actions = app_actions.where(is_card_action(IMPRESSION, CLICK))
    action_counts = count_distinct_actions(
        actions,
        [*_ITEM_KEYS, "slot"],
        together=["imp_date", "cid"],
        size=app_actions.count(),
    )
    items = Groups.of(
        action_counts.drop("cart_count").where(F.col("impressions") > 0), _ITEM_KEYS
    ).dropna()
    # Unlike a checkpoint, a materialized cache keeps its ordering, so iterations don't reshuffle or re-sort.
    with cached(
        items.gathered().short.sortWithinPartitions(*_ITEM_KEYS)
    ) as small_groups:
        small_groups.count()
        return _fit_position_bias(replace(items, short=small_groups), iterations)


def _fit_position_bias(items: Groups, iterations: int) -> DataFrame:
    slots = _update_factors(items.with_columns(factor=F.lit(1.0)))
    for _ in range(iterations - 1):
        slots = _update_factors(
            items.join(
                checkpoint_and_broadcast_if_small(slots.select("slot", "factor")),
                "slot",
            )
        )

    slots, first_slot_factor = checkpoint_with_metric(
        slots, F.max(F.when(F.col("slot") == 1, F.col("factor")))
    )
    bias = F.try_divide("factor", F.lit(first_slot_factor).cast("double"))
    return slots.withColumn("bias", bias).drop("factor")


def _update_factors(items: Groups) -> DataFrame:
    """Estimate item attractiveness from the current slot factors, then re-estimate the factors."""
    impressions = F.col("impressions")
    clicks = F.col("click_count")
    totals = items.with_totals(
        item_clicks=clicks, item_exposure=impressions * F.col("factor")
    )
    attractiveness = _divide_or_zero(F.col("item_clicks"), F.col("item_exposure"))
    return totals.rows.groupBy("slot").agg(
        F.sum(impressions).alias("impressions"),
        F.sum(clicks).alias("click_count"),
        _divide_or_zero(F.sum(clicks), F.sum(impressions * attractiveness)).alias(
            "factor"
        ),
    )


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def fit_bias_decay(biases: DataFrame) -> float:
    """Fit the exponent d of the power law bias = slot ^ -d, weighting slots by click count."""
    log_slot = F.log("slot")
    clicks = F.col("click_count")
    slope = F.try_divide(
        F.sum(clicks * log_slot * F.log("bias")), F.sum(clicks * log_slot * log_slot)
    )
    return -(
        biases.where((F.col("slot") > 1) & (F.col("bias") > 0)).agg(slope).first()[0]
        or 0.0
    )
