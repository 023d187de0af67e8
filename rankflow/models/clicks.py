"""Predict the click probability of a goods card impression from its slot, goods and content.

The model multiplies the global click-through rate (CTR) by one factor each for the slot, goods ID
and content ID. The factors are fitted sequentially, each as observed over expected clicks, and
smoothed towards 1 where data is sparse. Values unseen in training have a factor of 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.calendar import epoch_micros, floor_div
from rankflow.operators.impressions import (
    CLICK,
    CLICK_WINDOW_MICROS,
    get_card_impressions,
    is_card_action,
)
from rankflow.operators.joins import join_aggregate, checkpoint_and_broadcast_if_small
from rankflow.runtime import checkpoint_with_metric

# Strength of each factor's prior of 1, in pseudo-clicks. Factors are fitted in this order.
_CLICK_PRIORS = {"slot": 3.0, "goods_id": 4.0, "cid": 30.0}

_USER_GOODS_KEYS = ["user_id", "goods_id"]


def label_impressions(app_actions: DataFrame) -> DataFrame:
    """Label each distinct card impression with non-null user, goods and time as clicked or not."""
    micros = epoch_micros(F.col("event_time"))
    events = app_actions.dropna(subset=[*_USER_GOODS_KEYS, "event_time"]).withColumn(
        "micros", micros
    )
    period = floor_div(F.col("micros"), CLICK_WINDOW_MICROS)
    # With time bucketed into periods as long as the click window, an impression needs only the last
    # click in its own period and the first in the next. This avoids join fan-out.
    clicks = (
        events.where(is_card_action(CLICK))
        .withColumn("period", F.explode(F.array(period, period - 1)))
        .groupBy(*_USER_GOODS_KEYS, "period")
        .agg(
            F.max(F.when(F.col("period") == period, F.col("micros"))).alias(
                "last_here"
            ),
            F.min(F.when(F.col("period") != period, F.col("micros"))).alias(
                "first_after"
            ),
        )
    )
    impression_cols = ["event_id", "user_id", "imp_hour", "micros", *_CLICK_PRIORS]
    impressions = get_card_impressions(events).select(*impression_cols)
    is_clicked = (F.col("last_here") >= F.col("micros")) | (
        F.col("first_after") <= F.col("micros") + CLICK_WINDOW_MICROS
    )
    joined = join_aggregate(
        impressions.distinct().withColumn("period", period),
        clicks,
        [*_USER_GOODS_KEYS, "period"],
    )
    return joined.select(
        "event_id",
        "imp_hour",
        *_CLICK_PRIORS,
        is_clicked.eqNullSafe(True).alias("clicked")
    )


def predict_clicks(labelled: DataFrame, first_test_hour: int) -> DataFrame:
    """Train on impressions before ``first_test_hour`` and predict ``probability`` for the rest."""
    is_training = F.col("imp_hour") < first_test_hour
    counts = (
        labelled.where(is_training)
        .groupBy(*_CLICK_PRIORS)
        .agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicks"))
    )
    train_counts, global_ctr = checkpoint_with_metric(
        counts, F.try_divide(F.sum("clicks"), F.sum("shown"))
    )
    train_counts = train_counts.withColumn("probability", F.lit(global_ctr or 0.0))
    scored = labelled.where(~is_training).withColumn(
        "probability", F.lit(global_ctr or 0.0)
    )
    for feature, prior in _CLICK_PRIORS.items():
        expected_clicks = F.sum(F.col("shown") * F.col("probability"))
        factor = (F.sum("clicks") + prior) / (expected_clicks + prior)
        by_value = train_counts.groupBy(F.col(feature).alias("value"))
        factors = checkpoint_and_broadcast_if_small(
            by_value.agg(factor.alias("factor"))
        )
        train_counts, scored = (
            _apply_feature_factors(df, feature, factors)
            for df in (train_counts, scored)
        )
    probability = F.least("probability", F.lit(1.0)).alias("probability")
    return scored.select("event_id", "clicked", probability)


def _apply_feature_factors(
    df: DataFrame, feature: str, factors: DataFrame
) -> DataFrame:
    # Use a null-safe join so an unparseable (null) slot or content ID is its own category.
    joined = df.join(factors, F.col(feature).eqNullSafe(F.col("value")), "left")
    scaled_probability = F.col("probability") * F.coalesce("factor", F.lit(1.0))
    return joined.withColumn("probability", scaled_probability).drop("value", "factor")
