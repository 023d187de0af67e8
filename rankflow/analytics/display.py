"""Product display metrics: reach, clicks, conversion and slot distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import DAYS_PER_WEEK, day_number
from rankflow.operators import impressions, orders, rankings
from rankflow.operators.groups import Groups
from rankflow.operators.impressions import CART, CLICK, DISPLAY_KEYS, IMPRESSION
from rankflow.operators.joins import checkpoint_and_broadcast_if_small
from rankflow.operators.keys import LIST_KEYS
from rankflow.runtime import checkpoint
from rankflow.sources.tables import Sources

# 2^13 registers keep an HLL sketch at about 4 KB and its standard error near one percent.
_SKETCH_PRECISION = 13

_TITLE_SPU_KEY = ["cid_title", "spu"]


def _count_impressions_by_title_spu(
    sources: Sources, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count enriched impressions across all days by non-null title, SPU and ``extra_keys``."""
    impression_counts = (
        impressions.get_card_impressions(sources.app_actions)
        .groupBy(*DISPLAY_KEYS, *extra_keys)
        .count()
    )
    return (
        impressions.attach_entry_weights(impression_counts, sources)
        .groupBy(*_TITLE_SPU_KEY, *extra_keys)
        .agg(impressions.weighted_sum("count").alias("impressions"))
        .dropna()
    )


def compute_funnel_by_slot(app_actions: DataFrame) -> DataFrame:
    """Count distinct impressions, clicks and add-to-cart events per day and slot."""
    is_cart_add = (F.col("pgid") == impressions.GOODS_LIST_PAGE) & (F.col("ei") == CART)
    funnel_events = app_actions.where(
        impressions.is_card_action(IMPRESSION, CLICK) | is_cart_add
    )
    return (
        impressions.count_distinct_actions(funnel_events, ["imp_date", "slot"])
        .withColumn("click_rate", F.try_divide("click_count", "impressions"))
        .withColumn("cart_rate", F.try_divide("cart_count", "click_count"))
    )


def compute_conversion_ranks(sources: Sources, min_impressions: int = 20) -> DataFrame:
    """Rank each title's SPUs by units sold per impression, to control for exposure."""
    impression_counts = _count_impressions_by_title_spu(sources).where(
        F.col("impressions") >= min_impressions
    )
    units_sold = (
        orders.compute_daily_units(sources)
        .groupBy(*_TITLE_SPU_KEY)
        .agg(F.sum("tot_product_num").alias("units"))
    )
    rates = (
        impression_counts.join(units_sold, _TITLE_SPU_KEY, "left")
        .fillna(0, subset="units")
        .withColumn("units_per_impression", F.col("units") / F.col("impressions"))
    )
    sort_order = [F.col("units_per_impression").desc(), "spu"]
    return Groups.of(rates, ["cid_title"]).numbered("rank_num", sort_order).rows


def compute_net_position_ranks(sources: Sources) -> DataFrame:
    """Compute position ranks for known titles, excluding duplicates and invalid slots.

    Unlike in the daily job, each action and each catalog match counts once, and an impression
    counts only if its slot can be parsed and is at least 1.
    """
    valid_impressions = impressions.get_card_impressions(sources.app_actions).where(
        F.col("slot") >= 1
    )
    events = valid_impressions.select(
        "event_id", *DISPLAY_KEYS, "item_idx", "slot"
    ).distinct()
    totals = impressions.display_totals(events)
    unweighted = impressions.attach_entry_weights(totals, sources).withColumn(
        "copies", F.lit(1)
    )
    return rankings.rank_by_position(rankings.mean_positions(unweighted).dropna())


def compute_click_ranks(sources: Sources, prior_clicks: float = 2.0) -> DataFrame:
    """Rank each title's SPUs by clicks over expected clicks, based on per-slot click rates.

    Unlike the raw click rate, ``click_lift`` corrects for position bias. ``prior_clicks`` is added
    to the numerator and denominator to smooth SPUs with few impressions toward 1.
    """
    actions = sources.app_actions.where(impressions.is_card_action(IMPRESSION, CLICK))
    action_counts = checkpoint(
        impressions.count_distinct_actions(actions, [*DISPLAY_KEYS, "slot"])
    )
    click_rate = F.try_divide(F.sum("click_count"), F.sum("impressions"))
    slot_rates = action_counts.groupBy("slot").agg(click_rate.alias("rate")).dropna()
    expected_clicks = action_counts.join(
        checkpoint_and_broadcast_if_small(slot_rates), "slot"
    ).withColumn("expected_clicks", F.col("impressions") * F.col("rate"))
    count_cols = ("impressions", "click_count", "expected_clicks")
    lift = (F.col("click_count") + prior_clicks) / (
        F.col("expected_clicks") + prior_clicks
    )
    spu_metrics = (
        impressions.attach_entry_weights(expected_clicks, sources)
        .groupBy(*_TITLE_SPU_KEY)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .dropna()
        # Round so that floating-point summation order doesn't affect tie-breaking.
        .withColumn("click_lift", F.round(lift, 9))
    )
    sort_order = [F.col("click_lift").desc(), "spu"]
    return Groups.of(spu_metrics, ["cid_title"]).numbered("rank_num", sort_order).rows


def estimate_title_reach(sources: Sources) -> DataFrame:
    """Estimate the distinct users who saw each title's list, per day and over the trailing week.

    Users are aggregated into HLL sketches before any join. Weekly reach unions the daily sketches.
    """
    user_impressions = impressions.get_card_impressions(sources.app_actions).where(
        F.col("user_id").isNotNull()
    )
    sketches = user_impressions.groupBy(*DISPLAY_KEYS).agg(
        F.count("*").alias("count"),
        F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("users"),
    )
    daily_sketches = (
        impressions.attach_entry_weights(sketches, sources)
        .groupBy(*LIST_KEYS)
        .agg(
            impressions.weighted_sum("count").alias("impressions"),
            F.hll_union_agg("users").alias("users"),
        )
        .dropna()
    )
    title_window = Window.partitionBy("cid_title").orderBy(
        day_number(F.col("imp_date"))
    )
    weekly_sketch = F.hll_union_agg("users").over(
        title_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return daily_sketches.select(
        *LIST_KEYS,
        "impressions",
        F.hll_sketch_estimate("users").alias("day_users"),
        F.hll_sketch_estimate(weekly_sketch).alias("week_users"),
    )


def compute_slot_quantiles(
    sources: Sources, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute display slot percentiles per title and SPU, as ``slot_p<percent>`` columns.

    Percentiles come from a slot histogram, which is exact and smaller than a quantile sketch.
    """
    histogram = _count_impressions_by_title_spu(sources, ["slot"]).withColumnRenamed(
        "impressions", "here"
    )
    cumulative = (
        Groups.of(histogram, _TITLE_SPU_KEY)
        .with_totals(impressions=F.col("here"))
        .with_running_sums(["slot"], so_far=F.col("here"))
    )
    reaches_percentile = {
        p: 100 * F.col("so_far") >= p * F.col("impressions") for p in percents
    }
    return cumulative.rows.groupBy(*_TITLE_SPU_KEY, "impressions").agg(
        *(
            F.min(F.when(reaches_percentile[p], F.col("slot"))).alias(f"slot_p{p}")
            for p in percents
        )
    )
