"""Estimate each title's sales uplift from ordering its list by the recommender's grades.

Each day, the mean slots of the SPUs that were both displayed and graded are reassigned so that the
highest grade gets the top slot. Units attributed to the list (the buyer saw the card within a day
before paying) are scaled by the ratio of the new slot's position bias to the old slot's. All other
units are unchanged. This is an inverse-propensity estimate (Joachims, Swaminathan and Schnabel,
2017): it assumes that a slot affects how often goods are examined, not their attractiveness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.analytics.attribution import attribute_orders
from rankflow.models.position_bias import fit_bias_decay, estimate_slot_biases
from rankflow.operators import orders, rankings
from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.runtime import checkpoint, run_concurrently
from rankflow.sources.tables import Sources


def estimate_reorder_uplift(sources: Sources) -> DataFrame:
    """Return ``units``, list-attributed units and expected ``extra_units`` per title with sales.

    ``standard_error`` applies to the extra units and is based on their variance across ``sale_days``.
    ``uplift`` is the extra units as a share of all units.
    """
    decay, slot_changes, sales = run_concurrently(
        sources.spark,
        lambda: fit_bias_decay(estimate_slot_biases(sources.app_actions)),
        lambda: recommend_slots(
            rankings.compute_daily_positions(sources), sources.preference_grades
        ),
        lambda: checkpoint(_aggregate_attributed_units(sources)),
    )
    return estimate_uplift(slot_changes, sales, decay)


def recommend_slots(positions: DataFrame, preference_grades: DataFrame) -> DataFrame:
    """Return the mean ``slot`` and grade-based ``new_slot`` of each displayed and graded SPU."""
    grouped_grades = rankings.get_title_grades(preference_grades).groupBy(*ENTRY_KEYS)
    grades = grouped_grades.agg(F.max("grade").alias("grade"))
    # Clamp to 1, since unparseable slots can pull the mean below the first slot.
    slots = positions.dropna().select(
        *ENTRY_KEYS, F.greatest("new_item_idx", F.lit(1.0)).alias("slot")
    )
    ranked = (
        Groups.of(slots.join(grades, ENTRY_KEYS), LIST_KEYS)
        .gathered()
        .numbered("place", ["slot", "spu"])
        .numbered("new_place", [F.col("grade").desc(), "place"])
    )
    # Each rank has one old and one new SPU, so pair them within the list's partition to avoid a shuffle.
    exploded_ranks = F.posexplode(F.array("place", "new_place")).alias("end", "place")
    is_new_rank = F.col("end") == 1
    reassigned = ranked.select(*ENTRY_KEYS, "slot", exploded_ranks).with_totals(
        within=["place"], new_slot=F.when(~is_new_rank, F.col("slot"))
    )
    return reassigned.where(is_new_rank).rows.select(*ENTRY_KEYS, "slot", "new_slot")


def estimate_uplift(
    slot_changes: DataFrame, sales: DataFrame, decay: float
) -> DataFrame:
    """Apply `recommend_slots` output to each SPU's ``units`` and ``list_units``, and sum by title."""
    growth = F.coalesce(F.pow(F.col("slot") / F.col("new_slot"), decay) - 1, F.lit(0.0))
    daily_totals = (
        sales.join(slot_changes, ENTRY_KEYS, "left")
        .groupBy(*LIST_KEYS)
        .agg(
            F.sum("units").alias("units"),
            F.sum("list_units").alias("list_units"),
            F.sum(F.col("list_units") * growth).alias("extra"),
        )
    )
    title_totals = daily_totals.groupBy("cid_title").agg(
        F.count("*").alias("sale_days"),
        F.sum("units").alias("units"),
        F.sum("list_units").alias("list_units"),
        F.sum("extra").alias("extra_units"),
        (F.stddev("extra") * F.sqrt(F.count("*"))).alias("standard_error"),
    )
    uplift = F.when(F.col("units") > 0, F.col("extra_units") / F.col("units"))
    return title_totals.withColumn("uplift", uplift)


def _aggregate_attributed_units(sources: Sources) -> DataFrame:
    attributed = attribute_orders(sources.trade_orders, sources.app_actions)
    list_units = F.when(F.col("event_id").isNotNull(), F.col("product_num")).otherwise(
        0
    )
    return (
        orders.enrich_paid_orders(sources)
        .dropna(subset=["cid_title", "product_num"])
        .join(attributed, ["order_id", "imp_date"])
        .groupBy(*ENTRY_KEYS)
        .agg(F.sum("product_num").alias("units"), F.sum(list_units).alias("list_units"))
    )
