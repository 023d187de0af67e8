"""Estimate a selling strength per SPU, so that SPUs can be compared across titles.

Fits a Plackett-Luce model using the updates from Hunter, "MM Algorithms for Generalized
Bradley-Terry Models" (2004). A pseudo-count of one win and one comparison per SPU keeps every
strength positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups
from rankflow.operators.joins import checkpoint_and_broadcast_if_small
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS

_SALES_LEVEL_KEYS = [*LIST_KEYS, "total"]


def estimate_selling_strengths(
    daily_units: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each SPU's ``lists`` count, ``wins`` (lists where it outsold another) and ``strength``."""
    totals = daily_units.select(
        *ENTRY_KEYS, F.col("tot_product_num").alias("total")
    ).dropna()
    lists = Groups.of(totals, LIST_KEYS)
    strengths = _update_strengths(lists.with_columns(strength=F.lit(1.0)))
    for _ in range(iterations - 1):
        strengths = _update_strengths(
            lists.join(
                checkpoint_and_broadcast_if_small(strengths.select("spu", "strength")),
                "spu",
            )
        )
    return strengths


def _update_strengths(lists: Groups) -> DataFrame:
    """Run one MM update of the SPU strengths.

    A row's choice set (``field``) is all rows in its list that sold at most as much, itself included.
    Each win adds 1 / (the choice set's total strength) to the ``load`` of every row in that set.
    """
    outcomes = _compute_small_group_outcomes(lists.short)
    if lists.long is not None:
        outcomes = outcomes.unionByName(_compute_large_group_outcomes(lists.long))
    wins = F.count_if("won")
    return outcomes.groupBy("spu").agg(
        F.count("*").alias("lists"),
        wins.alias("wins"),
        ((1 + wins) / (1 + F.sum("load"))).alias("strength"),
    )


def _compute_small_group_outcomes(df: DataFrame) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(LIST_KEYS)} ORDER BY total"
    comparisons = df.selectExpr(
        "*",
        f"total > min(total) OVER ({window_spec}) AS won",
        f"sum(strength) OVER ({window_spec}) AS field",
    )
    load_expr = f"sum(if(won, 1 / field, 0)) OVER ({window_spec} DESC) AS load"
    return comparisons.selectExpr("spu", "won", load_expr)


def _compute_large_group_outcomes(df: DataFrame) -> DataFrame:
    # Rows with equal totals share an outcome, so pre-aggregate them. Even long lists reduce to few rows.
    aggregated = df.groupBy(*_SALES_LEVEL_KEYS).agg(
        F.count("*").alias("spus"), F.sum("strength").alias("sum")
    )
    load_increment = F.when(F.col("won"), F.col("spus") / F.col("field")).otherwise(0.0)
    sales_levels = (
        Groups.of(aggregated, LIST_KEYS)
        .with_running_sums(["total"], field=F.col("sum"), field_size=F.col("spus"))
        .with_columns(won=F.col("field_size") > F.col("spus"))
        .with_running_sums([F.col("total").desc()], load=load_increment)
    )
    return df.join(sales_levels.rows, _SALES_LEVEL_KEYS).select("spu", "won", "load")
