"""Two ways to combine the three rankings into a wide table.

Both take the unioned rankings from `rank_all` or `union_rankings` and preserve their partitioning
by day and title. No join is needed, and downstream steps need no additional shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS, RANK_COLUMNS


def join_position_and_sales(position_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Full outer join the position and sales ranks. Rows with a null title never match."""
    position_ranks = position_df.select(
        *ENTRY_KEYS, F.col("rank_num").alias("r1_operation")
    )
    sales_ranks = sales_df.select(
        *ENTRY_KEYS, F.col("rank_num").alias("r2_product_num")
    )
    return position_ranks.join(sales_ranks, ENTRY_KEYS, "full")


def build_rank_collection(unioned: Groups) -> Groups:
    """Combine ranks as if sales and preference ranks were each full outer joined to position ranks.

    An SPU that was sold and graded but not displayed therefore has separate rows for the two,
    a displayed SPU has one row per preference rank, regardless of type, and rows with a null
    title never match.
    """
    # An SPU has at most one position rank and one sales rank, so the sum is that rank, or 0.
    entries = unioned.with_totals(
        within=["spu"],
        shown=F.zeroifnull("r1_operation"),
        sold=F.zeroifnull("r2_product_num"),
        graded=F.zeroifnull("r3_recommendation"),
    )
    return entries.transform(_combine_displayed_ranks)


def _combine_displayed_ranks(entries: DataFrame) -> DataFrame:
    """Merge a displayed SPU's ranks into its preference rows, or its position row if it has none."""
    return (
        entries.withColumn("matched", F.expr("shown > 0 AND cid_title IS NOT NULL"))
        .where(
            "NOT matched OR r3_recommendation > 0 OR r1_operation > 0 AND graded = 0"
        )
        .selectExpr(
            *ENTRY_KEYS,
            "if(matched, shown, r1_operation) AS r1_operation",
            "if(matched, nullif(sold, 0), r2_product_num) AS r2_product_num",
            "r3_recommendation",
        )
    )


def merge_ranks(unioned: Groups) -> Groups:
    """Return one row per day, title and SPU, with its best rank of each kind and its units."""
    agg_exprs = [F.min(name).alias(name) for name in (*RANK_COLUMNS.values(), "units")]
    return unioned.transform(
        lambda df: df.dropna(subset=ENTRY_KEYS).groupBy(*ENTRY_KEYS).agg(*agg_exprs)
    )
