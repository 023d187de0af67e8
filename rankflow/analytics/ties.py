"""The three ranking distances, computed on mid-ranks to remove the effect of tie-breaking by name.

Most SPUs sell one unit or none, so much of a sales ranking is alphabetical. Here, SPUs with equal
scores get the average of their ranks, and those without a score tie for last. See Fagin
et al., "Comparing and Aggregating Rankings with Ties" (2004).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators import orders, rankings
from rankflow.operators.disagreement import compute_list_distances
from rankflow.operators.groups import Groups
from rankflow.operators.joins import union_by_name
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.sources.tables import Sources


def compute_distances_with_ties(sources: Sources) -> DataFrame:
    """Compute mid-rank distances over the ``n`` displayed or sold SPUs of each day and title."""
    displayed_or_sold = union_by_name(
        rankings.compute_daily_positions(sources), orders.compute_daily_units(sources)
    )
    grades = rankings.get_title_grades(sources.preference_grades)
    value_cols = ("offered", "new_item_idx", "tot_product_num", "grade")
    scores = (
        union_by_name(displayed_or_sold.withColumn("offered", F.lit(True)), grades)
        .dropna(subset=ENTRY_KEYS)
        .groupBy(*ENTRY_KEYS)
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )
    lists = Groups.of(scores.where("offered"), LIST_KEYS)
    for rank_col, sort_order in {
        "r1": F.col("new_item_idx").asc_nulls_last(),
        "r2": rankings.sales_sort_order(),
        "r3": rankings.preference_sort_order(),
    }.items():
        # Averaging the row numbers from ascending and descending tie-breaks gives the mid-rank.
        lists = (
            lists.numbered("forwards", [sort_order, "spu"])
            .numbered("backwards", [sort_order, F.col("spu").desc()])
            .with_columns(**{rank_col: (F.col("forwards") + F.col("backwards")) / 2})
        )
    return compute_list_distances(lists)
