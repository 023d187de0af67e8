"""The three daily rankings of SPUs: by display position, by sales and by preference grade.

Ties are always broken by SPU name, so the ranks are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators import impressions, orders
from rankflow.operators.groups import Groups
from rankflow.operators.joins import union_by_name
from rankflow.operators.keys import (
    ENTRY_KEYS,
    LIST_KEYS,
    PREFERENCE_LIST_KEYS,
    RANK_COLUMNS,
)
from rankflow.sources.tables import Sources

# The preference types that are ranked: title and franchise.
TITLE_PREFERENCE = "video_interest"
FRANCHISE_PREFERENCE = "ip_interest"


def mean_slot() -> Column:
    """Compute the mean display slot from weighted display totals.

    Uses a single division of two integer sums, so equal means tie exactly.
    """
    return F.try_divide(*map(impressions.weighted_sum, ("slot_sum", "slot_count")))


def mean_positions(weighted_totals: DataFrame) -> DataFrame:
    """Compute the mean slot ``new_item_idx`` per day, title and SPU; null if the title is null."""
    score = F.when(F.col("cid_title").isNotNull(), mean_slot())
    return weighted_totals.groupBy(*ENTRY_KEYS).agg(score.alias("new_item_idx"))


def compute_daily_positions(sources: Sources) -> DataFrame:
    """Compute `mean_positions` for all card impressions in the sources, in one scan of the log."""
    return mean_positions(_compute_weighted_totals(sources))


def _compute_weighted_totals(sources: Sources) -> DataFrame:
    totals = impressions.display_totals(
        impressions.get_card_impressions(sources.app_actions)
    )
    weighted_totals = impressions.attach_entry_weights(totals, sources)
    return weighted_totals.select(*ENTRY_KEYS, "slot_sum", "slot_count", "copies")


def is_ranked_grade() -> Column:
    """Check whether a grade is for a title or franchise preference."""
    return F.col("prefer_type").isin(TITLE_PREFERENCE, FRANCHISE_PREFERENCE)


def ranked_grades(preference_grades: DataFrame) -> DataFrame:
    """Select the title and franchise grades from a table or a stream."""
    return preference_grades.where(is_ranked_grade()).select(
        *PREFERENCE_LIST_KEYS, "spu", "grade"
    )


def get_title_grades(preference_grades: DataFrame) -> DataFrame:
    """Return `ranked_grades` as (imp_date, cid_title, spu, grade), dropping nulls and NaNs."""
    title_grades = ranked_grades(preference_grades).withColumnRenamed(
        "prefer_name", "cid_title"
    )
    return title_grades.drop("prefer_type").dropna()


def position_sort_order() -> Column:
    """Sort by mean slot ascending, with nulls first."""
    return F.col("new_item_idx").asc_nulls_first()


def sales_sort_order() -> Column:
    """Sort by units sold descending, with nulls last."""
    return F.col("tot_product_num").desc_nulls_last()


def preference_sort_order() -> Column:
    """Sort by grade descending, with NaN first and nulls last."""
    return F.col("grade").desc_nulls_last()


def rank_by_position(positions: DataFrame) -> DataFrame:
    """Add ``rank_num`` to mean positions, per day and title."""
    return _add_rank(Groups.of(positions, LIST_KEYS).gathered(), position_sort_order())


def rank_by_sales(units: DataFrame) -> DataFrame:
    """Add ``rank_num`` to the units sold, per day and title."""
    return _add_rank(
        Groups.of(units, LIST_KEYS).gathered(in_ranges=True), sales_sort_order()
    )


def rank_by_preference(grades: DataFrame) -> DataFrame:
    """Add ``rank_num`` to grades, per day, type and name. Duplicate rows get separate ranks."""
    groups = Groups.of_stored(grades, PREFERENCE_LIST_KEYS).gathered(in_ranges=True)
    return _add_rank(groups, preference_sort_order())


def _add_rank(groups: Groups, sort_order: Column) -> DataFrame:
    return groups.numbered("rank_num", [sort_order, "spu"]).rows


def compute_position_ranks(sources: Sources) -> DataFrame:
    """Return position ranks as (imp_date, cid_title, spu, new_item_idx, rank_num)."""
    # Computing the means reuses the shuffle that ranking already requires.
    totals = Groups.of(_compute_weighted_totals(sources), LIST_KEYS).gathered(
        in_ranges=True
    )
    return _add_rank(totals.transform(mean_positions), position_sort_order())


def compute_sales_ranks(sources: Sources) -> DataFrame:
    """Return sales ranks as (imp_date, cid_title, spu, tot_product_num, rank_num)."""
    return rank_by_sales(orders.compute_daily_units(sources))


def compute_preference_ranks(sources: Sources) -> DataFrame:
    """Return preference ranks as (imp_date, prefer_type, prefer_name, spu, grade, rank_num)."""
    return rank_by_preference(ranked_grades(sources.preference_grades))


def rank_scores(positions: DataFrame, units: DataFrame, grades: DataFrame) -> Groups:
    """Compute all three rankings in one shuffle and one sort, in the `union_rankings` schema."""
    # One sort order works for all: within a ranking, the other two scores are always null.
    order = [position_sort_order(), sales_sort_order(), preference_sort_order(), "spu"]
    groups = Groups.of(
        _union_with_ranking_label(positions, units, grades), LIST_KEYS
    ).gathered()
    return _pivot_ranks(
        groups.numbered("rank_num", order, within=["ranking", "prefer_type"])
    )


def rank_all(sources: Sources) -> Groups:
    """Compute all three rankings from the sources using `rank_scores`."""
    grades = ranked_grades(sources.preference_grades)
    return rank_scores(
        compute_daily_positions(sources), orders.compute_daily_units(sources), grades
    )


def union_rankings(
    position_df: DataFrame, sales_df: DataFrame, preference_df: DataFrame
) -> Groups:
    """Union the three rank tables and group the rows by day and title.

    Each row has its SPU and exactly one of r1_operation, r2_product_num and r3_recommendation;
    sales rows also have ``units``.
    """
    groups = Groups.of_stored(
        _union_with_ranking_label(position_df, sales_df, preference_df), LIST_KEYS
    )
    return _pivot_ranks(groups).gathered(in_ranges=True)


def _union_with_ranking_label(
    position_df: DataFrame, sales_df: DataFrame, preference_df: DataFrame
) -> DataFrame:
    dfs = (
        position_df,
        sales_df,
        preference_df.withColumnRenamed("prefer_name", "cid_title"),
    )
    return union_by_name(
        *(
            df.withColumn("ranking", F.lit(label))
            for label, df in zip(RANK_COLUMNS, dfs)
        )
    )


def _pivot_ranks(groups: Groups) -> Groups:
    rank_cols = (
        F.when(F.col("ranking") == ranking, F.col("rank_num")).alias(column)
        for ranking, column in RANK_COLUMNS.items()
    )
    return groups.select(
        *ENTRY_KEYS, *rank_cols, F.col("tot_product_num").alias("units")
    )
