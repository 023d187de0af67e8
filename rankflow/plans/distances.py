"""Footrule distances over the rank collection, with a query for each intermediate step."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.functions.distances import footrule
from rankflow.operators import disagreement, filling
from rankflow.operators.collection import build_rank_collection
from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS
from rankflow.operators.rankings import rank_all
from rankflow.operators.single_title import filter_sources_by_title
from rankflow.plans.ranks import (
    MERGED_RANKS_SQL,
    RANK_COLLECTION_SQL,
    load_collected_lists,
    merged_lists,
)
from rankflow.plans.report_scope import IN_REPORT_SQL, REPORT_MONTH, REPORT_TITLE
from rankflow.sources.tables import Sources

LIST_DISTANCES_SQL = """
count(*) AS n,
sum(abs(r1 - r2)) / nullif(n * n // 2, 0) AS r1_r2,
sum(abs(r2 - r3)) / nullif(n * n // 2, 0) AS r2_r3,
sum(abs(r1 - r3)) / nullif(n * n // 2, 0) AS r1_r3
"""


def _load_lists_with_stats(spark: SparkSession, data_dir: str) -> Groups:
    return filling.add_list_stats(
        filling.filter_comparable_rows(load_collected_lists(spark, data_dir))
    )


def _load_report_lists(spark: SparkSession, data_dir: str) -> Groups:
    month_sources = Sources.from_folder(spark, data_dir).on(REPORT_MONTH)
    return build_rank_collection(
        rank_all(filter_sources_by_title(month_sources, REPORT_TITLE))
    )


def _compute_distance(
    spark: SparkSession, data_dir: str, left_col: str, right_col: str
) -> DataFrame:
    filled_lists = filling.fill_ranks(load_collected_lists(spark, data_dir))
    return filled_lists.summarise(footrule(left_col, right_col).alias("distance"))


def compared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used for distances: those with a title and a position or sales rank."""
    return filling.filter_comparable_rows(load_collected_lists(spark, data_dir)).rows


COMPARED_ROWS_SQL = f"""
SELECT * FROM ({RANK_COLLECTION_SQL})
WHERE cid_title IS NOT NULL AND coalesce(r1_operation, r2_product_num) IS NOT NULL
"""


def measured_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparable rows with their list's length and count of null position ranks."""
    return _load_lists_with_stats(spark, data_dir).rows


MEASURED_ROWS_SQL = f"""
SELECT *, count(*) OVER list AS length,
       count(*) FILTER (r1_operation IS NULL) OVER list AS null_num
FROM ({COMPARED_ROWS_SQL}) WINDOW list AS (PARTITION BY imp_date, cid_title)
"""

_FILLED_ROWS_SQL = f"""
SELECT *, coalesce(r1_operation, length / null_num) AS r1_filled,
       coalesce(r2_product_num, length) AS r2,
       CASE WHEN r3_recommendation IS NULL THEN length ELSE row_number() OVER liked END AS r3
FROM ({MEASURED_ROWS_SQL})
WINDOW liked AS (PARTITION BY imp_date, cid_title ORDER BY r3_recommendation NULLS FIRST, spu)
"""


def filled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comparable row's position rank before and after filling nulls."""
    filled_lists = filling.fill_position(_load_lists_with_stats(spark, data_dir))
    return filled_lists.rows.select(*ENTRY_KEYS, "r1_operation", "r1_filled")


FILLED_POSITIONS_SQL = f"""
SELECT imp_date, cid_title, spu, r1_operation, r1_filled FROM ({_FILLED_ROWS_SQL})
"""


def filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comparable row's sales rank before and after filling nulls."""
    filled_lists = filling.fill_sales(_load_lists_with_stats(spark, data_dir))
    return filled_lists.rows.select(*ENTRY_KEYS, "r2_product_num", "r2")


FILLED_SALES_SQL = (
    f"SELECT imp_date, cid_title, spu, r2_product_num, r2 FROM ({_FILLED_ROWS_SQL})"
)


def filled_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comparable row's preference rank before and after reranking and filling nulls."""
    filled_lists = filling.fill_preference(
        filling.filter_comparable_rows(load_collected_lists(spark, data_dir))
    )
    return filled_lists.rows.select(*ENTRY_KEYS, "r3_recommendation", "r3")


FILLED_PREFERENCES_SQL = f"""
SELECT imp_date, cid_title, spu, r3_recommendation, r3 FROM ({_FILLED_ROWS_SQL})
"""


def ranks_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three filled ranks of every comparable row, for all titles and days."""
    return filling.fill_ranks(load_collected_lists(spark, data_dir)).rows


RANKS_FILLED_SQL = f"""
SELECT imp_date, cid_title, spu, row_number() OVER placed AS r1, r2, r3, length, null_num
FROM ({_FILLED_ROWS_SQL})
WINDOW placed AS (PARTITION BY imp_date, cid_title ORDER BY r1_filled, spu, r2, r3)
"""


def report_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled ranks for the report title and month."""
    return filling.fill_ranks(_load_report_lists(spark, data_dir)).rows.select(
        *ENTRY_KEYS, "r1", "r2", "r3"
    )


REPORT_RANKS_SQL = f"""
SELECT * EXCLUDE (length, null_num) FROM ({RANKS_FILLED_SQL}) WHERE {IN_REPORT_SQL}
"""


def disagreement_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three footrule distances per day and title."""
    return disagreement.compute_collection_distances(
        load_collected_lists(spark, data_dir)
    )


DISAGREEMENT_BY_TITLE_SQL = f"""
SELECT imp_date, cid_title, {LIST_DISTANCES_SQL}
FROM ({RANKS_FILLED_SQL}) GROUP BY imp_date, cid_title
"""


def title_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distances for the report title and month without materializing a table."""
    return disagreement.compute_daily_distances(_load_report_lists(spark, data_dir))


TITLE_DISAGREEMENT_SQL = f"""
SELECT imp_date, r1_r2, r2_r3, r1_r3 FROM ({DISAGREEMENT_BY_TITLE_SQL})
WHERE {IN_REPORT_SQL} ORDER BY imp_date
"""


def position_sales_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footrule distance between position and sales ranks per day and title."""
    return _compute_distance(spark, data_dir, "r1", "r2")


POSITION_SALES_DISTANCE_SQL = f"""
SELECT imp_date, cid_title, r1_r2 AS distance FROM ({DISAGREEMENT_BY_TITLE_SQL})
"""


def sales_preference_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footrule distance between sales and preference ranks per day and title."""
    return _compute_distance(spark, data_dir, "r2", "r3")


SALES_PREFERENCE_DISTANCE_SQL = f"""
SELECT imp_date, cid_title, r2_r3 AS distance FROM ({DISAGREEMENT_BY_TITLE_SQL})
"""


def position_preference_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footrule distance between position and preference ranks per day and title."""
    return _compute_distance(spark, data_dir, "r1", "r3")


POSITION_PREFERENCE_DISTANCE_SQL = f"""
SELECT imp_date, cid_title, r1_r3 AS distance FROM ({DISAGREEMENT_BY_TITLE_SQL})
"""


def disagreement_missing_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three distances with nulls ranked last, which keeps them between 0 and 1."""
    return disagreement.compute_list_distances(
        filling.rank_nulls_last(merged_lists(spark, data_dir))
    )


RANKS_MISSING_LAST_SQL = f"""
SELECT imp_date, cid_title, spu,
       row_number() OVER (list ORDER BY r1_operation NULLS LAST, spu) AS r1,
       row_number() OVER (list ORDER BY r2_product_num NULLS LAST, spu) AS r2,
       row_number() OVER (list ORDER BY r3_recommendation NULLS LAST, spu) AS r3
FROM ({MERGED_RANKS_SQL}) WHERE coalesce(r1_operation, r2_product_num) IS NOT NULL
WINDOW list AS (PARTITION BY imp_date, cid_title)
"""

DISAGREEMENT_MISSING_LAST_SQL = f"""
SELECT imp_date, cid_title, {LIST_DISTANCES_SQL}
FROM ({RANKS_MISSING_LAST_SQL}) GROUP BY imp_date, cid_title
"""
