"""Position, sales and preference rankings and their joins, computed directly from the sources."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.days import ALL_DAYS, Days
from rankflow.operators import collection, history, orders, rankings
from rankflow.operators.groups import Groups
from rankflow.plans.inputs import (
    CARD_ACTIONS_SQL,
    DAILY_GOODS_SQL,
    IMPRESSIONS_ENRICHED_SQL,
    PAID_ORDERS_ENRICHED_SQL,
)
from rankflow.sources.tables import Sources

_POSITION_RANK_SQL = """
row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY new_item_idx NULLS FIRST, spu)
"""

_MEAN_SLOT_SQL = "CASE WHEN cid_title IS NOT NULL THEN sum(slot) / count(item_idx) END"


def load_collected_lists(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> Groups:
    """Load the rank collection grouped by day and title, reading source data only for ``days``."""
    sources = Sources.from_folder(spark, data_dir).on(days)
    return collection.build_rank_collection(rankings.rank_all(sources))


def merged_lists(spark: SparkSession, data_dir: str) -> Groups:
    """Load the merged ranks grouped by day and title."""
    return collection.merge_ranks(
        rankings.rank_all(Sources.from_folder(spark, data_dir))
    )


def mean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean display slot per day, title and SPU."""
    return rankings.compute_daily_positions(Sources.from_folder(spark, data_dir))


MEAN_POSITIONS_SQL = f"""
SELECT imp_date, cid_title, spu, {_MEAN_SLOT_SQL} AS new_item_idx
FROM ({IMPRESSIONS_ENRICHED_SQL}) GROUP BY imp_date, cid_title, spu
"""


def position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SPUs by mean display slot (the operators' ranking)."""
    return rankings.compute_position_ranks(Sources.from_folder(spark, data_dir))


POSITION_RANKS_SQL = (
    f"SELECT *, {_POSITION_RANK_SQL} AS rank_num FROM ({MEAN_POSITIONS_SQL})"
)


def position_ranks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position ranks using point-in-time titles as of each impression's hour."""
    return history.compute_position_ranks_as_of(Sources.from_folder(spark, data_dir))


POSITION_RANKS_AS_OF_SQL = f"""
WITH known AS (
    SELECT cid, imp_hour, min(b_title) AS cid_title
    FROM content_snapshots WHERE b_title IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT imp_date, cid_title, coalesce(spu_title, product_title) AS spu,
           {_MEAN_SLOT_SQL} AS new_item_idx
    FROM ({CARD_ACTIONS_SQL})
    ASOF LEFT JOIN known USING (cid, imp_hour)
    JOIN ({DAILY_GOODS_SQL}) USING (imp_date, goods_id)
    LEFT JOIN spu_map USING (product_title)
    WHERE ei = 'imp' GROUP BY 1, 2, 3
)
SELECT *, {_POSITION_RANK_SQL} AS rank_num FROM scores
"""


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units in paid orders per day, title and SPU."""
    return orders.compute_daily_units(Sources.from_folder(spark, data_dir))


UNITS_SOLD_SQL = f"""
SELECT imp_date, cid_title, spu, sum(product_num)::BIGINT AS tot_product_num
FROM ({PAID_ORDERS_ENRICHED_SQL}) GROUP BY ALL
"""


def sales_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SPUs by units sold in paid orders."""
    return rankings.compute_sales_ranks(Sources.from_folder(spark, data_dir))


SALES_RANKS_SQL = f"""
SELECT *, row_number() OVER best_first AS rank_num FROM ({UNITS_SOLD_SQL})
WINDOW best_first AS
    (PARTITION BY imp_date, cid_title ORDER BY tot_product_num DESC NULLS LAST, spu)
"""


def preference_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SPUs by preference grade (the recommender's ranking)."""
    return rankings.compute_preference_ranks(Sources.from_folder(spark, data_dir))


PREFERENCE_RANKS_SQL = """
SELECT *, row_number() OVER best_first AS rank_num FROM preference_grades
WHERE prefer_type IN ('video_interest', 'ip_interest')
WINDOW best_first AS (PARTITION BY imp_date, prefer_type, prefer_name
                      ORDER BY grade DESC NULLS LAST, spu NULLS FIRST)
"""


def position_and_sales_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the position and sales ranks, keeping SPUs that have either."""
    return collection.join_position_and_sales(
        position_ranks(spark, data_dir), sales_ranks(spark, data_dir)
    )


POSITION_AND_SALES_RANKS_SQL = f"""
SELECT imp_date, cid_title, spu, shown.rank_num AS r1_operation, sold.rank_num AS r2_product_num
FROM ({POSITION_RANKS_SQL}) shown
FULL JOIN ({SALES_RANKS_SQL}) sold USING (imp_date, cid_title, spu)
"""


def rank_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all three rankings; sales and preference ranks share a row only for displayed SPUs."""
    return load_collected_lists(spark, data_dir).rows


RANK_COLLECTION_SQL = f"""
WITH paired AS (
    SELECT *, r1_operation IS NOT NULL AS displayed FROM ({POSITION_AND_SALES_RANKS_SQL})
), graded AS (
    SELECT imp_date, prefer_name AS cid_title, spu, true AS displayed, rank_num
    FROM ({PREFERENCE_RANKS_SQL})
)
SELECT imp_date, cid_title, spu, r1_operation, r2_product_num, rank_num AS r3_recommendation
FROM paired FULL JOIN graded USING (imp_date, cid_title, spu, displayed)
"""


def merged_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three ranks and units sold, with exactly one row per day, title and SPU."""
    return merged_lists(spark, data_dir).rows


BEST_PREFERENCE_RANKS_SQL = f"""
SELECT imp_date, prefer_name AS cid_title, spu, min(rank_num) AS rank_num
FROM ({PREFERENCE_RANKS_SQL}) GROUP BY ALL
"""

MERGED_RANKS_SQL = f"""
SELECT imp_date, cid_title, spu, shown.rank_num AS r1_operation, sold.rank_num AS r2_product_num,
       graded.rank_num AS r3_recommendation, tot_product_num AS units
FROM ({POSITION_RANKS_SQL}) shown
FULL JOIN ({SALES_RANKS_SQL}) sold USING (imp_date, cid_title, spu)
FULL JOIN ({BEST_PREFERENCE_RANKS_SQL}) graded USING (imp_date, cid_title, spu)
WHERE cid_title IS NOT NULL AND spu IS NOT NULL
"""
