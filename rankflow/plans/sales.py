"""Sales analyses that span multiple days."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import sales
from rankflow.plans.inputs import (
    DAY_SQL,
    PAID_ORDERS_ENRICHED_SQL,
    paid_orders_enriched,
)
from rankflow.plans.ranks import SALES_RANKS_SQL, UNITS_SOLD_SQL, units_sold


def top_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an SPU was among a title's top three sellers."""
    return sales.find_best_seller_streaks(units_sold(spark, data_dir), size=3)


TOP_SELLER_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, {DAY_SQL} - row_number() OVER (PARTITION BY cid_title, spu ORDER BY imp_date)::INTEGER
              AS run
    FROM ({SALES_RANKS_SQL}) WHERE cid_title IS NOT NULL AND rank_num <= 3 AND tot_product_num > 0
)
SELECT cid_title, spu, min(imp_date) AS first_date, max(imp_date) AS last_date, count(*) AS days,
       sum(tot_product_num)::BIGINT AS units, min(rank_num) AS best_rank
FROM runs GROUP BY cid_title, spu, run
"""


def trailing_week_sales_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SPUs per day and title by units sold over a trailing seven-day window."""
    return sales.compute_trailing_sales_ranks(units_sold(spark, data_dir))


TRAILING_WEEK_SALES_RANKS_SQL = f"""
WITH sold AS (SELECT *, {DAY_SQL} AS day FROM ({UNITS_SOLD_SQL})),
     weeks AS (
    SELECT report.imp_date, cid_title, spu, count(*) AS sale_days,
           sum(tot_product_num)::BIGINT AS units
    FROM (SELECT DISTINCT imp_date, day FROM sold) report
    JOIN sold ON report.day - sold.day BETWEEN 0 AND 6 WHERE cid_title IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY units DESC NULLS LAST, spu)
          AS rank_num
FROM weeks
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid units and order counts over a cube of day, title and SPU."""
    return sales.build_sales_cube(paid_orders_enriched(spark, data_dir))


SALES_ROLLUP_SQL = f"""
SELECT grouping(imp_date, cid_title, spu)::INTEGER AS level, imp_date, cid_title, spu,
       sum(product_num)::BIGINT AS units, count(DISTINCT order_id) AS order_count
FROM ({PAID_ORDERS_ENRICHED_SQL}) GROUP BY CUBE (imp_date, cid_title, spu)
"""
