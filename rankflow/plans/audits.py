"""Source data quality checks and audits of rows the rank jobs drop, split or duplicate."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import audits
from rankflow.plans.inputs import (
    CARD_ACTIONS_SQL,
    DAILY_CONTENT_SQL,
    DAILY_GOODS_SQL,
    TIMED_ORDERS_SQL,
)
from rankflow.plans.ranks import RANK_COLLECTION_SQL, UNITS_SOLD_SQL, rank_collection
from rankflow.sources.tables import Sources


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day for missing sources and duplicate snapshot keys."""
    return audits.check_source_readiness(Sources.from_folder(spark, data_dir))


SOURCE_READINESS_SQL = f"""
WITH days AS (
    SELECT imp_hour // 100 AS day FROM app_actions
    UNION SELECT imp_hour // 100 FROM content_snapshots UNION SELECT imp_date FROM goods_snapshots
    UNION SELECT imp_date FROM trade_orders UNION SELECT imp_date FROM preference_grades
), cids AS (SELECT imp_date, cid, count(*) AS n FROM ({DAILY_CONTENT_SQL}) GROUP BY ALL),
   goods AS (SELECT imp_date, goods_id, count(*) AS n FROM goods_snapshots GROUP BY ALL),
   counts AS (
    SELECT day AS imp_date,
           (SELECT count(*) FROM app_actions WHERE imp_hour // 100 = day) AS action_rows,
           (SELECT count(DISTINCT imp_hour) FROM app_actions WHERE imp_hour // 100 = day)
               AS action_hours,
           (SELECT count(*) FROM content_snapshots WHERE imp_hour = day * 100 + 23) AS content_rows,
           (SELECT count(cid) FROM cids WHERE imp_date = day AND n > 1) AS repeated_cids,
           (SELECT count(*) FROM goods_snapshots WHERE imp_date = day) AS goods_rows,
           (SELECT count(goods_id) FROM goods WHERE imp_date = day AND n > 1) AS repeated_goods,
           (SELECT count(*) FROM trade_orders WHERE imp_date = day) AS order_rows,
           (SELECT count(*) FROM preference_grades
            WHERE imp_date = day AND prefer_type IN ('video_interest', 'ip_interest')) AS grade_rows
    FROM days
)
SELECT *, least(action_rows, content_rows, goods_rows, order_rows, grade_rows) > 0 AS ready
FROM counts
"""


def impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card impressions that the position job drops, leaves incomplete or duplicates."""
    return audits.audit_impressions(Sources.from_folder(spark, data_dir))


IMPRESSION_OUTCOMES_SQL = f"""
WITH goods AS (
    SELECT imp_date, goods_id, count(*) AS goods_matches, count(spu_title) AS spus
    FROM ({DAILY_GOODS_SQL}) LEFT JOIN spu_map USING (product_title) GROUP BY ALL
), content AS (
    SELECT imp_date, cid, count(*) AS content_matches, count(cid_title) AS titles
    FROM ({DAILY_CONTENT_SQL}) GROUP BY ALL
)
SELECT imp_date,
       CASE WHEN goods_matches IS NULL THEN 'no_goods' WHEN cid IS NULL THEN 'no_cid'
            WHEN coalesce(titles, 0) = 0 THEN 'no_title' WHEN item_idx IS NULL THEN 'no_slot'
            WHEN slot IS NULL THEN 'bad_slot' WHEN spus = 0 THEN 'unmapped' ELSE 'clean'
       END AS outcome,
       count(*) AS impressions,
       coalesce(sum(goods_matches * coalesce(content_matches, 1)), 0)::BIGINT AS enriched_rows
FROM ({CARD_ACTIONS_SQL})
LEFT JOIN goods USING (imp_date, goods_id) LEFT JOIN content USING (imp_date, cid)
WHERE ei = 'imp' GROUP BY ALL
"""


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units between the order table and the sales ranking, broken down by cause."""
    return audits.reconcile_sales(Sources.from_folder(spark, data_dir))


SALES_RECONCILIATION_SQL = f"""
WITH units AS (
    SELECT imp_date, product_num AS n,
           CASE WHEN is_order_pay_today IS DISTINCT FROM 1 THEN 'unflagged'
                WHEN pay_date IS NULL THEN 'bad_time' WHEN pay_date <> imp_date THEN 'other_day'
                WHEN product_title IS NULL THEN 'no_product' ELSE 'counted' END AS cause
    FROM ({TIMED_ORDERS_SQL})
    UNION ALL SELECT imp_date, tot_product_num, 'ranked' FROM ({UNITS_SOLD_SQL})
)
SELECT imp_date,
       coalesce(sum(n) FILTER (cause = 'unflagged'), 0)::BIGINT AS unflagged_units,
       coalesce(sum(n) FILTER (cause = 'bad_time'), 0)::BIGINT AS bad_time_units,
       coalesce(sum(n) FILTER (cause = 'other_day'), 0)::BIGINT AS other_day_units,
       coalesce(sum(n) FILTER (cause = 'no_product'), 0)::BIGINT AS no_product_units,
       coalesce(sum(n) FILTER (cause = 'counted'), 0)::BIGINT AS counted_units,
       coalesce(sum(n) FILTER (cause = 'ranked'), 0)::BIGINT AS ranked_units,
       ranked_units - counted_units AS surplus_units
FROM units GROUP BY imp_date
"""


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag product titles whose SPU mapping is missing, duplicated, ambiguous or unused."""
    return audits.audit_mapping(Sources.from_folder(spark, data_dir))


MAPPING_AUDIT_SQL = """
WITH mentions AS (
    SELECT product_title, spu_title, true AS in_map FROM spu_map
    UNION ALL BY NAME SELECT title AS product_title, goods_id FROM goods_snapshots
    UNION ALL BY NAME SELECT product_title, order_id FROM trade_orders
)
SELECT product_title, count(in_map) AS map_rows, count(DISTINCT spu_title) AS spus,
       count(DISTINCT goods_id) AS goods, count(DISTINCT order_id) AS order_count,
       CASE WHEN map_rows = count(*) THEN 'unused' WHEN spus = 0 THEN 'unmapped'
            WHEN spus > 1 THEN 'ambiguous' WHEN map_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM mentions WHERE product_title IS NOT NULL GROUP BY product_title
"""


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SPUs that are split across rows or duplicated in the rank collection."""
    return audits.audit_collection(rank_collection(spark, data_dir))


COLLECTION_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(r1_operation, r2_product_num) IS NOT NULL AS compared,
           count(r1_operation) OVER entry AS shown, count(r2_product_num) OVER entry AS sold,
           count(r3_recommendation) OVER entry AS graded
    FROM ({RANK_COLLECTION_SQL}) WHERE cid_title IS NOT NULL AND spu IS NOT NULL
    WINDOW entry AS (PARTITION BY imp_date, cid_title, spu)
)
SELECT imp_date, cid_title, count(*) AS collection_rows, count(DISTINCT spu) AS spus,
       count(*) FILTER (compared) AS compared_rows,
       count(DISTINCT spu) FILTER (compared) AS compared_spus,
       count(DISTINCT spu) FILTER (shown = 0 AND sold > 0 AND graded > 0) AS split_spus,
       count(DISTINCT spu) FILTER (shown > 1) AS multiplied_spus
FROM marked GROUP BY ALL
"""
