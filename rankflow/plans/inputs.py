"""Inputs to the rank jobs: source tables filtered, parsed and joined with the catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.calendar import hour_number, hour_of, week_start
from rankflow.operators import catalogs, impressions, orders
from rankflow.sources.tables import Sources

DAY_SQL = "strptime(imp_date::VARCHAR, '%Y%m%d')::DATE"

PARSED_ACTIONS_SQL = """
SELECT *, imp_hour // 100 AS imp_date,
       CASE WHEN json_valid(udf_kv) THEN json_extract_string(udf_kv, '$.cur_pg.cid') END AS cid,
       CASE WHEN regexp_full_match(item_idx, ' *[+-]?[0-9]+ *')
            THEN try_cast(item_idx AS INTEGER)::BIGINT + 1 END AS slot
FROM app_actions
"""

CARD_ACTIONS_SQL = f"""
SELECT * FROM ({PARSED_ACTIONS_SQL}) WHERE pgid = 'page_goods_list_h5' AND eid = 'goods_card'
"""

TIMED_ORDERS_SQL = r"""
SELECT *, strftime(pay_time, '%Y%m%d')::BIGINT AS pay_date
FROM (SELECT *, CASE WHEN regexp_full_match(order_pay_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                     THEN try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S') END AS pay_time
      FROM trade_orders)
"""


def parsed_action_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields derived from each action's raw columns, for debugging a faulty client."""
    actions = impressions.parse_actions(
        Sources.from_folder(spark, data_dir).app_actions
    )
    return actions.select(
        "event_id",
        "imp_date",
        week_start(F.col("imp_date")).alias("week_start"),
        hour_of(F.col("event_time")).alias("event_hour"),
        (hour_number(F.col("load_hour")) - hour_number(F.col("imp_hour"))).alias(
            "delay_hours"
        ),
        "cid",
        "slot",
    )


PARSED_ACTION_FIELDS_SQL = f"""
SELECT event_id, imp_date,
       strftime(date_trunc('week', {DAY_SQL}), '%Y%m%d')::BIGINT AS week_start,
       strftime(event_time, '%Y%m%d%H')::BIGINT AS event_hour,
       date_diff('hour', strptime(imp_hour::VARCHAR, '%Y%m%d%H'),
                 strptime(load_hour::VARCHAR, '%Y%m%d%H')) AS delay_hours,
       cid, slot
FROM ({PARSED_ACTIONS_SQL})
"""


def card_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods card impressions with their date and content id."""
    impressions_df = impressions.get_card_impressions(
        Sources.from_folder(spark, data_dir).app_actions
    )
    return impressions_df.select("event_id", "imp_date", "cid", "goods_id", "item_idx")


CARD_IMPRESSIONS_SQL = f"""
SELECT event_id, imp_date, cid, goods_id, item_idx FROM ({CARD_ACTIONS_SQL}) WHERE ei = 'imp'
"""


def daily_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily snapshots of the content catalog."""
    return catalogs.get_daily_content(Sources.from_folder(spark, data_dir))


DAILY_CONTENT_SQL = """
SELECT imp_hour // 100 AS imp_date, cid, b_title AS cid_title
FROM content_snapshots WHERE imp_hour % 100 = 23
"""


def daily_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily goods snapshots, excluding rows with a null title."""
    return catalogs.get_daily_goods(
        Sources.from_folder(spark, data_dir).goods_snapshots
    )


DAILY_GOODS_SQL = """
SELECT imp_date, goods_id, title AS product_title FROM goods_snapshots WHERE title IS NOT NULL
"""


def distinct_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated SPU mapping."""
    return catalogs.deduplicate_mapping(Sources.from_folder(spark, data_dir).spu_map)


DISTINCT_MAPPING_SQL = "SELECT DISTINCT * FROM spu_map"


def titled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the content title to card impressions, including those with unknown goods."""
    impressions_with_title = impressions.attach_title(
        card_impressions(spark, data_dir), daily_content(spark, data_dir)
    )
    return impressions_with_title.select(
        "event_id", "imp_date", "cid", "cid_title", "goods_id"
    )


TITLED_IMPRESSIONS_SQL = f"""
SELECT event_id, imp_date, cid, cid_title, goods_id
FROM ({CARD_IMPRESSIONS_SQL}) LEFT JOIN ({DAILY_CONTENT_SQL}) USING (imp_date, cid)
"""


def impressions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich card impressions with their content title, SPU and slot."""
    return impressions.enrich_impressions(Sources.from_folder(spark, data_dir))


IMPRESSIONS_ENRICHED_SQL = f"""
SELECT event_id, imp_date, user_id, cid, cid_title,
       coalesce(spu_title, product_title) AS spu, item_idx, slot
FROM ({CARD_ACTIONS_SQL})
JOIN ({DAILY_GOODS_SQL}) USING (imp_date, goods_id)
LEFT JOIN spu_map USING (product_title)
LEFT JOIN ({DAILY_CONTENT_SQL}) USING (imp_date, cid)
WHERE ei = 'imp'
"""


def impressions_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each SPU's impressions across display slots."""
    return impressions.count_impressions_per_slot(Sources.from_folder(spark, data_dir))


IMPRESSIONS_PER_SLOT_SQL = f"""
SELECT *, CASE WHEN cid_title IS NOT NULL
               THEN sum(num) OVER (PARTITION BY imp_date, cid_title, spu)::BIGINT END AS tot,
       num / nullif(tot, 0) AS slot_share
FROM (SELECT imp_date, cid_title, spu, slot, count(item_idx) AS num
      FROM ({IMPRESSIONS_ENRICHED_SQL}) GROUP BY ALL)
"""


def impressions_per_spu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per day, title and SPU (the denominator of the mean position)."""
    return impressions.count_impressions_per_spu(Sources.from_folder(spark, data_dir))


IMPRESSIONS_PER_SPU_SQL = f"""
SELECT imp_date, cid_title, spu, count(item_idx) AS tot
FROM ({IMPRESSIONS_ENRICHED_SQL}) GROUP BY ALL
"""


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows flagged as paid whose payment date matches ``imp_date``."""
    return orders.filter_paid_orders(Sources.from_folder(spark, data_dir).trade_orders)


PAID_ORDERS_SQL = f"""
SELECT * EXCLUDE (pay_time, pay_date) FROM ({TIMED_ORDERS_SQL})
WHERE is_order_pay_today = 1 AND pay_date = imp_date
"""


def paid_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich paid orders with their content title and SPU."""
    return orders.enrich_paid_orders(Sources.from_folder(spark, data_dir))


PAID_ORDERS_ENRICHED_SQL = f"""
SELECT order_id, imp_date, cid_title, coalesce(spu_title, product_title) AS spu, product_num,
       spu_title IS NOT NULL AS mapped
FROM ({PAID_ORDERS_SQL})
LEFT JOIN ({DISTINCT_MAPPING_SQL}) USING (product_title)
LEFT JOIN ({DAILY_CONTENT_SQL}) USING (imp_date, cid)
WHERE product_title IS NOT NULL
"""
