"""Engagement and conversion metrics for displayed goods and their slots."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import attribution, display, visits
from rankflow.plans.inputs import (
    CARD_ACTIONS_SQL,
    DAILY_CONTENT_SQL,
    DAILY_GOODS_SQL,
    IMPRESSIONS_ENRICHED_SQL,
    PAID_ORDERS_ENRICHED_SQL,
    PAID_ORDERS_SQL,
    PARSED_ACTIONS_SQL,
)
from rankflow.sources.tables import Sources


def slot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and add-to-cart events per day and slot."""
    return display.compute_funnel_by_slot(
        Sources.from_folder(spark, data_dir).app_actions
    )


SLOT_FUNNEL_SQL = f"""
SELECT imp_date, slot, count(DISTINCT event_id) FILTER (ei = 'imp') AS impressions,
       count(DISTINCT event_id) FILTER (ei = 'click') AS click_count,
       count(DISTINCT event_id) FILTER (ei = 'cart') AS cart_count,
       click_count / nullif(impressions, 0) AS click_rate,
       cart_count / nullif(click_count, 0) AS cart_rate
FROM ({PARSED_ACTIONS_SQL})
WHERE pgid = 'page_goods_list_h5' AND (ei = 'cart' OR ei IN ('imp', 'click') AND eid = 'goods_card')
GROUP BY imp_date, slot
"""


def conversion_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each title's SPUs by units sold per impression."""
    return display.compute_conversion_ranks(
        Sources.from_folder(spark, data_dir), min_impressions=20
    )


CONVERSION_RANKS_SQL = f"""
WITH shown AS (
    SELECT cid_title, spu, count(*) AS impressions FROM ({IMPRESSIONS_ENRICHED_SQL})
    WHERE cid_title IS NOT NULL GROUP BY ALL HAVING impressions >= 20
), rates AS (
    SELECT cid_title, spu, impressions, coalesce(sum(product_num), 0)::BIGINT AS units,
           units / impressions AS units_per_impression
    FROM shown LEFT JOIN ({PAID_ORDERS_ENRICHED_SQL}) USING (cid_title, spu) GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY cid_title ORDER BY units_per_impression DESC, spu)
          AS rank_num
FROM rates
"""


_DISTINCT_MATCHES_SQL = f"""
JOIN (SELECT DISTINCT imp_date, goods_id, coalesce(spu_title, product_title) AS spu
      FROM ({DAILY_GOODS_SQL}) LEFT JOIN spu_map USING (product_title)) USING (imp_date, goods_id)
JOIN (SELECT DISTINCT * FROM ({DAILY_CONTENT_SQL}) WHERE cid_title IS NOT NULL)
     USING (imp_date, cid)
"""


def net_position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position ranks, excluding duplicate rows and invalid slots."""
    return display.compute_net_position_ranks(Sources.from_folder(spark, data_dir))


NET_POSITION_RANKS_SQL = f"""
SELECT imp_date, cid_title, spu, sum(slot) / count(*) AS new_item_idx,
       row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY new_item_idx, spu) AS rank_num
FROM (SELECT DISTINCT * FROM ({CARD_ACTIONS_SQL}) WHERE ei = 'imp' AND slot >= 1)
{_DISTINCT_MATCHES_SQL}
GROUP BY imp_date, cid_title, spu
"""


def click_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each title's SPUs by clicks over expected clicks (COEC), based on per-slot CTR."""
    return display.compute_click_ranks(
        Sources.from_folder(spark, data_dir), prior_clicks=2.0
    )


CLICK_RANKS_SQL = f"""
WITH cards AS (SELECT DISTINCT * FROM ({CARD_ACTIONS_SQL}) WHERE ei IN ('imp', 'click')),
     rates AS (
    SELECT slot, count(*) FILTER (ei = 'click') / count(*) FILTER (ei = 'imp') AS rate
    FROM cards GROUP BY slot HAVING bool_or(ei = 'imp')
), offers AS (
    SELECT cid_title, spu, count(*) FILTER (ei = 'imp') AS impressions,
           count(*) FILTER (ei = 'click') AS click_count,
           sum(CASE WHEN ei = 'imp' THEN rate ELSE 0 END) AS expected_clicks,
           round((click_count + 2) / (expected_clicks + 2), 9) AS click_lift
    FROM cards JOIN rates USING (slot) {_DISTINCT_MATCHES_SQL} GROUP BY cid_title, spu
)
SELECT *, row_number() OVER (PARTITION BY cid_title ORDER BY click_lift DESC, spu) AS rank_num
FROM offers
"""


def order_slot_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each paid order to the slot of the buyer's last impression of the goods."""
    sources = Sources.from_folder(spark, data_dir)
    return attribution.attribute_orders(sources.trade_orders, sources.app_actions)


ORDER_SLOT_ATTRIBUTION_SQL = f"""
WITH paid AS (SELECT DISTINCT *, try_cast(order_pay_time AS TIMESTAMP) AS paid_at
              FROM ({PAID_ORDERS_SQL})),
     shown AS (FROM ({CARD_ACTIONS_SQL}) WHERE ei = 'imp')
SELECT order_id, paid.imp_date, event_id, slot,
       (epoch_us(paid_at) - epoch_us(event_time)) // 1000000 AS wait_seconds
FROM paid LEFT JOIN shown ON shown.user_id = paid.user_id AND shown.goods_id = paid.goods_id
                         AND event_time BETWEEN paid_at - INTERVAL 24 HOUR AND paid_at
QUALIFY row_number() OVER (PARTITION BY order_id, paid.imp_date
                           ORDER BY event_time DESC, event_id DESC) = 1
"""


def title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who saw each title's list, per day and over the trailing week."""
    return display.estimate_title_reach(Sources.from_folder(spark, data_dir))


def slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of the display slot per title and SPU."""
    return display.compute_slot_quantiles(
        Sources.from_folder(spark, data_dir), percents=(10, 50, 90)
    )


SLOT_QUANTILES_SQL = f"""
SELECT cid_title, spu, n AS impressions, slots[(n + 9) // 10] AS slot_p10,
       slots[(5 * n + 9) // 10] AS slot_p50, slots[(9 * n + 9) // 10] AS slot_p90
FROM (SELECT cid_title, spu, count(*) AS n, list(slot ORDER BY slot) AS slots
      FROM ({IMPRESSIONS_ENRICHED_SQL})
      WHERE cid_title IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)
"""


def list_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's goods list actions, reporting scroll depth and first clicked slot."""
    return visits.sessionize_actions(Sources.from_folder(spark, data_dir).app_actions)


LIST_VISITS_SQL = f"""
WITH on_list AS (
    SELECT DISTINCT *, epoch_us(event_time) AS micros, ei = 'imp' AND eid = 'goods_card' AS shown,
           ei = 'click' AND eid = 'goods_card' AS clicked
    FROM ({PARSED_ACTIONS_SQL}) WHERE pgid = 'page_goods_list_h5'
     AND user_id IS NOT NULL AND cid IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY user_id, cid ORDER BY micros) AS gap
    FROM on_list
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800000000)
                  OVER (PARTITION BY user_id, cid ORDER BY micros) AS visit_no
    FROM gaps
)
SELECT user_id, cid, visit_no, strftime(min(event_time), '%Y%m%d%H')::BIGINT AS start_hour,
       (max(micros) - min(micros)) // 1000 AS duration_ms, count(*) AS actions,
       count(*) FILTER (shown) AS impressions, count(*) FILTER (clicked) AS click_count,
       count(*) FILTER (ei = 'cart') AS cart_count,
       count(DISTINCT goods_id) FILTER (shown) AS goods_seen,
       max(slot) FILTER (shown) AS deepest_slot,
       first(slot ORDER BY micros, event_id) FILTER (clicked) AS first_click_slot
FROM numbered GROUP BY user_id, cid, visit_no
"""
