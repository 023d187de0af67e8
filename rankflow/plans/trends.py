"""Daily and weekly ranking trends."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import trends
from rankflow.plans import ranks
from rankflow.plans.distances import LIST_DISTANCES_SQL
from rankflow.plans.inputs import (
    DAY_SQL,
    IMPRESSIONS_ENRICHED_SQL,
    PAID_ORDERS_ENRICHED_SQL,
)
from rankflow.sources.tables import Sources


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day change in each of the three rankings."""
    return trends.compute_day_over_day_changes(ranks.merged_ranks(spark, data_dir))


RANK_STABILITY_SQL = f"""
WITH entries AS (
    FROM (SELECT imp_date, {DAY_SQL} AS day, cid_title, spu,
                 unnest(['operation', 'sales', 'recommendation']) AS ranking,
                 unnest([r1_operation, r2_product_num, r3_recommendation]) AS r
          FROM ({ranks.MERGED_RANKS_SQL})) WHERE r IS NOT NULL
), sizes AS (SELECT imp_date, day, cid_title, ranking, count(*) AS size FROM entries GROUP BY ALL),
   moves AS (
    SELECT day, cid_title, ranking, row_number() OVER (list ORDER BY now.r, spu)
                                    - row_number() OVER (list ORDER BY past.r, spu) AS d
    FROM entries now JOIN (SELECT * REPLACE (day + 1 AS day) FROM entries) past
         USING (day, cid_title, ranking, spu)
    WINDOW list AS (PARTITION BY day, cid_title, ranking)
)
SELECT now.imp_date, cid_title, ranking, count(d) AS kept, now.size - kept AS entered,
       past.size - kept AS dropped, sum(abs(d)) / nullif(kept * kept // 2, 0) AS footrule
FROM sizes now
JOIN (SELECT * REPLACE (day + 1 AS day) FROM sizes) past USING (day, cid_title, ranking)
LEFT JOIN moves USING (day, cid_title, ranking)
GROUP BY now.imp_date, cid_title, ranking, now.size, past.size
"""


def preference_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether preference ranks lead or lag sales ranks, at offsets of up to three days."""
    return trends.compute_lagged_distances(
        ranks.preference_ranks(spark, data_dir),
        ranks.sales_ranks(spark, data_dir),
        reach=3,
    )


PREFERENCE_LEAD_LAG_SQL = f"""
WITH liked AS (SELECT *, {DAY_SQL} AS day FROM ({ranks.BEST_PREFERENCE_RANKS_SQL})),
     sold AS (SELECT *, {DAY_SQL} AS day FROM ({ranks.SALES_RANKS_SQL})),
     moves AS (
    SELECT cid_title, liked.day, (sold.day - liked.day)::INTEGER AS lag_days,
           row_number() OVER (list ORDER BY liked.rank_num, spu)
           - row_number() OVER (list ORDER BY sold.rank_num) AS d
    FROM liked JOIN sold USING (cid_title, spu) WHERE abs(sold.day - liked.day) <= 3
    WINDOW list AS (PARTITION BY cid_title, liked.day, sold.day)
), lists AS (
    SELECT cid_title, day, lag_days, count(*) AS n, sum(abs(d)) AS moved FROM moves GROUP BY ALL
)
SELECT cid_title, lag_days, count(*) AS days, sum(moved) / sum(n * n // 2) AS footrule
FROM lists WHERE n >= 2 GROUP BY ALL
"""


def weekly_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three pairwise distances between rankings built from weekly aggregates."""
    return trends.compute_weekly_distances(Sources.from_folder(spark, data_dir))


_WEEK_SQL = f"strftime(date_trunc('week', {DAY_SQL}), '%Y%m%d')::BIGINT AS week_start"

WEEKLY_DISAGREEMENT_SQL = f"""
WITH shown AS (
    SELECT {_WEEK_SQL}, cid_title, spu, sum(slot) / count(item_idx) AS mean_slot
    FROM ({IMPRESSIONS_ENRICHED_SQL}) GROUP BY ALL
), sold AS (
    SELECT {_WEEK_SQL}, cid_title, spu, sum(product_num) AS units
    FROM ({PAID_ORDERS_ENRICHED_SQL}) GROUP BY ALL
), graded AS (
    SELECT {_WEEK_SQL}, prefer_name AS cid_title, spu, max(grade) AS grade
    FROM ({ranks.PREFERENCE_RANKS_SQL}) WHERE NOT isnan(grade) GROUP BY ALL
), ranked AS (
    SELECT week_start, cid_title, row_number() OVER (list ORDER BY mean_slot, spu) AS r1,
           row_number() OVER (list ORDER BY units DESC, spu) AS r2,
           row_number() OVER (list ORDER BY grade DESC, spu) AS r3
    FROM shown JOIN sold USING (week_start, cid_title, spu)
    JOIN graded USING (week_start, cid_title, spu)
    WHERE mean_slot IS NOT NULL AND units IS NOT NULL
    WINDOW list AS (PARTITION BY week_start, cid_title)
)
SELECT week_start, cid_title, {LIST_DISTANCES_SQL} FROM ranked GROUP BY week_start, cid_title
"""


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SPUs in a title's top five recommendations that it has not displayed for seven days."""
    return trends.find_undisplayed_recommendations(
        ranks.merged_ranks(spark, data_dir), top=5
    )


ASSORTMENT_GAPS_SQL = f"""
WITH merged AS (SELECT *, {DAY_SQL} AS day FROM ({ranks.MERGED_RANKS_SQL})),
     shown AS (FROM merged WHERE r1_operation IS NOT NULL)
SELECT imp_date, cid_title, spu, r3_recommendation, units,
       (SELECT max(imp_date) FROM shown
        WHERE cid_title = m.cid_title AND spu = m.spu AND day < m.day) AS last_displayed,
       (SELECT count(*) FROM shown WHERE day = m.day AND spu = m.spu) AS other_titles
FROM merged m
WHERE r3_recommendation <= 5
  AND EXISTS (FROM shown WHERE day = m.day AND cid_title = m.cid_title)
  AND NOT EXISTS (FROM shown
                  WHERE cid_title = m.cid_title AND spu = m.spu AND m.day - day BETWEEN 0 AND 6)
"""


def slot_move_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold before and after a change in an SPU's position rank."""
    return trends.compare_sales_around_rank_changes(
        ranks.position_ranks(spark, data_dir), ranks.units_sold(spark, data_dir)
    )


SLOT_MOVE_EFFECT_SQL = f"""
WITH placed AS (
    SELECT {DAY_SQL} AS day, cid_title, spu, rank_num, coalesce(tot_product_num, 0) AS units
    FROM ({ranks.POSITION_RANKS_SQL})
    LEFT JOIN ({ranks.UNITS_SOLD_SQL}) USING (imp_date, cid_title, spu)
    WHERE new_item_idx IS NOT NULL
)
SELECT cid_title,
       CASE sign(now.rank_num - past.rank_num) WHEN -1 THEN 'up' WHEN 1 THEN 'down' ELSE 'same'
       END AS move,
       count(*) AS cases, sum(abs(now.rank_num - past.rank_num))::BIGINT AS places,
       sum(past.units)::BIGINT AS units_before, sum(now.units)::BIGINT AS units_after,
       CASE WHEN units_before > 0 THEN units_after / units_before END AS lift
FROM placed now JOIN placed past USING (cid_title, spu) WHERE now.day = past.day + 1 GROUP BY 1, 2
"""
