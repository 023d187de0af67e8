"""Summaries of each title's daily rank distances."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import scoreboard
from rankflow.operators.disagreement import compute_collection_distances
from rankflow.operators.filling import fill_ranks
from rankflow.plans.distances import (
    DISAGREEMENT_BY_TITLE_SQL,
    RANKS_FILLED_SQL,
    disagreement_by_title,
)
from rankflow.plans.ranks import load_collected_lists
from rankflow.plans.report_scope import IN_REPORT_MONTH_SQL, REPORT_MONTH


def compute_report_month_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three pairwise rank distances per title and day for the report month."""
    return compute_collection_distances(
        load_collected_lists(spark, data_dir, REPORT_MONTH)
    )


def recommender_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how closely recommender and operator ranks matched sales per title over the month."""
    return scoreboard.build_scoreboard(compute_report_month_distances(spark, data_dir))


RECOMMENDER_SCOREBOARD_SQL = f"""
SELECT cid_title, count(*) AS days, count(*) FILTER (r2_r3 < r1_r2) AS recommender_days,
       count(*) FILTER (r2_r3 > r1_r2) AS operator_days,
       count(*) FILTER (r2_r3 = r1_r2) AS tied_days,
       avg(r1_r2) AS mean_r1_r2, avg(r2_r3) AS mean_r2_r3, avg(r1_r3) AS mean_r1_r3,
       first(imp_date ORDER BY r1_r2 DESC, imp_date) AS worst_date
FROM ({DISAGREEMENT_BY_TITLE_SQL}) WHERE {IN_REPORT_MONTH_SQL} AND n >= 2 GROUP BY cid_title
"""


def largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each title's top ten SPUs by total gap between position and sales rank for the month."""
    filled_ranks = fill_ranks(load_collected_lists(spark, data_dir, REPORT_MONTH))
    return scoreboard.find_largest_rank_gaps(filled_ranks.rows, size=10)


LARGEST_GAPS_SQL = f"""
WITH gaps AS (
    SELECT cid_title, spu, count(DISTINCT imp_date) AS days, sum(abs(r1 - r2))::BIGINT AS gap,
           sum(r1 - r2)::BIGINT AS net_gap
    FROM ({RANKS_FILLED_SQL}) WHERE {IN_REPORT_MONTH_SQL} GROUP BY ALL
)
SELECT cid_title, row_number() OVER (PARTITION BY cid_title ORDER BY gap DESC, spu) AS place,
       spu, days, gap, net_gap, gap / sum(gap) OVER (PARTITION BY cid_title) AS gap_share
FROM gaps WHERE gap > 0 QUALIFY place <= 10
"""


def disagreement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a title's position-to-sales distance exceeds its prior seven-day maximum."""
    return scoreboard.flag_new_distance_highs(disagreement_by_title(spark, data_dir))


DISAGREEMENT_ALERTS_SQL = f"""
WITH days AS (
    SELECT *, strptime(imp_date::VARCHAR, '%Y%m%d')::DATE AS day
    FROM ({DISAGREEMENT_BY_TITLE_SQL}) WHERE r1_r2 IS NOT NULL
)
SELECT now.imp_date, now.cid_title, now.r1_r2, count(past.day) AS prior_days,
       avg(past.r1_r2) AS prior_mean, max(past.r1_r2) AS prior_max,
       prior_days >= 4 AND now.r1_r2 > prior_max AS alert
FROM days now
LEFT JOIN days past ON past.cid_title = now.cid_title AND now.day - past.day BETWEEN 1 AND 7
GROUP BY 1, 2, 3
"""
