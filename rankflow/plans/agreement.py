"""Agreement metrics between the rankings of each day and title."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import agreement, kendall, ties
from rankflow.operators.filling import fill_ranks
from rankflow.plans.distances import LIST_DISTANCES_SQL, RANKS_FILLED_SQL
from rankflow.plans.ranks import (
    MEAN_POSITIONS_SQL,
    MERGED_RANKS_SQL,
    PREFERENCE_RANKS_SQL,
    UNITS_SOLD_SQL,
    load_collected_lists,
    merged_lists,
    preference_ranks,
)
from rankflow.sources.tables import Sources

_SHORT_RANKS_SQL = f"""
SELECT * RENAME (r1_operation AS r1, r2_product_num AS r2, r3_recommendation AS r3)
FROM ({MERGED_RANKS_SQL})
"""

_UNNEST_RANK_PAIRS_SQL = """
unnest(['r1_r2', 'r2_r3', 'r1_r3']) AS pair, unnest([r1, r2, r1]) AS x, unnest([r2, r3, r3]) AS y
"""


def rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SPUs covered by each combination of the three rankings."""
    return agreement.compute_rank_coverage(merged_lists(spark, data_dir))


RANK_COVERAGE_SQL = f"""
SELECT imp_date, cid_title, count(*) AS spus,
       count(r1) FILTER (r2 IS NULL AND r3 IS NULL) AS only_r1,
       count(r2) FILTER (r1 IS NULL AND r3 IS NULL) AS only_r2,
       count(r3) FILTER (r1 IS NULL AND r2 IS NULL) AS only_r3,
       count(r1 + r2) FILTER (r3 IS NULL) AS only_r1_r2,
       count(r1 + r3) FILTER (r2 IS NULL) AS only_r1_r3,
       count(r2 + r3) FILTER (r1 IS NULL) AS only_r2_r3,
       count(r1 + r2 + r3) AS all_three
FROM ({_SHORT_RANKS_SQL}) GROUP BY ALL
"""


def shared_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footrule and Spearman's rho for each pair of rankings over their common SPUs."""
    return agreement.compute_rank_correlations(merged_lists(spark, data_dir))


SHARED_CORRELATIONS_SQL = f"""
WITH gaps AS (
    SELECT *, row_number() OVER (list ORDER BY x, spu)
              - row_number() OVER (list ORDER BY y, spu) AS d
    FROM (SELECT imp_date, cid_title, spu, {_UNNEST_RANK_PAIRS_SQL} FROM ({_SHORT_RANKS_SQL}))
    WHERE x + y IS NOT NULL WINDOW list AS (PARTITION BY imp_date, cid_title, pair)
)
SELECT imp_date, cid_title, pair, count(*) AS n, sum(abs(d)) / nullif(n * n // 2, 0) AS footrule,
       1 - 6 * sum(d * d) / nullif(pow(n, 3) - n, 0) AS rho
FROM gaps GROUP BY imp_date, cid_title, pair
"""


def kendall_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b for each pair of filled rankings."""
    return kendall.compute_kendall_correlations(
        fill_ranks(load_collected_lists(spark, data_dir))
    )


KENDALL_CORRELATIONS_SQL = f"""
WITH pairs AS (SELECT imp_date, cid_title, length, r1, {_UNNEST_RANK_PAIRS_SQL} FROM ({RANKS_FILLED_SQL}))
SELECT imp_date, cid_title, pair, length AS n,
       count(*) FILTER ((a.x - b.x) * (a.y - b.y) > 0) AS concordant,
       count(*) FILTER ((a.x - b.x) * (a.y - b.y) < 0) AS discordant,
       (concordant - discordant)
           / nullif(sqrt(count(*) FILTER (a.x <> b.x) * count(*) FILTER (a.y <> b.y)), 0) AS tau_b
FROM pairs a JOIN pairs b USING (imp_date, cid_title, pair, length)
WHERE a.r1 <= b.r1 GROUP BY imp_date, cid_title, pair, length
"""


def distances_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three footrule distances, assigning tied SPUs their average rank."""
    return ties.compute_distances_with_ties(Sources.from_folder(spark, data_dir))


DISTANCES_WITH_TIES_SQL = f"""
WITH graded AS (
    SELECT imp_date, prefer_name AS cid_title, spu, max(grade) AS grade
    FROM ({PREFERENCE_RANKS_SQL}) WHERE NOT isnan(grade) GROUP BY ALL
), mid_ranks AS (
    SELECT imp_date, cid_title, (rank() OVER shown + count(*) OVER shown) / 2 AS r1,
           (rank() OVER sold + count(*) OVER sold) / 2 AS r2,
           (rank() OVER liked + count(*) OVER liked) / 2 AS r3
    FROM ({MEAN_POSITIONS_SQL}) FULL JOIN ({UNITS_SOLD_SQL}) USING (imp_date, cid_title, spu)
    LEFT JOIN graded USING (imp_date, cid_title, spu) WHERE cid_title IS NOT NULL
    WINDOW list AS (PARTITION BY imp_date, cid_title),
           shown AS (list ORDER BY new_item_idx NULLS LAST),
           sold AS (list ORDER BY tot_product_num DESC NULLS LAST),
           liked AS (list ORDER BY grade DESC NULLS LAST)
)
SELECT imp_date, cid_title, {LIST_DISTANCES_SQL} FROM mid_ranks GROUP BY imp_date, cid_title
"""


def top_ten_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the top 10 SPUs of each pair of rankings."""
    return agreement.compute_top_k_overlap(merged_lists(spark, data_dir), depth=10)


TOP_TEN_OVERLAP_SQL = f"""
WITH places AS (
    SELECT imp_date, cid_title, pair,
           CASE WHEN x > 0 THEN row_number() OVER (list ORDER BY x NULLS LAST, spu) END AS a,
           CASE WHEN y > 0 THEN row_number() OVER (list ORDER BY y NULLS LAST, spu) END AS b
    FROM (SELECT imp_date, cid_title, spu, {_UNNEST_RANK_PAIRS_SQL} FROM ({_SHORT_RANKS_SQL}))
    WINDOW list AS (PARTITION BY imp_date, cid_title, pair)
), depths AS (
    SELECT imp_date, cid_title, pair, d, count(*) FILTER (a <= d AND b <= d) AS in_both,
           count(*) FILTER (a <= d OR b <= d) AS in_either
    FROM (SELECT *, unnest(generate_series(1, 10)) AS d FROM places)
    GROUP BY ALL HAVING count(a) > 0 AND count(b) > 0
)
SELECT imp_date, cid_title, pair, max(in_both) AS shared, max(in_both) / max(in_either) AS jaccard,
       sum(0.1 * pow(0.9, d - 1) * in_both / d) AS weighted_overlap
FROM depths GROUP BY ALL
"""


def sales_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the position and preference rankings, using units sold as the gain."""
    return agreement.compute_sales_ndcg(merged_lists(spark, data_dir), depth=10)


SALES_NDCG_SQL = f"""
WITH places AS (
    SELECT *, greatest(units, 0) AS gain,
           row_number() OVER (list ORDER BY r1 NULLS LAST) AS shown,
           row_number() OVER (list ORDER BY r3 NULLS LAST, spu) AS liked,
           row_number() OVER (list ORDER BY units DESC NULLS LAST) AS ideal
    FROM ({_SHORT_RANKS_SQL}) WINDOW list AS (PARTITION BY imp_date, cid_title)
), worth AS (
    SELECT imp_date, cid_title,
           sum(gain / log2(shown + 1)) FILTER (shown <= 10 AND r1 IS NOT NULL) AS as_shown,
           sum(gain / log2(liked + 1)) FILTER (liked <= 10 AND r3 IS NOT NULL) AS as_liked,
           sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS at_best
    FROM places GROUP BY ALL
)
SELECT imp_date, cid_title, coalesce(as_shown, 0) / at_best AS ndcg_operation,
       coalesce(as_liked, 0) / at_best AS ndcg_recommendation
FROM worth WHERE at_best > 0
"""


def preference_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the title-based and franchise-based rankings for each preference name."""
    return agreement.compute_type_agreement(preference_ranks(spark, data_dir))


PREFERENCE_TYPE_AGREEMENT_SQL = f"""
WITH best AS (
    SELECT imp_date, prefer_name, spu,
           min(rank_num) FILTER (prefer_type = 'video_interest') AS video,
           min(rank_num) FILTER (prefer_type = 'ip_interest') AS ip
    FROM ({PREFERENCE_RANKS_SQL}) WHERE prefer_name IS NOT NULL AND spu IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, row_number() OVER (list ORDER BY video) - row_number() OVER (list ORDER BY ip) AS d
    FROM best WINDOW list AS (PARTITION BY imp_date, prefer_name, video + ip IS NULL)
)
SELECT imp_date, prefer_name, count(video) AS video_spus, count(ip) AS ip_spus,
       count(video + ip) AS n,
       sum(abs(d)) FILTER (video + ip IS NOT NULL) / nullif(n * n // 2, 0) AS footrule,
       arg_min(spu, video) = arg_min(spu, ip) AS same_leader
FROM gaps GROUP BY imp_date, prefer_name HAVING video_spus > 0 AND ip_spus > 0
"""
