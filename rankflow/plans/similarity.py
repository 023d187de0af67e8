"""Grouping and similarity matching for SPUs, content titles and product titles."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.analytics import mapping
from rankflow.analytics.similar_titles import get_assortments, find_similar_titles
from rankflow.plans.inputs import IMPRESSIONS_ENRICHED_SQL
from rankflow.sources.tables import Sources


def spu_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of SPUs linked by shared product titles."""
    return mapping.find_spu_components(Sources.from_folder(spark, data_dir).spu_map)


SPU_FAMILIES_SQL = """
WITH RECURSIVE reached(spu, other) AS (
    SELECT spu_title, spu_title FROM spu_map WHERE spu_title IS NOT NULL
    UNION SELECT spu, b.spu_title
          FROM reached JOIN spu_map a ON a.spu_title = other JOIN spu_map b USING (product_title)
)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT spu, min(other) AS family FROM reached GROUP BY spu)
"""


def titles_with_similar_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs whose sets of displayed SPUs have a Jaccard similarity of at least 0.5."""
    return find_similar_titles(
        get_assortments(Sources.from_folder(spark, data_dir)), threshold=0.5
    )


SIMILAR_TITLES_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cid_title) AS size
    FROM (SELECT DISTINCT cid_title, spu FROM ({IMPRESSIONS_ENRICHED_SQL}))
)
SELECT a.cid_title AS title_a, b.cid_title AS title_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b ON a.spu = b.spu AND a.cid_title < b.cid_title
GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.5
"""


def mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an SPU for each unmapped product title, based on the most similar mapped title."""
    return mapping.suggest_spus(Sources.from_folder(spark, data_dir), threshold=0.5)


# Exact best matches. The suggestions are approximate: they may miss some or break ties differently.
BEST_TITLE_MATCHES_SQL = """
WITH titles AS (
    SELECT product_title, min(spu_title) AS spu_title,
           translate(product_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ \t\n\N{IDEOGRAPHIC SPACE}',
                     'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (SELECT product_title, spu_title FROM spu_map WHERE spu_title IS NOT NULL
          UNION SELECT title, NULL FROM goods_snapshots
          UNION SELECT product_title, NULL FROM trade_orders)
    GROUP BY product_title
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY product_title) AS size
    FROM (SELECT DISTINCT product_title, spu_title,
                 substr(plain, unnest(generate_series(1, length(plain) - 2)), 3) AS gram
          FROM titles)
), pairs AS (
    SELECT a.product_title, b.product_title AS matched_title, b.spu_title,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM grams a JOIN grams b USING (gram) WHERE a.spu_title IS NULL AND b.spu_title IS NOT NULL
    GROUP BY 1, 2, 3, a.size, b.size
)
FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY product_title ORDER BY similarity DESC, matched_title) = 1
"""
