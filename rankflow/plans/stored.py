"""The daily jobs and the reports on their tables, each run against a new, empty database."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankflow.days import ALL_DAYS
from rankflow.jobs import daily, reports
from rankflow.jobs.recommended_lists import store_recommended_lists
from rankflow.operators.keys import PREFERENCE_LIST_KEYS
from rankflow.plans.ranks import (
    MERGED_RANKS_SQL,
    POSITION_RANKS_SQL,
    PREFERENCE_RANKS_SQL,
    RANK_COLLECTION_SQL,
    SALES_RANKS_SQL,
    rank_collection,
)
from rankflow.plans.report_scope import IN_REPORT_SQL, REPORT_MONTH, REPORT_TITLE
from rankflow.runtime import scratch_path
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import RANK_COLLECTION, SALES_RANK
from rankflow.storage.warehouse import Warehouse

RUN_DAY = 20211111

MEAN_RANKS_STATEMENT = """
SELECT spu, count(DISTINCT imp_date), avg(r1_operation), avg(r2_product_num), avg(r3_recommendation)
FROM IDENTIFIER(:table)
WHERE imp_date BETWEEN :first_day AND :last_day AND cid_title = :title
  AND coalesce(r1_operation, r2_product_num) IS NOT NULL
GROUP BY spu
"""

LIST_SIZES_STATEMENT = """
SELECT imp_date, prefer_type, prefer_name, count(DISTINCT spu) FROM IDENTIFIER(:table) GROUP BY ALL
"""


def position_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the position ranks for all days and read them back."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.store_position_ranks(sources, Warehouse.scratch(spark), ALL_DAYS)


def sales_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales ranks for all days and read them back."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.store_sales_ranks(sources, Warehouse.scratch(spark), ALL_DAYS)


def preference_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preference ranks for all days and read them back."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.store_preference_ranks(sources, Warehouse.scratch(spark), ALL_DAYS)


def rank_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three rank tables and their collection for all days, and read the collection."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.store_all_ranks(sources, Warehouse.scratch(spark), ALL_DAYS)


def sales_ranks_after_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sales rank table after rerunning the job for one day."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    daily.store_sales_ranks(sources, warehouse, ALL_DAYS)
    daily.store_sales_ranks(sources, warehouse, RUN_DAY)
    return warehouse.read(SALES_RANK)


def _create_warehouse_with_collection(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    daily.rebuild_rank_collection(
        Sources.from_folder(spark, data_dir), warehouse, REPORT_MONTH
    )
    return warehouse


def rebuilt_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the collection for all days, bypassing the three rank tables, and read it back."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.rebuild_rank_collection(sources, Warehouse.scratch(spark), ALL_DAYS)


def rank_disagreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one title's three daily rank distances for the month from the stored collection."""
    warehouse = _create_warehouse_with_collection(spark, data_dir)
    return reports.disagreement_report(
        warehouse, REPORT_MONTH.first, REPORT_MONTH.last, REPORT_TITLE
    )


def mean_ranks_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one title's mean ranks per SPU with an ad hoc SQL query on the stored collection."""
    table_name = _create_warehouse_with_collection(spark, data_dir).open(
        RANK_COLLECTION
    )
    params = {
        "first_day": REPORT_MONTH.first,
        "last_day": REPORT_MONTH.last,
        "title": REPORT_TITLE,
    }
    columns = ["spu", "days", "mean_r1", "mean_r2", "mean_r3"]
    return reports.query_table(spark, table_name, MEAN_RANKS_STATEMENT, params, columns)


MEAN_RANKS_SQL = f"""
SELECT spu, count(DISTINCT imp_date) AS days, avg(r1_operation) AS mean_r1,
       avg(r2_product_num) AS mean_r2, avg(r3_recommendation) AS mean_r3
FROM ({RANK_COLLECTION_SQL})
WHERE {IN_REPORT_SQL} AND coalesce(r1_operation, r2_product_num) IS NOT NULL GROUP BY spu
"""


def list_sizes_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct SPUs per preference list with a SQL query on a temp view of the source."""
    view_name = f"grades_{uuid.uuid4().hex}"
    Sources.from_folder(spark, data_dir).preference_grades.createTempView(view_name)
    try:
        columns = [*PREFERENCE_LIST_KEYS, "spus"]
        return reports.query_table(spark, view_name, LIST_SIZES_STATEMENT, {}, columns)
    finally:
        spark.catalog.dropTempView(view_name)


LIST_SIZES_SQL = """
SELECT imp_date, prefer_type, prefer_name, count(DISTINCT spu) AS spus
FROM preference_grades GROUP BY ALL
"""


def published_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rank collection in sorted order with line numbers, and return the result."""
    output_dir = scratch_path(spark, "published")
    return reports.export_collection(rank_collection(spark, data_dir), output_dir)


PUBLISHED_COLLECTION_SQL = f"""
SELECT row_number() OVER (
           ORDER BY imp_date, cid_title NULLS FIRST, r1_operation NULLS FIRST, spu NULLS FIRST,
                    r2_product_num NULLS FIRST, r3_recommendation NULLS FIRST) AS line_no, *
FROM ({RANK_COLLECTION_SQL})
"""

STORED_ENTRIES_SQL = f"""
SELECT 'position' AS table_name, imp_date, cid_title AS title, spu, rank_num
FROM ({POSITION_RANKS_SQL})
UNION ALL SELECT 'sales', imp_date, cid_title, spu, rank_num FROM ({SALES_RANKS_SQL})
UNION ALL SELECT 'preference', imp_date, prefer_name, spu, rank_num FROM ({PREFERENCE_RANKS_SQL})
UNION ALL SELECT 'collection', imp_date, cid_title, spu,
                 list_sum([r1_operation, r2_product_num, r3_recommendation])
          FROM ({RANK_COLLECTION_SQL})
"""


def daily_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs for one day and return a manifest of their output."""
    sources = Sources.from_folder(spark, data_dir)
    return daily.run_day(sources, Warehouse.scratch(spark), str(RUN_DAY))


DAILY_RUN_MANIFEST_SQL = f"""
SELECT table_name, imp_date, title, count(*) AS row_count, count(DISTINCT spu) AS spus,
       sum(rank_num)::BIGINT AS rank_sum
FROM ({STORED_ENTRIES_SQL}) WHERE imp_date = {RUN_DAY} GROUP BY ALL
"""


def published_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommended goods lists for all days and read them back."""
    sources = Sources.from_folder(spark, data_dir)
    return store_recommended_lists(sources, Warehouse.scratch(spark), ALL_DAYS)


RECOMMENDED_LISTS_SQL = f"""
WITH goods AS (
    SELECT imp_date, goods_id, coalesce(spu_title, title) AS spu
    FROM goods_snapshots LEFT JOIN spu_map ON product_title = title WHERE goods_id IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY
                  r3_recommendation NULLS LAST, r1_operation NULLS LAST,
                  r2_product_num NULLS LAST, spu) AS place
    FROM ({MERGED_RANKS_SQL})
), offered AS (
    FROM placed JOIN goods USING (imp_date, spu)
    QUALIFY row_number() OVER (PARTITION BY imp_date, cid_title, goods_id ORDER BY place) = 1
)
SELECT imp_date, cid_title, goods_id,
       row_number() OVER (PARTITION BY imp_date, cid_title
                          ORDER BY place, goods_id) - 1 AS item_idx,
       spu, CASE WHEN r3_recommendation > 0 THEN 'recommendation'
                 WHEN r1_operation > 0 THEN 'operation' ELSE 'sales' END AS basis,
       r1_operation IS NULL AS is_new
FROM offered
"""
