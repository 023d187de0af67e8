"""Table maintenance jobs: incremental upserts in batches, and content title history."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.days import Days
from rankflow.jobs import merges
from rankflow.sources.tables import Sources
from rankflow.storage.warehouse import Warehouse

MERGE_BATCHES = 3


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily order changes in batches and return the latest state of each order."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for batch in Days.found_in(sources.trade_orders).split(MERGE_BATCHES):
        merges.merge_order_changes(sources, warehouse, batch)
    return merges.read_current_orders(warehouse)


CURRENT_ORDERS_SQL = """
SELECT order_id, min(imp_date) OVER changes AS first_date, imp_date AS last_date,
       count(*) OVER changes AS change_days,
       order_status, product_title, product_num, cid, order_pay_time
FROM (SELECT DISTINCT * FROM trade_orders) WINDOW changes AS (PARTITION BY order_id)
QUALIFY imp_date = max(imp_date) OVER changes
"""


def current_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily goods snapshots in batches and return the current catalog."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for batch in Days.found_in(sources.goods_snapshots).split(MERGE_BATCHES):
        merges.merge_goods_snapshots(sources, warehouse, batch)
    return merges.read_current_goods(warehouse)


CURRENT_GOODS_SQL = """
SELECT goods_id, min(imp_date) AS first_date, max(imp_date) AS last_date,
       count(DISTINCT imp_date) AS days_listed,
       first(title ORDER BY imp_date DESC, title) FILTER (title IS NOT NULL) AS title,
       max(imp_date) = (SELECT max(imp_date) FROM goods_snapshots) AS listed
FROM goods_snapshots WHERE goods_id IS NOT NULL GROUP BY goods_id
"""


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 title history for each content ID and read it back."""
    sources = Sources.from_folder(spark, data_dir)
    return merges.store_title_history(sources, Warehouse.scratch(spark))


TITLE_HISTORY_SQL = """
WITH hours AS (
    SELECT imp_hour, lead(imp_hour) OVER (ORDER BY imp_hour) AS next_hour
    FROM (SELECT DISTINCT imp_hour FROM content_snapshots)
), titles AS (
    SELECT cid, imp_hour, next_hour, min(b_title) AS b_title
    FROM content_snapshots JOIN hours USING (imp_hour) WHERE cid IS NOT NULL GROUP BY ALL
), breaks AS (
    SELECT *, (lag(next_hour) OVER seen IS DISTINCT FROM imp_hour)
              OR (lag(b_title) OVER seen IS DISTINCT FROM b_title) AS begins
    FROM titles WINDOW seen AS (PARTITION BY cid ORDER BY imp_hour)
), runs AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY cid ORDER BY imp_hour) AS run FROM breaks
)
SELECT cid, min(imp_hour) AS valid_from, last(next_hour ORDER BY imp_hour) AS valid_to, b_title,
       count(*) AS snapshots
FROM runs GROUP BY cid, run, b_title
"""
