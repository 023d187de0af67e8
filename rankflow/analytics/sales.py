"""Sales reports that span multiple days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import DAYS_PER_WEEK, add_days, day_number
from rankflow.operators.groups import Groups, get_top_n_per_group
from rankflow.operators.joins import union_by_name
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.operators.rankings import sales_sort_order
from rankflow.runtime import checkpoint_with_metric

_GRAND_TOTAL_LEVEL = 7


def get_best_sellers(daily_units: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` SPUs by sales per day and known title, without ranking the rest."""
    titled_sales = daily_units.where(F.col("cid_title").isNotNull())
    return get_top_n_per_group(
        titled_sales, LIST_KEYS, [sales_sort_order(), "spu"], size, "rank_num"
    )


def find_best_seller_streaks(daily_units: DataFrame, size: int = 3) -> DataFrame:
    """Find runs of consecutive days on which an SPU was among a title's ``size`` best sellers."""
    best_sellers = get_best_sellers(
        daily_units.where(F.col("tot_product_num") > 0), size
    )
    # Gaps and islands: the day number minus the row number is constant within a streak.
    row_num = F.row_number().over(
        Window.partitionBy("cid_title", "spu").orderBy("imp_date")
    )
    return (
        best_sellers.withColumn("run", day_number(F.col("imp_date")) - row_num)
        .groupBy("cid_title", "spu", "run")
        .agg(
            F.min("imp_date").alias("first_date"),
            F.max("imp_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("tot_product_num").alias("units"),
            F.min("rank_num").alias("best_rank"),
        )
        .drop("run")
    )


def compute_trailing_sales_ranks(
    daily_units: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """For each day with sales, rank each title's SPUs by units over the trailing ``window_days``."""
    sales, report_days = checkpoint_with_metric(daily_units, F.collect_set("imp_date"))
    trailing_sales = (
        sales.where(F.col("cid_title").isNotNull())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .withColumn("imp_date", add_days(F.col("imp_date"), F.col("age")))
        .where(F.col("imp_date").isin(report_days))
        .groupBy(*ENTRY_KEYS)
        .agg(F.count("*").alias("sale_days"), F.sum("tot_product_num").alias("units"))
    )
    sort_order = [F.col("units").desc_nulls_last(), "spu"]
    return Groups.of(trailing_sales, LIST_KEYS).numbered("rank_num", sort_order).rows


def build_sales_cube(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate units and distinct orders by every combination of day, title and SPU.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: day (4), title (2) and SPU (1).
    """
    # An all-null row guarantees a grand total on empty input without affecting any sum or count.
    null_row = enriched_orders.sparkSession.range(1, numPartitions=1)
    return (
        union_by_name(enriched_orders, null_row)
        .cube(*ENTRY_KEYS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("product_num").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .where((F.col("order_count") > 0) | (F.col("level") == _GRAND_TOTAL_LEVEL))
        .select("level", *ENTRY_KEYS, "units", "order_count")
    )
