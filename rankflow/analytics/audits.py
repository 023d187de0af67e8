"""Source data quality checks, and audits of rows that the ranking jobs drop, split or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.calendar import day_of_hour
from rankflow.operators import catalogs, impressions, orders
from rankflow.operators.joins import join_aggregate, union_by_name
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.operators.rankings import is_ranked_grade
from rankflow.sources.tables import Sources


def _outer_join_counts(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Combine count tables into one row per key found in any of them, filling nulls with 0."""
    combined = union_by_name(*count_dfs)
    sums = [F.sum(name).alias(name) for name in combined.columns if name != key]
    return combined.groupBy(key).agg(*sums).fillna(0)


def _count_rows_and_duplicate_keys(
    snapshots: DataFrame, key: str, rows_alias: str, duplicates_alias: str
) -> DataFrame:
    is_duplicate = F.col(key).isNotNull() & (F.col("count") > 1)
    key_counts = snapshots.groupBy("imp_date", key).count()
    return key_counts.groupBy("imp_date").agg(
        F.sum("count").alias(rows_alias),
        F.count_if(is_duplicate).alias(duplicates_alias),
    )


def check_source_readiness(sources: Sources) -> DataFrame:
    """Report daily row counts for each source and duplicate key counts for the snapshots.

    A day is ``ready`` to be ranked once all five dated sources have data.
    """
    hourly_counts = sources.app_actions.groupBy("imp_hour").count()
    action_counts = hourly_counts.groupBy(
        day_of_hour(F.col("imp_hour")).alias("imp_date")
    ).agg(F.sum("count").alias("action_rows"), F.count("*").alias("action_hours"))
    content = catalogs.get_daily_content(sources)
    grades = sources.preference_grades
    # Include days whose only data is a content snapshot from before the closing hour.
    snapshot_dates = sources.content_snapshots.select(
        day_of_hour(F.col("imp_hour")).alias("imp_date")
    )
    counts = _outer_join_counts(
        "imp_date",
        action_counts,
        snapshot_dates,
        _count_rows_and_duplicate_keys(content, "cid", "content_rows", "repeated_cids"),
        _count_rows_and_duplicate_keys(
            sources.goods_snapshots, "goods_id", "goods_rows", "repeated_goods"
        ),
        sources.trade_orders.groupBy("imp_date").agg(F.count("*").alias("order_rows")),
        grades.groupBy("imp_date").agg(
            F.count_if(is_ranked_grade()).alias("grade_rows")
        ),
    )
    min_rows = F.least(
        "action_rows", "content_rows", "goods_rows", "order_rows", "grade_rows"
    )
    return counts.withColumn("ready", min_rows > 0)


def audit_impressions(sources: Sources) -> DataFrame:
    """Count daily card impressions by first failed check, before and after enrichment."""
    slot_defect = F.when(F.col("item_idx").isNull(), "no_slot").when(
        F.col("slot").isNull(), "bad_slot"
    )
    impression_counts = (
        impressions.get_card_impressions(sources.app_actions)
        .groupBy(*impressions.DISPLAY_KEYS, slot_defect.alias("slot_defect"))
        .agg(F.count("*").alias("impressions"))
    )
    mapping_counts = sources.spu_map.groupBy("product_title").agg(
        F.count("*").alias("filings"), F.count("spu_title").alias("spus")
    )
    listings = catalogs.deduplicate_with_counts(
        catalogs.get_daily_goods(sources.goods_snapshots), "copies"
    )
    goods = (
        join_aggregate(listings, mapping_counts, "product_title")
        .groupBy("imp_date", "goods_id")
        .agg(
            F.sum(F.col("copies") * catalogs.multiplicity_or_one("filings")).alias(
                "goods_matches"
            ),
            F.count_if(F.col("spus") > 0).alias("mapped_titles"),
        )
    )
    content = (
        catalogs.get_daily_content(sources)
        .groupBy("imp_date", "cid")
        .agg(
            F.count("*").alias("content_matches"), F.count("cid_title").alias("titles")
        )
    )
    joined = join_aggregate(
        join_aggregate(impression_counts, goods, ["imp_date", "goods_id"]),
        content,
        ["imp_date", "cid"],
    )
    outcome = (
        F.when(F.col("goods_matches").isNull(), "no_goods")
        .when(F.col("cid").isNull(), "no_cid")
        .when(F.coalesce("titles", F.lit(0)) == 0, "no_title")
        .when(F.col("slot_defect").isNotNull(), F.col("slot_defect"))
        .when(F.col("mapped_titles") == 0, "unmapped")
        .otherwise("clean")
    )
    fanout = F.coalesce("goods_matches", F.lit(0)) * catalogs.multiplicity_or_one(
        "content_matches"
    )
    return joined.groupBy("imp_date", outcome.alias("outcome")).agg(
        F.sum("impressions").alias("impressions"),
        F.sum(F.col("impressions") * fanout).alias("enriched_rows"),
    )


def reconcile_sales(sources: Sources) -> DataFrame:
    """Reconcile daily ordered and ranked units, reporting exclusions by cause and any surplus."""
    causes = ("unflagged", "bad_time", "other_day", "no_product", "counted")
    cause = (
        F.when(~orders.is_payment_record(), "unflagged")
        .when(~orders.has_pay_time(), "bad_time")
        .when(~orders.is_same_day_payment(), "other_day")
        .when(F.col("product_title").isNull(), "no_product")
        .otherwise("counted")
    )
    unit_sums = [
        F.sum(F.when(F.col("cause") == name, F.col("product_num"))).alias(
            f"{name}_units"
        )
        for name in causes
    ]
    ordered_units = (
        sources.trade_orders.withColumn("cause", cause)
        .groupBy("imp_date")
        .agg(*unit_sums)
    )
    ranked_units = (
        orders.compute_daily_units(sources)
        .groupBy("imp_date")
        .agg(F.sum("tot_product_num").alias("ranked_units"))
    )
    surplus = F.col("ranked_units") - F.col("counted_units")
    return _outer_join_counts("imp_date", ordered_units, ranked_units).withColumn(
        "surplus_units", surplus
    )


def audit_mapping(sources: Sources) -> DataFrame:
    """Report mapping and usage counts per product title, with an actionable ``status``."""
    mapping_counts = sources.spu_map.groupBy("product_title").agg(
        F.count("*").alias("map_rows"), F.count_distinct("spu_title").alias("spus")
    )
    listing_counts = (
        catalogs.get_daily_goods(sources.goods_snapshots)
        .groupBy("product_title")
        .agg(
            F.count_distinct("goods_id").alias("goods"), F.count("*").alias("listings")
        )
    )
    order_counts = sources.trade_orders.groupBy("product_title").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    status = (
        F.when(F.col("listings") + F.col("order_count") == 0, "unused")
        .when(F.col("spus") == 0, "unmapped")
        .when(F.col("spus") > 1, "ambiguous")
        .when(F.col("map_rows") > 1, "repeated")
        .otherwise("ok")
    )
    titles = _outer_join_counts(
        "product_title", mapping_counts, listing_counts, order_counts
    )
    return (
        titles.dropna(subset="product_title")
        .withColumn("status", status)
        .drop("listings")
    )


def audit_collection(collection: DataFrame) -> DataFrame:
    """Report how many SPUs per list the collection overcounts by splitting or duplicating them."""
    spu_counts = (
        collection.dropna(subset=ENTRY_KEYS)
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.count(F.coalesce("r1_operation", "r2_product_num")).alias("compared"),
            F.count("r1_operation").alias("displayed"),
            F.count("r2_product_num").alias("sold"),
            F.count("r3_recommendation").alias("graded"),
        )
    )
    is_split = (F.col("displayed") == 0) & (F.col("sold") > 0) & (F.col("graded") > 0)
    return spu_counts.groupBy(*LIST_KEYS).agg(
        F.sum("rows").alias("collection_rows"),
        F.count("*").alias("spus"),
        F.sum("compared").alias("compared_rows"),
        F.count_if(F.col("compared") > 0).alias("compared_spus"),
        F.count_if(is_split).alias("split_spus"),
        F.count_if(F.col("displayed") > 1).alias("multiplied_spus"),
    )
