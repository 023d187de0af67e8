"""Daily snapshots of the content and goods catalogs, and the SPU mapping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.calendar import day_of_hour
from rankflow.operators.groups import repartition_by_keys, estimate_num_partitions
from rankflow.sources.tables import Sources


def get_daily_content(sources: Sources) -> DataFrame:
    """Return (imp_date, cid, cid_title) from each day's closing snapshot, keeping duplicates."""
    return sources.closing_snapshots.select(
        day_of_hour(F.col("imp_hour")).alias("imp_date"),
        "cid",
        F.col("b_title").alias("cid_title"),
    )


def get_daily_goods(goods_snapshots: DataFrame) -> DataFrame:
    """Return (imp_date, goods_id, product_title) for goods with a title, keeping duplicates."""
    return goods_snapshots.where(F.col("title").isNotNull()).select(
        "imp_date", "goods_id", F.col("title").alias("product_title")
    )


def select_mapping_columns(spu_map: DataFrame) -> DataFrame:
    """Select (spu_title, product_title) from the mapping, keeping duplicates."""
    return spu_map.select("spu_title", "product_title")


def deduplicate_mapping(spu_map: DataFrame) -> DataFrame:
    """Drop duplicate mapping rows. A product title mapped to two SPUs keeps both."""
    return select_mapping_columns(spu_map).distinct()


def resolve_mapping_conflicts(spu_map: DataFrame) -> DataFrame:
    """Keep exactly one SPU per mapped product title, choosing the minimum ``spu_title``."""
    mapping = select_mapping_columns(spu_map).dropna()
    return mapping.groupBy("product_title").agg(F.min("spu_title").alias("spu_title"))


def spu_or_title() -> Column:
    """Return the SPU after a join to the mapping, falling back to the product title if unmapped."""
    return F.coalesce("spu_title", "product_title")


def map_goods_to_spus(goods_snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``spu`` to each day's titled goods, producing one row per matching mapping row."""
    mapped = get_daily_goods(goods_snapshots).join(mapping, "product_title", "left")
    return mapped.withColumn("spu", spu_or_title())


def deduplicate_with_counts(catalog: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in ``count_col``.

    Weighting sums by this count is equivalent to joining every duplicate, but avoids join fan-out.
    """
    return catalog.groupBy(*catalog.columns).agg(F.count("*").alias(count_col))


def deduplicate_for_join(
    catalog: DataFrame, join_keys: Sequence[str], count_col: str, num_rows: int
) -> DataFrame:
    """Run `deduplicate_with_counts` in the shuffle that a join on ``join_keys`` needs anyway.

    ``num_rows`` is the approximate row count. A large catalog is split into partitions that fit in
    a task and hinted for a shuffle hash join. The other side is then streamed without sorting or
    buffering, regardless of its size.
    """
    deduplicated = deduplicate_with_counts(
        repartition_by_keys(catalog, join_keys, num_rows), count_col
    )
    return (
        deduplicated.hint("shuffle_hash")
        if estimate_num_partitions(catalog.sparkSession, num_rows) > 1
        else deduplicated
    )


def get_content_counts(sources: Sources) -> DataFrame:
    """Deduplicate `get_daily_content` for a join on day and cid, with row counts in ``titlings``."""
    content = get_daily_content(sources)
    return deduplicate_for_join(
        content, ["imp_date", "cid"], "titlings", content.count()
    )


def multiplicity_or_one(count_col: str) -> Column:
    """Return the occurrence count after a left join, defaulting to 1 for unmatched rows."""
    return F.coalesce(count_col, F.lit(1))
