"""SPU mapping maintenance: find SPUs to merge and suggest SPUs for unmapped product titles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators import catalogs
from rankflow.operators.components import find_connected_components
from rankflow.operators.joins import join_aggregate, union_by_name
from rankflow.operators.nearest import find_nearest_sets
from rankflow.runtime import checkpoint
from rankflow.sources.tables import Sources

_IGNORED_CHARACTERS = " \t\n\N{IDEOGRAPHIC SPACE}"


def find_spu_components(spu_map: DataFrame) -> DataFrame:
    """Link SPUs by shared product title and label each with its component's minimum SPU and size."""
    mappings = catalogs.select_mapping_columns(spu_map).withColumnRenamed(
        "spu_title", "node"
    )
    # Linking a title's SPUs to its minimum SPU connects them without an edge for every pair.
    min_spus = catalogs.resolve_mapping_conflicts(spu_map).withColumnRenamed(
        "spu_title", "parent"
    )
    edges = join_aggregate(mappings, min_spus, "product_title").where(
        F.col("node") != F.col("parent")
    )
    members = (
        mappings.select("node")
        .dropna()
        .distinct()
        .join(find_connected_components(edges), "node", "left")
        .select(F.col("node").alias("spu"), F.coalesce("root", "node").alias("family"))
    )
    sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return join_aggregate(members, sizes, "family").select(
        "spu", "family", "family_size"
    )


def extract_trigrams(title: Column) -> Column:
    """Return the distinct code point trigrams, ignoring whitespace and ASCII case."""
    normalized = F.translate(
        title, ascii_uppercase + _IGNORED_CHARACTERS, ascii_lowercase
    )
    trigrams = F.regexp_extract_all(normalized, F.lit("(?s)(?=(...))."), 1)
    return F.sort_array(F.array_distinct(trigrams))


def suggest_spus(sources: Sources, threshold: float = 0.5) -> DataFrame:
    """Find the most similar mapped title and its SPU for each unmapped product title.

    Similarity is the exact Jaccard index over `extract_trigrams` and must be at least ``threshold``.
    The search misses a title's best match with a probability of at most 2%.
    """
    used_titles = union_by_name(
        catalogs.get_daily_goods(sources.goods_snapshots).select("product_title"),
        sources.trade_orders.select("product_title"),
    )
    titles = checkpoint(
        used_titles.distinct()
        .join(
            catalogs.resolve_mapping_conflicts(sources.spu_map), "product_title", "full"
        )
        .withColumn("tokens", extract_trigrams(F.col("product_title")))
    ).where(F.size("tokens") > 0)
    unmapped = titles.where("spu_title IS NULL")
    mapped = titles.where("spu_title IS NOT NULL")
    # Compare each distinct trigram set only once, using its minimum title as the representative.
    queries, candidates = (
        df.groupBy("tokens").agg(F.min("product_title").alias("id"))
        for df in (unmapped, mapped)
    )
    spu_lookup = mapped.select(F.col("product_title").alias("match"), "spu_title")
    matches = (
        find_nearest_sets(queries, candidates, threshold)
        .join(spu_lookup, "match")
        .join(queries, "id")
    )
    return (
        unmapped.drop("spu_title")
        .join(matches, "tokens")
        .select(
            "product_title",
            F.col("match").alias("matched_title"),
            "spu_title",
            "similarity",
        )
    )
