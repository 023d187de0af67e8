"""Recommend new SPUs for each title based on sales under related titles.

An SPU's primary title (``host``) is the one under which it sold on the most days. Each title has its
own neighborhood (``circle``), and also joins that of the one other title whose primary SPUs it sells
most, e.g. a spin-off selling its franchise's merchandise. A global neighborhood contains all titles.
An SPU's grade in a neighborhood is the share of member titles that sell it, and each title uses the
maximum grade across its neighborhoods.

A title belongs to at most three neighborhoods, and its best candidates are at the top of their
rankings. The result is therefore exact without cross joining titles with titles or with all SPUs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups, get_top_n_per_group
from rankflow.operators.joins import join_aggregate
from rankflow.runtime import checkpoint

# Pseudo-count of titles without sales, added to shrink the grades of small neighborhoods.
_PRIOR_TITLES = 8


def recommend_spus(daily_units: DataFrame, size: int = 10) -> DataFrame:
    """For each title with sales, return the top ``size`` SPUs that sold only under other titles."""
    sales = daily_units.where(
        F.col("cid_title").isNotNull() & (F.col("tot_product_num") > 0)
    )
    sale_days = sales.groupBy("cid_title", "spu").agg(F.count("*").alias("days"))
    titles = Groups.of(sale_days, ["cid_title"])
    sold_spus = titles.rows
    memberships = checkpoint(_build_title_neighborhoods(sold_spus))

    neighborhood_sizes = memberships.groupBy("circle").agg(F.count("*").alias("titles"))
    seller_counts = (
        sold_spus.join(memberships, "cid_title").groupBy("circle", "spu").count()
    )
    grade = F.col("count") / (F.col("titles") + _PRIOR_TITLES)
    graded = join_aggregate(seller_counts, neighborhood_sizes, "circle").select(
        "circle", "spu", grade.alias("grade")
    )
    order_by = [F.col("grade").desc(), "spu"]
    neighborhood_ranks = Groups.of(graded, ["circle"]).numbered("place", order_by).rows

    # A title that already sells k SPUs only needs the top size + k ranks as candidates.
    # Its first SPU generates ranks 1..size + 1, and each remaining SPU generates one more.
    max_rank = F.col("number") + size
    candidate_ranks = F.sequence(
        F.when(F.col("number") == 1, 1).otherwise(max_rank), max_rank
    )
    candidates = (
        titles.numbered("number", ["spu"])
        .rows.select("cid_title", F.explode(candidate_ranks).alias("place"))
        .join(memberships, "cid_title")
        .join(neighborhood_ranks, ["circle", "place"])
        .groupBy("cid_title", "spu")
        .agg(F.max("grade").alias("grade"))
        .join(sold_spus, ["cid_title", "spu"], "left_anti")
    )
    recommendations = get_top_n_per_group(
        candidates, ["cid_title"], order_by, size, "rank_num"
    )
    return recommendations.select("cid_title", "rank_num", "spu", "grade")


def _build_title_neighborhoods(sold_spus: DataFrame) -> DataFrame:
    """Return all (cid_title, circle) memberships. The global neighborhood has a null ``host``."""
    primary_titles = sold_spus.groupBy("spu").agg(
        F.min_by("cid_title", F.struct(-F.col("days"), "cid_title")).alias("host"),
        F.count("*").alias("sellers"),
    )
    popularity = primary_titles.groupBy("host").agg(
        F.sum("sellers").alias("range_size")
    )
    overlap_counts = (
        join_aggregate(sold_spus, primary_titles, "spu")
        .where(F.col("host") != F.col("cid_title"))
        .groupBy("cid_title", "host")
        .count()
    )
    # Normalize by popularity: SPUs that sell everywhere are a weak signal of title similarity.
    affinity = F.col("count") / F.sqrt("range_size")
    nearest_neighbors = (
        join_aggregate(overlap_counts, popularity, "host")
        .groupBy("cid_title")
        .agg(F.min_by("host", F.struct(-affinity, "host")).alias("host"))
    )
    neighborhood_ids = F.array_distinct(F.array("cid_title", "host", F.lit(None)))
    return (
        sold_spus.select("cid_title")
        .distinct()
        .join(nearest_neighbors, "cid_title", "left")
        .select("cid_title", F.explode(neighborhood_ids).alias("host"))
        .select("cid_title", F.struct("host").alias("circle"))
    )
