"""Find titles that display mostly the same SPUs, so one's ranking can be a proxy for the other's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators import impressions
from rankflow.operators.joins import join_aggregate, salted_join
from rankflow.operators.similarity import generate_candidate_pairs, order_tokens
from rankflow.runtime import checkpoint
from rankflow.sources.tables import Sources


def get_assortments(sources: Sources) -> DataFrame:
    """Return the distinct (cid_title, spu) pairs that were displayed on any day."""
    card_impressions = impressions.get_card_impressions(sources.app_actions).select(
        *impressions.DISPLAY_KEYS
    )
    enriched = impressions.attach_entry_weights(card_impressions.distinct(), sources)
    return enriched.select("cid_title", "spu").distinct()


def find_similar_titles(assortments: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all title pairs whose `get_assortments` sets have at least the given Jaccard similarity.

    Identical assortments are compared only once, using the minimum title as their representative.
    """
    members = checkpoint(assortments).dropna().toDF("id", "token")
    # Identify each set by its size and an order-independent 128-bit hash of its SPUs.
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "token")) for seed in (1, 2))
    fingerprints = members.groupBy(F.col("id").alias("title")).agg(
        F.count("*").alias("size"), F.array(*digests).alias("digest")
    )
    representatives = fingerprints.groupBy("size", "digest").agg(
        F.min("title").alias("id")
    )
    titles = checkpoint(
        join_aggregate(fingerprints, representatives, ["size", "digest"]).drop("digest")
    )
    distinct_sets = titles.where(F.col("id") == F.col("title"))

    tokens = order_tokens(members.join(distinct_sets, "id", "left_semi"))
    self_pairs = distinct_sets.selectExpr(
        "id AS smaller", "id AS larger", "size AS shared"
    )
    overlaps = _count_shared_tokens(generate_candidate_pairs(tokens, threshold), tokens)
    pairs = overlaps.unionByName(self_pairs.withColumn("sizes", 2 * F.col("shared")))
    jaccard = F.col("shared") / (F.col("sizes") - F.col("shared"))
    similar_pairs = pairs.withColumn("jaccard", jaccard).where(
        F.col("jaccard") >= threshold
    )

    def select_titles(join_key: str, struct_alias: str) -> DataFrame:
        return titles.select(
            F.col("id").alias(join_key), F.struct("size", "title").alias(struct_alias)
        )

    with_smaller_titles = salted_join(
        select_titles("smaller", "one"), checkpoint(similar_pairs), "smaller"
    )
    return (
        salted_join(
            checkpoint(with_smaller_titles), select_titles("larger", "other"), "larger"
        )
        # Pairs of equal-sized sets appear in both orders, so keep only one.
        .where(F.col("one") < F.col("other")).select(
            F.least("one.title", "other.title").alias("title_a"),
            F.greatest("one.title", "other.title").alias("title_b"),
            "shared",
            "jaccard",
        )
    )


def _count_shared_tokens(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count shared tokens using joins, as a popular title's set may not fit in a single row."""

    def select_tokens(side: str) -> DataFrame:
        return tokens.select(
            F.col("id").alias(side), "token", F.col("size").alias(f"{side}_size")
        )

    total_size = (F.col("smaller_size") + F.col("larger_size")).alias("sizes")
    return (
        pairs.join(select_tokens("smaller"), "smaller")
        .join(select_tokens("larger"), ["larger", "token"])
        .groupBy("smaller", "larger", total_size)
        .agg(F.count("*").alias("shared"))
    )
