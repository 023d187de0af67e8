"""Candidate generation for set similarity joins, using prefix filtering to avoid a cross join.

With each set's tokens ordered from rare to common, two sets can meet a Jaccard threshold only if
their prefixes share a token. Frequent tokens sort last and are excluded from the join. There are
no false negatives. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups
from rankflow.operators.joins import join_aggregate, salted_join
from rankflow.runtime import checkpoint


def order_tokens(tokens: DataFrame) -> DataFrame:
    """Order each set's tokens from rare to common, given distinct (id, token) rows.

    Adds the set's ``size`` and ``left``, the number of remaining tokens including the current one.
    """
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    token_sets = Groups.of(join_aggregate(tokens, frequencies, "token"), ["id"])
    ordered_sets = token_sets.numbered(
        "left", [F.col("frequency").desc(), "token"]
    ).with_totals(size=F.lit(1))
    return checkpoint(ordered_sets.rows)


def generate_candidate_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Return candidate id pairs as (smaller, larger), by set size.

    ``tokens`` is the output of `order_tokens`. Sets of equal size can appear on either side.
    """
    # Sets of sizes a and b are similar if their overlap is at least this fraction of a + b.
    overlap_ratio = threshold / (1 + threshold)
    smaller_prefixes = _get_prefix_tokens(tokens, "smaller", 2 * overlap_ratio)
    larger_prefixes = _get_prefix_tokens(tokens, "larger", threshold)
    min_overlap = overlap_ratio * (F.col("smaller_size") + F.col("larger_size"))
    return (
        salted_join(smaller_prefixes, larger_prefixes, "token")
        .where(F.col("smaller_size") <= F.col("larger_size"))
        .where(_meets_threshold(F.least("smaller_left", "larger_left"), min_overlap))
        .where(F.col("smaller") != F.col("larger"))
        .select("smaller", "larger")
        .distinct()
    )


def _get_prefix_tokens(
    tokens: DataFrame, side: str, min_overlap_ratio: float
) -> DataFrame:
    """Return the prefix tokens: those that could be the first token shared with a similar set."""
    in_prefix = _meets_threshold(F.col("left"), min_overlap_ratio * F.col("size"))
    return tokens.where(in_prefix & (F.col("frequency") > 1)).select(
        "token",
        F.col("id").alias(side),
        F.col("size").alias(f"{side}_size"),
        F.col("left").alias(f"{side}_left"),
    )


def _meets_threshold(count: Column, threshold: Column) -> Column:
    # Floating-point error can push an integer threshold slightly above its exact value.
    return count >= threshold - 1e-6
