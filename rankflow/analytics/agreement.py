"""How well the rankings of one day and title agree, by measures other than the filled footrule.

``merged`` is the result of `merge_ranks`, with one row per day, title and SPU.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.distances import explode_rank_pairs, footrule, spearman_rho
from rankflow.operators.comparison import unpivot_ranks, rerank_common_spus
from rankflow.operators.groups import Groups, get_top_n_per_group
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS, RANK_COLUMNS
from rankflow.operators.rankings import FRANCHISE_PREFERENCE, TITLE_PREFERENCE


def _get_rank_column_aliases() -> dict[str, Column]:
    return {name: F.col(column) for name, column in RANK_COLUMNS.items()}


def _get_top_k_spus(
    merged: Groups, keep: Sequence[str], ranks: Mapping[str, Column], depth: int
) -> Groups:
    """(``keep``..., ranking, place) for the first ``depth`` SPUs by each of the named ranks."""

    def first(rows: DataFrame) -> DataFrame:
        ranked = unpivot_ranks(rows, keep, ranks)
        return get_top_n_per_group(
            ranked, [*LIST_KEYS, "ranking"], ["rank", "spu"], depth, "place"
        )

    return merged.transform(first)


def compute_rank_coverage(merged: Groups) -> DataFrame:
    """Per list, how many SPUs have exactly each combination of the three ranks."""
    held = [
        F.when(rank.isNotNull(), name)
        for name, rank in _get_rank_column_aliases().items()
    ]
    partial = [
        "_".join(names) for size in (1, 2) for names in combinations(RANK_COLUMNS, size)
    ]
    return merged.with_columns(held=F.concat_ws("_", *held)).summarise(
        F.count("*").alias("spus"),
        *(
            F.count_if(F.col("held") == names).alias(f"only_{names}")
            for names in partial
        ),
        F.count_if(F.col("held") == "_".join(RANK_COLUMNS)).alias("all_three"),
    )


def compute_rank_correlations(merged: Groups) -> DataFrame:
    """Per list and pair of rankings, footrule and Spearman's rho over the SPUs that both have."""
    pairs = merged.with_columns(**_get_rank_column_aliases()).select(
        *ENTRY_KEYS, explode_rank_pairs()
    )
    return rerank_common_spus(pairs.dropna(), ["pair"]).summarise(
        F.count("*").alias("n"),
        footrule("first_place", "second_place").alias("footrule"),
        spearman_rho("first_place", "second_place").alias("rho"),
        within=["pair"],
    )


def compute_top_k_overlap(
    merged: Groups, depth: int = 10, persistence: float = 0.9
) -> DataFrame:
    """Per list and pair of rankings, how far their first ``depth`` SPUs are the same.

    ``weighted_overlap`` is the rank-biased overlap of Webber, Moffat and Zobel (2010), cut off at
    that depth: a reader goes on to the next place with the probability ``persistence``.
    """
    places = _get_top_k_spus(
        merged, ENTRY_KEYS, _get_rank_column_aliases(), depth
    ).summarise(
        *(
            F.min(F.when(F.col("ranking") == r, F.col("place"))).alias(r)
            for r in RANK_COLUMNS
        ),
        within=["spu"],
    )
    # A shared SPU counts at every depth from the later of its two places on.
    at_depth = [
        (1 - persistence) * persistence ** (d - 1) / d for d in range(1, depth + 1)
    ]
    from_depth = F.lit([sum(at_depth[start:]) for start in range(depth)])
    shared = F.col("first").isNotNull() & F.col("second").isNotNull()
    weight = F.element_at(from_depth, F.greatest("first", "second").cast("int"))
    return (
        places.select(*LIST_KEYS, explode_rank_pairs())
        .groupBy(*LIST_KEYS, "pair")
        .agg(
            F.least(F.count("first"), F.count("second")).alias("shorter"),
            F.count_if(shared).alias("shared"),
            F.count(F.coalesce("first", "second")).alias("either"),
            F.sum(F.when(shared, weight).otherwise(0.0)).alias("weighted_overlap"),
        )
        .where(F.col("shorter") > 0)
        .withColumn("jaccard", F.col("shared") / F.col("either"))
        .select(*LIST_KEYS, "pair", "shared", "jaccard", "weighted_overlap")
    )


def compute_sales_ndcg(merged: Groups, depth: int = 10) -> DataFrame:
    """Per list with sales, how high operators and recommender put the units sold (NDCG)."""
    gains = merged.with_columns(gain=F.greatest("units", F.lit(0)))
    orders = {
        "operation": F.col("r1_operation"),
        "recommendation": F.col("r3_recommendation"),
        "ideal": F.when(F.col("gain") > 0, -F.col("gain")),
    }
    discounted = F.col("gain") / F.log2(F.col("place") + 1)
    values = _get_top_k_spus(gains, [*ENTRY_KEYS, "gain"], orders, depth).summarise(
        *(
            F.sum(F.when(F.col("ranking") == o, discounted).otherwise(0.0)).alias(o)
            for o in orders
        )
    )
    return values.where(F.col("ideal") > 0).select(
        *LIST_KEYS,
        (F.col("operation") / F.col("ideal")).alias("ndcg_operation"),
        (F.col("recommendation") / F.col("ideal")).alias("ndcg_recommendation"),
    )


def compute_type_agreement(preference_ranks: DataFrame) -> DataFrame:
    """Per day and name graded both as a title and as a franchise, how the two rankings compare."""
    name = ["imp_date", "prefer_name"]

    def best(prefer_type: str) -> Column:
        return F.min(F.when(F.col("prefer_type") == prefer_type, F.col("rank_num")))

    ranks = (
        preference_ranks.dropna(subset=["prefer_name", "spu"])
        .groupBy(*name, "spu")
        .agg(
            best(TITLE_PREFERENCE).alias("first"),
            best(FRANCHISE_PREFERENCE).alias("second"),
        )
    )
    compared = rerank_common_spus(Groups.of(ranks, name)).summarise(
        F.count("first").alias("video_spus"),
        F.count("second").alias("ip_spus"),
        F.count("first_place").alias("n"),
        footrule("first_place", "second_place").alias("footrule"),
        (F.min_by("spu", "first") == F.min_by("spu", "second")).alias("same_leader"),
    )
    return compared.where(F.least("video_spus", "ip_spus") > 0)
