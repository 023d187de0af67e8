"""Aggregate the operator, sales and recommender rankings into a consensus per day and title."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import floor_div
from rankflow.models.kernels import compute_random_walk_scores
from rankflow.operators.comparison import unpivot_ranks
from rankflow.operators.filling import rank_nulls_last
from rankflow.operators.groups import Groups, get_max_group_rows
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS, RANK_COLUMNS
from rankflow.runtime import checkpoint

# Replaces null ranks so that they sort last and tie with each other.
_MISSING_RANK_SENTINEL = 1 << 52


def rank_by_median(merged: Groups) -> DataFrame:
    """Order each list by the median of its three ranks, with missing ranks placed last.

    The footrule distance to the three input rankings is at most twice the optimum (Fagin et al.,
    "Comparing and Aggregating Rankings with Ties", 2004), and usually within a few percent of it.
    The optimum requires solving an assignment problem per list, which can't be split across tasks.
    """
    rank_sum = F.col("r1") + F.col("r2") + F.col("r3")
    median = rank_sum - F.least(*RANK_COLUMNS) - F.greatest(*RANK_COLUMNS)
    return (
        rank_nulls_last(merged)
        .numbered("consensus_rank", [median, rank_sum, "spu"])
        .rows
    )


def rank_by_random_walk(
    merged: Groups, steps: int = 20, teleport_prob: float = 0.15
) -> DataFrame:
    """Order each list by its random walk probabilities after ``steps`` iterations.

    With probability ``teleport_prob``, the walk jumps to a random SPU. Otherwise it samples a
    ranking and an SPU, and moves there if that SPU outranks the current one; missing ranks come
    last. See Dwork et al., "Rank Aggregation Methods for the Web" (2001). An SPU's inflow is a
    cumulative sum over the SPUs it outranks, so no transition matrix is built.
    """
    ranks = (
        F.coalesce(column, F.lit(_MISSING_RANK_SENTINEL)).alias(r)
        for r, column in RANK_COLUMNS.items()
    )
    lists = merged.select(*ENTRY_KEYS, *ranks)
    short_scores = _compute_walk_scores_in_memory(lists.short, steps, teleport_prob)
    long_scores = (
        None
        if lists.long is None
        else _compute_walk_scores_distributed(lists, steps, teleport_prob)
    )
    scored = replace(lists, short=short_scores, long=long_scores)
    return scored.numbered("consensus_rank", [F.col("score").desc(), "spu"]).rows


def _compute_walk_scores_in_memory(
    short_lists: DataFrame, steps: int, teleport_prob: float
) -> DataFrame:
    """Run all iterations in one pandas UDF pass, for lists known to fit in a single task."""

    @F.pandas_udf("array<double>")
    def compute_scores(r1: pd.Series, r2: pd.Series, r3: pd.Series) -> pd.Series:
        result = [None] * len(r1)
        for same_length_indices in r1.groupby(r1.map(len)).indices.values():
            ranks = np.array(
                [ranking.iloc[same_length_indices].tolist() for ranking in (r1, r2, r3)]
            )
            for index, scores in zip(
                same_length_indices,
                compute_random_walk_scores(ranks, steps, teleport_prob),
            ):
                result[index] = scores
        return pd.Series(result)

    entries = F.sort_array(F.collect_list(F.struct("spu", *RANK_COLUMNS)))
    return (
        short_lists.groupBy(*LIST_KEYS)
        .agg(entries.alias("entries"))
        .withColumn("score", compute_scores("entries.r1", "entries.r2", "entries.r3"))
        .withColumn("spu", F.col("entries.spu"))
        .select(*LIST_KEYS, F.inline_outer(F.arrays_zip("spu", "score")))
    )


def _compute_walk_scores_distributed(
    lists: Groups, steps: int, teleport_prob: float
) -> DataFrame:
    """Score long lists iteratively, splitting each ranking into buckets of consecutive ranks."""
    bucket_size = get_max_group_rows(lists.long.sparkSession)
    known_rank_count = sum(
        (F.col(r) != _MISSING_RANK_SENTINEL).cast("int") for r in RANK_COLUMNS
    )
    state = lists.with_totals(n=F.lit(1), ranks_held=known_rank_count).long.withColumn(
        "score", 1 / F.col("n")
    )
    score, n = F.col("score"), F.col("n")
    for _ in range(steps):
        compared = _add_rank_comparison_totals(checkpoint(state), bucket_size)
        better_rank_count = F.col("ranks_held") - F.col("no_better")
        net_flow = (F.col("worse_score") - score * better_rank_count) / (
            len(RANK_COLUMNS) * n
        )
        updated = compared.withColumn(
            "score", teleport_prob / n + (1 - teleport_prob) * (score + net_flow)
        )
        state = updated.select(*state.columns)
    return state.select(*ENTRY_KEYS, "score")


def _add_rank_comparison_totals(state: DataFrame, bucket_size: int) -> DataFrame:
    """Add the total score of worse-ranked SPUs and the count of equal or worse known ranks."""
    bucket_keys = [*LIST_KEYS, "ranking", "band"]
    has_rank = F.col("rank") != _MISSING_RANK_SENTINEL
    unpivoted = unpivot_ranks(
        state, state.columns, {r: F.col(r) for r in RANK_COLUMNS}
    ).withColumn("band", floor_div(F.col("rank"), bucket_size))
    bucket_window = Window.partitionBy(*LIST_KEYS, "ranking").orderBy(
        F.col("band").desc()
    )
    worse_buckets_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        unpivoted.groupBy(*bucket_keys)
        .agg(F.sum("score").alias("score"), F.count_if(has_rank).alias("ranks"))
        .select(
            *bucket_keys,
            F.zeroifnull(F.sum("score").over(worse_buckets_window)).alias(
                "score_behind"
            ),
            F.zeroifnull(F.sum("ranks").over(worse_buckets_window)).alias(
                "ranks_behind"
            ),
        )
    )
    rank_window = Window.partitionBy(*bucket_keys).orderBy(F.col("rank").desc())
    worse_score_in_bucket = F.sum("score").over(
        rank_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        unpivoted.where(has_rank)
        .join(bucket_offsets, bucket_keys)
        .withColumn(
            "worse_score", F.col("score_behind") + F.zeroifnull(worse_score_in_bucket)
        )
        .withColumn("no_better", F.col("ranks_behind") + F.count("*").over(rank_window))
        .groupBy(*state.columns)
        .agg(
            F.sum("worse_score").alias("worse_score"),
            F.sum("no_better").alias("no_better"),
        )
    )
