"""Confidence intervals and p-values for rank distances. Sampling is seeded for reproducibility."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.analytics.scoreboard import filter_comparable_days
from rankflow.models.kernels import sample_footrule_distances, bootstrap_mean_quantiles
from rankflow.operators.groups import Groups
from rankflow.operators.joins import join_aggregate
from rankflow.operators.keys import LIST_KEYS
from rankflow.runtime import checkpoint, get_shuffle_partitions

_PLACES_PER_BLOCK = 2_000_000


def bootstrap_gap_intervals(
    distances: DataFrame,
    min_days: int = 10,
    confidence: float = 0.95,
    num_samples: int = 4000,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each title's mean daily gap.

    The gap, r1_r2 minus r2_r3, measures how much closer to sales the recommender is than the display
    order. Whole days are resampled with replacement.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("array<double>")
    def compute_interval(gaps: pd.Series) -> pd.Series:
        return gaps.map(
            lambda values: bootstrap_mean_quantiles(values, quantiles, num_samples)
        )

    # The collected array is bounded: a title has at most one gap per day.
    gaps = F.sort_array(F.collect_list(F.col("r1_r2") - F.col("r2_r3")))
    return (
        filter_comparable_days(distances)
        .groupBy("cid_title")
        .agg(
            F.count("*").alias("days"),
            F.avg("r1_r2").alias("mean_r1_r2"),
            F.avg("r2_r3").alias("mean_r2_r3"),
            gaps.alias("gaps"),
        )
        .where(F.col("days") >= min_days)
        .withColumn("ends", compute_interval("gaps"))
        .withColumns({"gap_low": F.col("ends")[0], "gap_high": F.col("ends")[1]})
        .drop("gaps", "ends")
    )


def compute_agreement_p_values(filled: Groups, num_samples: int = 4000) -> DataFrame:
    """Estimate, per list, the probability that a random display order matches sales at least as well.

    The same permutation test is used for every list length. The null distribution depends only on
    the list's ``shape``, its row count per sales rank. Each distinct shape is simulated once, and
    the samples for a large one are split into blocks across tasks.
    """

    @F.pandas_udf("array<long>")
    def count_samples_at_most(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            sample_footrule_distances(b.ranks, b.ties, b.draws, b.start).searchsorted(
                b.sums, "right"
            )
            for b in blocks.itertuples()
        )

    lists = checkpoint(_summarize_rank_distributions(filled))
    samples_per_block = F.ceil(
        _PLACES_PER_BLOCK / (F.col("n") - F.array_max("ties") + 1)
    )
    p_values = (
        lists.groupBy("shape", "n", "ranks", "ties")
        .agg(F.collect_set("observed").alias("sums"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1), samples_per_block)),
        )
        .withColumn("draws", F.least(samples_per_block, num_samples - F.col("start")))
        .repartition(get_shuffle_partitions(lists.sparkSession), "shape", "start")
        .withColumn(
            "hits",
            count_samples_at_most(F.struct("ranks", "ties", "draws", "start", "sums")),
        )
        .select("shape", F.inline(F.arrays_zip("sums", "hits")))
        .groupBy("shape", F.col("sums").alias("observed"))
        .agg((F.sum("hits") / num_samples).alias("p_value"))
    )
    return join_aggregate(lists, p_values, ["shape", "observed"]).select(
        *LIST_KEYS, "n", "observed", "p_value"
    )


def _summarize_rank_distributions(filled: Groups) -> DataFrame:
    """Return the observed footrule sum and row count per r2 for each list with at least two rows."""
    footrule_sum = F.sum(F.abs(F.col("r1") - F.col("r2")))
    per_rank = filled.summarise(
        F.count("*").alias("ties"), footrule_sum.alias("gap"), within=["r2"]
    )
    counts = F.sort_array(F.collect_list(F.struct(F.col("r2").alias("ranks"), "ties")))
    shape_hash = F.struct(*(F.xxhash64(F.lit(seed), "counts") for seed in (1, 2)))
    return (
        per_rank.groupBy(*LIST_KEYS)
        .agg(
            F.sum("ties").alias("n"),
            F.sum("gap").alias("observed"),
            counts.alias("counts"),
        )
        .where(F.col("n") >= 2)
        .select(
            *LIST_KEYS,
            "n",
            "observed",
            "counts.ranks",
            "counts.ties",
            shape_hash.alias("shape"),
        )
    )
