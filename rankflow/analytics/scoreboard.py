"""Per-title summaries of daily distances: which ranking is closer to sales, and what drives the gap.

``distances`` is the result of `compute_collection_distances`, with one row per day and title.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import DAYS_PER_WEEK, day_number
from rankflow.functions.distances import RANK_PAIRS, total_displacement
from rankflow.operators.groups import Groups, get_top_n_per_group


def filter_comparable_days(distances: DataFrame) -> DataFrame:
    """Keep lists with at least two rows, as distances are undefined for shorter ones."""
    return distances.where(F.col("n") >= 2)


def mean_distances() -> list[Column]:
    """Return ``mean_r1_r2``, ``mean_r2_r3`` and ``mean_r1_r3``, weighting all days equally."""
    return [F.avg(pair).alias(f"mean_{pair}") for pair in RANK_PAIRS]


def build_scoreboard(distances: DataFrame) -> DataFrame:
    """Count the days per title on which the recommender or operator ranking was closer to sales."""
    operator_distance = F.col("r1_r2")
    recommender_distance = F.col("r2_r3")
    return (
        filter_comparable_days(distances)
        .groupBy("cid_title")
        .agg(
            F.count("*").alias("days"),
            F.count_if(recommender_distance < operator_distance).alias(
                "recommender_days"
            ),
            F.count_if(recommender_distance > operator_distance).alias("operator_days"),
            F.count_if(recommender_distance == operator_distance).alias("tied_days"),
            *mean_distances(),
            F.min_by("imp_date", F.struct(-operator_distance, "imp_date")).alias(
                "worst_date"
            ),
        )
    )


def find_largest_rank_gaps(filled: DataFrame, size: int = 10) -> DataFrame:
    """Find each title's SPUs with the largest display-to-sales rank gap, summed over all input days.

    ``net_gap`` is positive for an SPU that ranks better by sales than by display position.
    """
    gaps = filled.groupBy("cid_title", "spu").agg(
        F.count_distinct("imp_date").alias("days"),
        total_displacement("r1", "r2").alias("gap"),
        F.sum(F.col("r1") - F.col("r2")).alias("net_gap"),
    )
    title_groups = Groups.of(gaps.where(F.col("gap") > 0), ["cid_title"]).gathered()
    title_groups = title_groups.with_totals(gaps=F.col("gap"))
    top_gaps = get_top_n_per_group(
        title_groups.rows, ["cid_title"], [F.col("gap").desc(), "spu"], size, "place"
    )
    gap_share = (F.col("gap") / F.col("gaps")).alias("gap_share")
    return top_gaps.select(
        "cid_title", "place", "spu", "days", "gap", "net_gap", gap_share
    )


def flag_new_distance_highs(distances: DataFrame, min_prior_days: int = 4) -> DataFrame:
    """Flag days on which the display-to-sales distance exceeds its maximum over the prior week."""
    title_window = Window.partitionBy("cid_title").orderBy(
        day_number(F.col("imp_date"))
    )
    prior_week = title_window.rangeBetween(-DAYS_PER_WEEK, -1)
    rolling_stats = filter_comparable_days(distances).select(
        "imp_date",
        "cid_title",
        "r1_r2",
        F.count("*").over(prior_week).alias("prior_days"),
        F.avg("r1_r2").over(prior_week).alias("prior_mean"),
        F.max("r1_r2").over(prior_week).alias("prior_max"),
    )
    is_new_high = (F.col("prior_days") >= min_prior_days) & (
        F.col("r1_r2") > F.col("prior_max")
    )
    return rolling_stats.withColumn("alert", is_new_high.eqNullSafe(True))
