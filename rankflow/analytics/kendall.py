"""Kendall's tau-b between the filled rankings, computed without materializing row pairs.

In base eight, two distinct ranks share a prefix and then differ in one digit. At each digit
position, rows are therefore grouped by prefix. Within each group (a branch), running counts of each
digit, ordered by the other ranking, give the number of preceding rows with a smaller or a greater
digit. Each row pair is counted at exactly one position, so the cost is O(n log n) for a list of
n rows.
"""

from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.distances import RANK_PAIRS, explode_rank_pairs
from rankflow.operators.groups import Groups
from rankflow.operators.keys import LIST_KEYS, RANK_COLUMNS

_DIGIT_BITS = 3
_DIGITS = range(1 << _DIGIT_BITS)
_BRANCH_KEY = ["pair", "shift", "prefix"]


def compute_kendall_correlations(filled: Groups) -> DataFrame:
    """Compute n, concordant, discordant and tau_b per `fill_ranks` list and ranking pair."""
    current_counts = [F.col(f"here_{d}") for d in _DIGITS]
    # Each row explodes into one per ranking pair and digit, so recompute list sizes for the fan-out.
    ranks = filled.rows.select(*LIST_KEYS, *RANK_COLUMNS, "length")
    lists = Groups.of(
        ranks, LIST_KEYS, weight=len(RANK_PAIRS) * F.size(_digit_shifts())
    ).gathered()
    digits = lists.transform(_explode_rank_digits).spread([*_BRANCH_KEY, "first"])
    running_counts = digits.transform(_count_digits).with_running_sums(
        ["first"],
        within=_BRANCH_KEY,
        **{f"so_far_{d}": current_counts[d] for d in _DIGITS},
    )
    prior_counts = [F.col(f"so_far_{d}") - current_counts[d] for d in _DIGITS]
    is_last_digit = F.col("shift") == 0
    pair_counts = running_counts.summarise(
        F.sum(F.when(is_last_digit, sum(current_counts))).alias("n"),
        F.sum(_count_greater_pairs(current_counts, prior_counts)).alias("concordant"),
        F.sum(_count_greater_pairs(prior_counts, current_counts)).alias("discordant"),
        F.sum(_count_greater_pairs(current_counts, current_counts)).alias(
            "tied_in_first"
        ),
        F.sum(F.when(is_last_digit, sum(map(mul, current_counts, prior_counts)))).alias(
            "tied_in_second"
        ),
        within=["pair"],
    )
    untied_pairs = (F.col("concordant") + F.col("discordant")).cast("double")
    denominator = F.sqrt(
        (untied_pairs + F.col("tied_in_first"))
        * (untied_pairs + F.col("tied_in_second"))
    )
    tau = F.try_divide(F.col("concordant") - F.col("discordant"), denominator)
    return pair_counts.withColumn("tau_b", tau).drop("tied_in_first", "tied_in_second")


def _count_greater_pairs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Given two digit histograms, count the row pairs in which ``left`` has the greater digit."""
    return sum(map(mul, left[1:], accumulate(right)))


def _digit_shifts() -> Column:
    """Return the bit offsets of a rank's digits. Filled ranks never exceed the list length."""
    bit_length = F.length(F.bin(F.col("length") - 1))
    return F.sequence(F.lit(0), bit_length - 1, F.lit(_DIGIT_BITS))


def _explode_rank_digits(filled: DataFrame) -> DataFrame:
    """Explode into one row per ranking pair and digit of the second rank, with its branch key."""
    shifted_rank = F.call_function("shiftright", F.col("second") - 1, F.col("shift"))
    return (
        filled.withColumn("shift", F.explode(_digit_shifts()))
        .select(*LIST_KEYS, "shift", explode_rank_pairs())
        .withColumn("prefix", F.shiftright(shifted_rank, _DIGIT_BITS))
        .select(
            *LIST_KEYS,
            *_BRANCH_KEY,
            "first",
            (shifted_rank % len(_DIGITS)).alias("digit"),
        )
    )


def _count_digits(digits: DataFrame) -> DataFrame:
    """Build a histogram of the second rank's digits for each branch and first rank."""
    counts = (F.count_if(F.col("digit") == d).alias(f"here_{d}") for d in _DIGITS)
    return digits.groupBy(*LIST_KEYS, *_BRANCH_KEY, "first").agg(*counts)
