"""Aggregate expressions that compare two rank columns within a list.

The footrule and its maximum follow Diaconis and Graham, "Spearman's Footrule as a Measure
of Disarray" (1977).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairwise comparisons of display position (r1), sales (r2) and recommendation (r3) ranks.
RANK_PAIRS = {"r1_r2": ("r1", "r2"), "r2_r3": ("r2", "r3"), "r1_r3": ("r1", "r3")}


def total_displacement(first_rank: str, second_rank: str) -> Column:
    """Sum the absolute differences between two rank columns."""
    return F.sum(F.abs(F.col(first_rank) - F.col(second_rank)))


def max_displacement(n: Column) -> Column:
    """Return floor(n * n / 2), the displacement between a ranking of n items and its reverse."""
    return F.shiftright(n * n, 1)


def footrule(first_rank: str, second_rank: str) -> Column:
    """Compute the normalised Spearman footrule distance; return null for a single row.

    Rows with a null in either column are ignored. The distance is in [0, 1] if both columns rank
    the remaining rows 1..n, and may exceed 1 if there are ties.
    """
    n = F.count(F.col(first_rank) - F.col(second_rank))
    return F.try_divide(
        total_displacement(first_rank, second_rank), max_displacement(n)
    )


def pairwise_footrules() -> list[Column]:
    """Return the distances ``r1_r2``, ``r2_r3`` and ``r1_r3`` between columns r1, r2 and r3."""
    return [
        footrule(*rank_columns).alias(pair) for pair, rank_columns in RANK_PAIRS.items()
    ]


def explode_rank_pairs() -> Column:
    """Explode r1, r2 and r3 into three rows with the columns pair, first and second."""
    pairs = (
        F.struct(
            F.lit(pair).alias("pair"),
            F.col(first_rank).alias("first"),
            F.col(second_rank).alias("second"),
        )
        for pair, (first_rank, second_rank) in RANK_PAIRS.items()
    )
    return F.inline(F.array(*pairs))


def spearman_rho(first_rank: str, second_rank: str) -> Column:
    """Compute Spearman's correlation of two columns ranked 1..n; return null for a single row."""
    # Use doubles, because n cubed overflows a 64-bit integer at about two million rows.
    rank_diff = (F.col(first_rank) - F.col(second_rank)).cast("double")
    n = F.count("*").cast("double")
    return 1 - F.try_divide(6 * F.sum(rank_diff * rank_diff), n * n * n - n)
