"""Measure disagreement between a list's three rankings as normalized footrule distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.distances import RANK_PAIRS, pairwise_footrules
from rankflow.operators.filling import fill_ranks
from rankflow.operators.groups import Groups


def compute_list_distances(lists: Groups) -> DataFrame:
    """Return each list's length ``n`` and pairwise distances between complete ranks r1, r2 and r3."""
    return lists.summarise(F.count("*").alias("n"), *pairwise_footrules())


def compute_collection_distances(collection: Groups) -> DataFrame:
    """Fill the collection's missing ranks, then run `compute_list_distances` per day and title."""
    return compute_list_distances(fill_ranks(collection))


def compute_daily_distances(title_collection: Groups) -> DataFrame:
    """Return the three daily distances for a single title's collection, in ascending date order."""
    distances = compute_collection_distances(title_collection).select(
        "imp_date", *RANK_PAIRS
    )
    # One row per day fits in one partition; a global sort would recompute the input to sample ranges.
    return distances.repartition(1).sortWithinPartitions("imp_date")
