"""Impute missing ranks in a list's three rankings so that they can be compared row by row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS, RANK_COLUMNS


def filter_comparable_rows(groups: Groups) -> Groups:
    """Keep the rows that have a title and whose SPU was displayed or sold."""
    is_displayed_or_sold = F.coalesce("r1_operation", "r2_product_num").isNotNull()
    return groups.where(F.col("cid_title").isNotNull() & is_displayed_or_sold)


def add_list_stats(groups: Groups) -> Groups:
    """Add each list's row count (``length``) and count of null position ranks (``null_num``)."""
    return groups.with_totals(**_list_stat_columns())


def _list_stat_columns() -> dict[str, Column]:
    return {"length": F.lit(1), "null_num": F.col("r1_operation").isNull().cast("int")}


def fill_position(groups: Groups) -> Groups:
    """Add the sort key ``r1_filled``: the position rank, or length / null_num if undisplayed."""
    fill_value = F.try_divide("length", "null_num")
    return groups.with_columns(
        r1_filled=F.coalesce(F.col("r1_operation").cast("double"), fill_value)
    )


def fill_sales(groups: Groups) -> Groups:
    """Add ``r2``: the sales rank, defaulting to the list length for unsold SPUs."""
    return groups.with_columns(r2=F.coalesce("r2_product_num", "length"))


def fill_preference(groups: Groups) -> Groups:
    """Add ``r3``: the preference rank within the list, or the list length for ungraded SPUs.

    Ungraded rows are numbered first, so with m of them the graded rows get ranks m + 1..length.
    The `add_list_stats` columns are added in the same pass.
    """
    rank = F.col("r3_recommendation")
    ranked = groups.numbered(
        "r3", [rank.asc_nulls_first(), "spu"], **_list_stat_columns()
    )
    return ranked.with_columns(
        r3=F.when(rank.isNull(), F.col("length")).otherwise(F.col("r3"))
    )


def fill_ranks(rank_collection: Groups) -> Groups:
    """Populate all three ranks for every comparable row of the rank collection.

    r1 is a row number (1..length) within each list, while r2 and r3 may contain ties.
    """
    filled = fill_position(
        fill_sales(fill_preference(filter_comparable_rows(rank_collection)))
    )
    ranked = filled.numbered("r1", ["r1_filled", "spu", "r2", "r3"])
    return ranked.select(*ENTRY_KEYS, "r1", "r2", "r3", "length", "null_num")


def rank_nulls_last(merged_ranks: Groups) -> Groups:
    """Re-rank the comparable rows 1..n as r1, r2 and r3, with null ranks sorted last."""
    groups = filter_comparable_rows(merged_ranks)
    for rank_name, source_col in RANK_COLUMNS.items():
        groups = groups.numbered(rank_name, [F.col(source_col).asc_nulls_last(), "spu"])
    return groups.select(*ENTRY_KEYS, *RANK_COLUMNS)
