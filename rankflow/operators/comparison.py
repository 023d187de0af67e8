"""Shared transformations for comparing rankings without filling missing ranks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.groups import Groups


def unpivot_ranks(
    df: DataFrame, id_cols: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``ranks`` into (``id_cols``..., ranking, rank) rows, dropping null ranks."""
    rank_structs = (
        F.struct(F.lit(name).alias("ranking"), ranks[name].alias("rank"))
        for name in ranks
    )
    return df.select(*id_cols, F.inline(F.array(*rank_structs))).dropna(subset="rank")


def rerank_common_spus(lists: Groups, within: Sequence[str] = ()) -> Groups:
    """Re-rank the SPUs present in both ``first`` and ``second`` as 1..n under each ranking.

    The new ranks are stored in ``first_place`` and ``second_place``, which are null for other rows.
    """
    has_both_ranks = F.col("first").isNotNull() & F.col("second").isNotNull()
    for rank_col in ("first", "second"):
        output_col = f"{rank_col}_place"
        lists = lists.numbered(
            output_col, [has_both_ranks.desc(), rank_col, "spu"], within
        )
        lists = lists.with_columns(
            **{output_col: F.when(has_both_ranks, F.col(output_col))}
        )
    return lists
