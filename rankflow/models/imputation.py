"""Impute missing ranks from the other rankings and nearby days, instead of filling with constants.

Ranks are first normalized to between -0.5 (best) and 0.5 (the ``*_standing`` columns), so that lists
of any length share one model. For each ranking, a linear model predicts the normalized rank from
the SPU's other two, and from its mean normalized ranks under the same title on nearby days. A
missing rank is then inserted at the predicted position. Known ranks keep their relative order.

A null sales rank is not missing data: the SPU sold nothing. Such SPUs always rank after those with
a sales rank, and the model only orders them among themselves.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import day_number
from rankflow.functions.distances import pairwise_footrules
from rankflow.models.linear import fit_linear
from rankflow.operators.filling import filter_comparable_rows
from rankflow.operators.groups import Groups, repartition_by_keys
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS, RANK_COLUMNS
from rankflow.runtime import run_concurrently

_TITLE_SPU_KEYS = ["cid_title", "spu"]


def impute_ranks(merged: Groups, nearby_days: int = 3) -> Groups:
    """Assign complete ranks r1, r2 and r3 (1..n) to the displayed or sold SPUs of each list.

    ``r1_imputed``, ``r2_imputed`` and ``r3_imputed`` flag the imputed ranks.
    """
    normalized = repartition_by_keys(
        _normalize_ranks(filter_comparable_rows(merged)), _TITLE_SPU_KEYS, merged.size
    )
    features = Groups.of(_add_rolling_means(normalized, nearby_days), LIST_KEYS)
    fit_jobs = (
        partial(_fit_imputation_model, features.rows, ranking)
        for ranking in RANK_COLUMNS
    )
    lists = features.gathered()
    for ranking, prediction in zip(
        RANK_COLUMNS, run_concurrently(lists.short.sparkSession, *fit_jobs)
    ):
        normalized_rank = F.col(f"{ranking}_standing")
        sort_prefix = ["r2_imputed"] if ranking == "r2" else []
        lists = lists.with_columns(
            **{
                "sort_key": F.coalesce(normalized_rank, prediction),
                f"{ranking}_imputed": normalized_rank.isNull(),
            }
        ).numbered(ranking, [*sort_prefix, "sort_key", "spu"])
    return lists.select(
        *ENTRY_KEYS, *RANK_COLUMNS, *(f"{r}_imputed" for r in RANK_COLUMNS)
    )


def compute_imputed_distances(merged: Groups) -> DataFrame:
    """Return each list's length, imputed rank counts and three pairwise distances."""
    imputed_counts = (
        F.count_if(f"{r}_imputed").alias(f"{r}_imputed") for r in RANK_COLUMNS
    )
    return impute_ranks(merged).summarise(
        F.count("*").alias("n"), *imputed_counts, *pairwise_footrules()
    )


def _normalize_ranks(lists: Groups) -> DataFrame:
    has_rank = {r: F.col(column).isNotNull() for r, column in RANK_COLUMNS.items()}
    lists = lists.with_totals(
        **{f"{r}_held": has_rank[r].cast("int") for r in has_rank}
    )
    for ranking, column in RANK_COLUMNS.items():
        lists = lists.numbered(ranking, [F.col(column).asc_nulls_last(), "spu"])
    normalized_ranks = (
        F.when(has_rank[r], (F.col(r) - 0.5) / F.col(f"{r}_held") - 0.5).alias(
            f"{r}_standing"
        )
        for r in has_rank
    )
    return lists.rows.select(*ENTRY_KEYS, *normalized_ranks)


def _add_rolling_means(df: DataFrame, nearby_days: int) -> DataFrame:
    window = (
        Window.partitionBy(*_TITLE_SPU_KEYS)
        .orderBy("day")
        .rangeBetween(-nearby_days, nearby_days)
    )

    def leave_one_out_mean(value: Column) -> Column:
        total = F.sum(value).over(window) - F.zeroifnull(value)
        day_count = F.count(value).over(window) - value.isNotNull().cast("int")
        return F.try_divide(total, day_count)

    means = {
        f"{r}_nearby": leave_one_out_mean(F.col(f"{r}_standing")) for r in RANK_COLUMNS
    }
    return (
        df.withColumn("day", day_number(F.col("imp_date")))
        .withColumns(means)
        .drop("day")
    )


def _fit_imputation_model(rows: DataFrame, ranking: str) -> Column:
    label_col = f"{ranking}_standing"
    feature_cols = [
        f"{r}_{suffix}" for r in RANK_COLUMNS for suffix in ("standing", "nearby")
    ]
    feature_cols.remove(label_col)
    values = [F.zeroifnull(column) for column in feature_cols]
    null_indicators = [F.col(column).isNull().cast("int") for column in feature_cols]
    return fit_linear(
        rows.dropna(subset=label_col),
        values + null_indicators,
        label_col,
        default=F.lit(0.0),
    )
