from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from rankflow.operators import groups
from rankflow.operators.groups import (
    MAX_GROUP_ROWS_KEY,
    Groups,
    sort_with_row_numbers,
    get_top_n_per_group,
)
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_df

COLUMNS = "key string, part bigint, score bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one of them null), tied scores and null scores."""
    rng = Random(3)
    keys = ["hot"] * 40 + [None] * 30 + [f"key {i % 20}" for i in range(30)]
    return [
        (key, rng.choice([1, 2, None]), rng.choice([None, *range(6)])) for key in keys
    ]


def sort_scores_descending(scores):
    return sorted(scores, key=lambda score: 1 if score is None else -score)


def test_chains_row_numbers_running_sums_and_totals(spark, both_ways, rows):
    order_by = [F.col("score").desc_nulls_last()]
    value = F.zeroifnull("score")
    result = (
        Groups.of(make_df(spark, COLUMNS, rows), ["key"])
        .numbered("number", order_by, within=["part"])
        .with_running_sums(["number"], within=["part"], so_far=value)
        .with_totals(within=["part"], part_total=value)
        .with_totals(size=F.lit(1))
    )
    sizes = Counter(key for key, _, _ in rows)
    expected = []
    for (key, part), members in group_rows(rows, 2).items():
        scores = sort_scores_descending(score for (score,) in members)
        sums = list(accumulate(score or 0 for score in scores))
        for row_number, (score, running_sum) in enumerate(zip(scores, sums), 1):
            expected.append(
                (key, part, score, row_number, running_sum, sums[-1], sizes[key])
            )
    assert_same_rows(result.rows, expected)


def test_splits_only_oversized_groups(spark, configure, rows):
    configure(MAX_GROUP_ROWS_KEY, 29)
    grouped = Groups.of(make_df(spark, COLUMNS, rows), ["key"])
    assert_same_rows(grouped.long.groupBy("key").count(), [("hot", 40), (None, 30)])
    assert grouped.short.count() == 30

    configure(MAX_GROUP_ROWS_KEY, 40)
    assert Groups.of(make_df(spark, COLUMNS, rows), ["key"]).long is None


@pytest.mark.parametrize(
    "score", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_oversized_group_chunks_stay_within_row_limit(
    spark, configure, monkeypatch, score
):
    configure(MAX_GROUP_ROWS_KEY, 1000)
    checkpoints = []

    def checkpoint_spy(df, checkpoint=groups.checkpoint):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(groups, "checkpoint", checkpoint_spy)
    ids_df = spark.range(10_000, numPartitions=40)
    hot_key_df = ids_df.selectExpr("'hot' AS key", f"{score} AS score")
    numbered_df = (
        Groups.of(hot_key_df, ["key"])
        .numbered("number", ["score"])
        .rows.select("number")
    )

    assert sorted(to_tuples(numbered_df)) == [
        (row_number,) for row_number in range(1, 10_001)
    ]
    assert (
        checkpoints[-1].groupBy("_piece").count().agg(F.max("count")).first()[0] <= 1000
    )


def test_top_n_per_group(spark, rows):
    scores_df = make_df(spark, COLUMNS, rows).drop("part")
    expected = [
        (key, score, rank)
        for (key,), members in group_rows(rows, 1).items()
        for rank, score in enumerate(
            sort_scores_descending(score for _, score in members)[:3], 1
        )
    ]
    assert_same_rows(
        get_top_n_per_group(scores_df, ["key"], [F.col("score").desc()], 3, "place"),
        expected,
    )


def test_assigns_global_row_numbers_across_partitions(spark, configure, rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores_df = make_df(spark, COLUMNS, rows).select("score")
    numbered_df = sort_with_row_numbers(scores_df, [F.col("score").desc()], "line")
    assert to_tuples(numbered_df) == list(
        enumerate(sort_scores_descending(score for _, _, score in rows), 1)
    )


def test_handles_empty_input(spark):
    empty_df = make_df(spark, COLUMNS, [])
    assert Groups.of(empty_df, ["key"]).numbered("number", ["score"]).rows.isEmpty()
    assert Groups.of_stored(empty_df, ["key"]).with_totals(size=F.lit(1)).rows.isEmpty()
    assert sort_with_row_numbers(empty_df, ["score"], "line").columns == [
        "line",
        *empty_df.columns,
    ]
