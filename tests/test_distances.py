"""Tests for rank collection, imputation and distances against hand-computed results."""

import pytest

from rankflow.operators import collection, disagreement, filling, rankings
from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, make_df, make_ranked_lists


@pytest.fixture
def stacked(spark, both_ways):
    def make_ranking_df(columns_ddl, rows):
        return make_df(
            spark, f"imp_date bigint, {columns_ddl}", [(DAY, *row) for row in rows]
        )

    ranks_ddl = "cid_title string, spu string, rank_num bigint"
    return rankings.union_rankings(
        make_ranking_df(
            ranks_ddl, [("T", "all", 1), ("T", "ungraded", 2), (None, "untitled", 1)]
        ),
        make_ranking_df(
            f"{ranks_ddl}, tot_product_num bigint",
            [
                ("T", "unshown", 1, 9),
                ("T", "all", 2, 5),
                ("T", "ungraded", 3, 1),
                (None, "untitled", 1, 2),
            ],
        ),
        make_ranking_df(
            "prefer_name string, spu string, rank_num bigint",
            [
                *[("T", "all", 1)] * 2,
                ("T", "all", 4),
                ("T", "unshown", 2),
                ("T", None, 3),
            ],
        ),
    )


def test_collection_joins_ranks_only_for_displayed_spus(stacked):
    assert_same_rows(
        collection.build_rank_collection(stacked).rows.drop("imp_date"),
        [
            *(("T", "all", 1, 2, 1), ("T", "all", 1, 2, 1), ("T", "all", 1, 2, 4)),
            *(("T", "unshown", None, 1, None), ("T", "unshown", None, None, 2)),
            *(("T", "ungraded", 2, 3, None), ("T", None, None, None, 3)),
            *((None, "untitled", 1, None, None), (None, "untitled", None, 1, None)),
        ],
    )


def test_merge_ranks_returns_one_row_per_spu_with_non_null_title(stacked):
    assert_same_rows(
        collection.merge_ranks(stacked).rows.drop("imp_date", "cid_title"),
        [("all", 1, 2, 1, 5), ("unshown", None, 1, 2, 9), ("ungraded", 2, 3, None, 1)],
    )


@pytest.fixture
def gappy(spark, both_ways):
    rows = [
        ("a", 1, 3, 40),
        ("b", 2, None, None),
        ("c", 3, None, 10),
        ("d", None, 1, None),
    ]
    rows += [("e", None, 2, None), ("only graded", None, None, 20)]
    other_title_rows = [(DAY, "Single", "a", 1, None, None), (DAY, None, "a", 1, 1, 1)]
    return make_ranked_lists(
        spark, [(DAY, "T", *row) for row in rows] + other_title_rows
    )


def test_fill_ranks_imputes_missing_ranks(gappy):
    # Of five rows, the two with no position sort at 5 / 2. The three with no grade sort first.
    assert_same_rows(
        filling.fill_ranks(gappy)
        .rows.where("cid_title = 'T'")
        .select("spu", "r1", "r2", "r3"),
        [
            ("a", 1, 3, 5),
            ("b", 2, 5, 5),
            ("d", 3, 1, 5),
            ("e", 4, 2, 5),
            ("c", 5, 5, 4),
        ],
    )


def test_distances_use_imputed_ranks(gappy):
    assert_same_rows(
        disagreement.compute_collection_distances(gappy),
        [(DAY, "T", 5, 9 / 12, 10 / 12, 11 / 12), (DAY, "Single", 1, None, None, None)],
    )


def test_null_ranks_sort_last(gappy):
    assert_same_rows(
        filling.rank_nulls_last(gappy)
        .rows.where("cid_title = 'T'")
        .select("spu", "r1", "r2", "r3"),
        [
            ("a", 1, 3, 2),
            ("b", 2, 4, 3),
            ("c", 3, 5, 1),
            ("d", 4, 1, 4),
            ("e", 5, 2, 5),
        ],
    )


def test_distance_can_exceed_one_with_duplicate_ranks(spark):
    rows = [("a", 1, None, None), ("b", 2, 1, 1), ("b", 2, 1, 2), ("b", 2, 1, 3)]
    ranked_lists = make_ranked_lists(spark, [(DAY, "T", *row) for row in rows])
    assert (
        disagreement.compute_collection_distances(ranked_lists).first().r1_r2 == 9 / 8
    )
