"""Test the position, sales and preference ranking rules against hand-computed results."""

import pytest

from rankflow.operators import history, rankings
from rankflow.operators.single_title import filter_sources_by_title
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    DAY,
    make_action,
    content,
    make_spu_mapping,
    make_goods_snapshot,
    make_grade,
    make_sources,
    order,
)

NAN = float("nan")


def make_default_sources(spark, **overrides):
    catalog = [
        make_goods_snapshot(1, "mug"),
        make_goods_snapshot(2, "lamp"),
        make_goods_snapshot(3, "tote"),
    ]
    defaults = {"content_snapshots": [content()], "goods_snapshots": catalog}
    return make_sources(spark, **defaults | overrides)


def test_unparseable_slot_lowers_mean_but_null_slot_does_not(spark):
    impressions = [
        make_action(1, "3"),
        make_action(1, "top"),
        make_action(2, "2"),
        make_action(2, None),
        make_action(3, "top"),
    ]
    assert_same_rows(
        rankings.compute_position_ranks(
            make_default_sources(spark, app_actions=impressions)
        ),
        [
            (DAY, "Show", *row)
            for row in [("tote", None, 1), ("mug", 2.0, 2), ("lamp", 3.0, 3)]
        ],
    )


def test_position_ranks_use_only_end_of_day_titles_and_drop_unknown_goods(spark):
    sources = make_default_sources(
        spark,
        app_actions=[
            make_action(1, "5"),
            make_action(2, "7"),
            make_action(3),
            make_action(4),
            make_action(None),
        ],
        content_snapshots=[content(hour=15), content(day=DAY - 1)],
        goods_snapshots=[
            make_goods_snapshot(1, "mug"),
            make_goods_snapshot(2, "lamp"),
            make_goods_snapshot(3, None),
            make_goods_snapshot(4, "x", DAY - 1),
        ],
    )
    expected = [(DAY, None, "lamp", None, 1), (DAY, None, "mug", None, 2)]
    assert_same_rows(rankings.compute_position_ranks(sources), expected)


def test_duplicate_mapping_rows_affect_positions_but_not_sales(spark):
    sources = make_default_sources(
        spark,
        app_actions=[make_action(1, "0"), make_action(2, "3")],
        trade_orders=[order("mug", 1), order("lamp", 10)],
        spu_map=[
            make_spu_mapping("mug", "home"),
            make_spu_mapping("mug", "home"),
            make_spu_mapping("lamp", "home"),
        ],
    )
    assert_same_rows(
        rankings.compute_position_ranks(sources),
        [(DAY, "Show", "home", (1 + 1 + 4) / 3, 1)],
    )
    assert_same_rows(
        rankings.compute_sales_ranks(sources), [(DAY, "Show", "home", 11, 1)]
    )


def test_sales_count_same_day_payments_once_per_content_row(spark):
    included_orders = [
        order("mug", 3),
        order("mug", -1, order_status="refunded"),
        order("lamp", 2),
    ]
    excluded_orders = [
        order("lamp", is_order_pay_today=0),
        order("lamp", order_pay_time="2021-11-04 23:59:59"),
        order("lamp", order_pay_time="2021-11-05"),
        order(None),
    ]
    sources = make_default_sources(
        spark,
        trade_orders=[*included_orders, *excluded_orders, order("cap", None)],
        content_snapshots=[content()] * 2,
    )
    assert_same_rows(
        rankings.compute_sales_ranks(sources),
        [
            (DAY, "Show", "lamp", 4, 1),
            (DAY, "Show", "mug", 4, 2),
            (DAY, "Show", "cap", None, 3),
        ],
    )


def test_preference_order_with_ties_duplicates_nan_and_nulls(spark, both_ways):
    ordered_rows = [
        ("z", NAN),
        *((spu, 0.5) for spu in (None, "a", "a", "ｚ", "😀")),
        ("a", None),
    ]
    grades = [make_grade(*row) for row in reversed(ordered_rows)]
    grades += [
        make_grade("b", 0.1, kind="ip_interest"),
        make_grade(kind="topic_interest"),
        make_grade(kind=None),
    ]
    ranks_df = rankings.compute_preference_ranks(
        make_sources(spark, preference_grades=grades)
    )
    expected = [(*row, rank) for rank, row in enumerate(ordered_rows, 1)] + [
        ("b", 0.1, 1)
    ]
    assert_same_rows(ranks_df.select("spu", "grade", "rank_num"), expected)


def test_as_of_position_ranks_use_last_known_title(spark):
    sources = make_default_sources(
        spark,
        app_actions=[
            make_action(1, str(hour), at=f"{DAY} {hour:02}:30")
            for hour in (6, 7, 16, 23)
        ],
        content_snapshots=[
            *(content("c", "Old", hour=7), content("c", "Older", hour=7)),
            *(content("c", None, hour=15), content("c", "New", hour=23)),
        ],
    )
    assert_same_rows(
        history.compute_position_ranks_as_of(sources),
        [
            (DAY, None, "mug", None, 1),
            (DAY, "Old", "mug", 12.5, 1),
            (DAY, "New", "mug", 24.0, 1),
        ],
    )


@pytest.mark.parametrize(
    "more_cids",
    [[], ["1.5"], [f"c{i}" for i in range(30)]],
    ids=["plain", "unusual", "many"],
)
def test_filtering_sources_by_title_preserves_ranks(spark, more_cids):
    cids = ["77", *more_cids]
    cid_literals = dict(
        enumerate(['"\\u0037\\u0037"', "77", "15e-1", '"c29"', '"other"'])
    )
    sources = make_sources(
        spark,
        content_snapshots=[
            *map(content, cids),
            content("other", "Other"),
            content("77", "Twin"),
        ],
        goods_snapshots=[
            make_goods_snapshot(goods_id, literal)
            for goods_id, literal in cid_literals.items()
        ],
        app_actions=[
            make_action(goods_id, udf_kv=f'{{"cur_pg":{{"cid":{literal}}}}}')
            for goods_id, literal in cid_literals.items()
        ],
        trade_orders=[order(cid=cid) for cid in [*cids, "other"]],
        preference_grades=[make_grade(), make_grade(name="Other")],
    )
    filtered_df = rankings.rank_all(
        filter_sources_by_title(sources, "Show")
    ).rows.dropna(subset="cid_title")
    assert_same_rows(
        filtered_df, rankings.rank_all(sources).rows.where("cid_title = 'Show'")
    )
