"""Tests for display analytics on small inputs with hand-computed results."""

import pytest

from rankflow.analytics import display, ties
from rankflow.analytics.visits import sessionize_actions
from rankflow.jobs.recommended_lists import RECOMMENDED_LIST, store_recommended_lists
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

CATALOGS = {
    "content_snapshots": [content()],
    "goods_snapshots": [
        make_goods_snapshot(1, "mug"),
        make_goods_snapshot(2, "lamp"),
        make_goods_snapshot(3, "cap"),
    ],
}


def test_net_positions_ignore_duplicates_and_invalid_slots(spark):
    impressions = [
        *[make_action(1, "0")] * 5,
        make_action(1, "5"),
        make_action(1, "top"),
        make_action(1, "-1"),
        make_action(2, "2"),
    ]
    sources = make_sources(
        spark,
        **CATALOGS,
        app_actions=impressions,
        spu_map=[make_spu_mapping("mug", "cup")] * 2,
    )
    expected = [(DAY, "Show", "lamp", 3.0, 1), (DAY, "Show", "cup", (1 + 6) / 2, 2)]
    assert_same_rows(display.compute_net_position_ranks(sources), expected)


def test_click_lift_is_relative_to_average_slot_ctr(spark):
    # The click-through rate is 4/8 for the first slot and 1/4 for the second.
    counts_by_goods_slot = {
        (1, "0"): (4, 3),
        (2, "0"): (4, 1),
        (2, "1"): (2, 0),
        (3, "1"): (2, 1),
    }
    rows = [
        make_action(*goods_slot, ei=event_type)
        for goods_slot, (impressions, clicks) in counts_by_goods_slot.items()
        for event_type in ["imp"] * impressions + ["click"] * clicks
    ]
    assert_same_rows(
        display.compute_click_ranks(make_sources(spark, **CATALOGS, app_actions=rows)),
        [
            ("Show", "mug", 4, 3, 2.0, 5 / 4, 1),
            ("Show", "cap", 2, 1, 0.5, 3 / 2.5, 2),
            ("Show", "lamp", 6, 1, 2.5, 3 / 4.5, 3),
        ],
    )


def test_tied_spus_get_average_rank(spark):
    # Ranks by position: 1, 2, 3; by sales: 2.5, 2.5, 1; by preference: 1.5, 1.5, 3.
    sources = make_sources(
        spark,
        **CATALOGS,
        app_actions=[make_action(goods_id, str(goods_id)) for goods_id in (1, 2, 3)],
        trade_orders=[order("cap")],
        preference_grades=[make_grade("mug"), make_grade("lamp")],
    )
    assert_same_rows(
        ties.compute_distances_with_ties(sources),
        [(DAY, "Show", 3, 4 / 4, 4 / 4, 1 / 4)],
    )


def test_session_spans_midnight_and_ends_after_gap_over_30_minutes(spark):
    rows = [
        *[make_action(1, "3", at=f"{DAY} 23:50")] * 2,
        make_action(1, "top", at=f"{DAY + 1} 00:20", ei="click"),
        make_action(1, "3", at=f"{DAY + 1} 00:20", ei="click"),
        make_action(1, "7", at=f"{DAY + 1} 00:20"),
        make_action(2, at=f"{DAY + 1} 00:50:00.000001", ei="cart", eid="buy_button"),
        make_action(user_id=None),
    ]
    assert_same_rows(
        sessionize_actions(make_sources(spark, app_actions=rows).app_actions),
        [
            (1, "c", 1, DAY * 100 + 23, 1_800_000, 4, 2, 2, 0, 1, 8, None),
            (1, "c", 2, (DAY + 1) * 100, 0, 1, 0, 0, 1, 0, None, None),
        ],
    )


def test_recommended_lists_sort_by_grade_then_position_and_clear_empty_partition(
    spark, warehouse
):
    sources = make_sources(
        spark,
        **CATALOGS,
        app_actions=[make_action(1, "0"), make_action(2, "1")],
        spu_map=[make_spu_mapping("cap", "hats"), make_spu_mapping("cap", "gifts")],
        preference_grades=[
            make_grade("hats", 0.5),
            make_grade("gifts", 0.4),
            make_grade("no goods", 0.9),
        ],
    )
    assert_same_rows(
        store_recommended_lists(sources, warehouse, DAY).drop("imp_date", "cid_title"),
        [
            (3, 0, "hats", "recommendation", True),
            (1, 1, "mug", "operation", False),
            (2, 2, "lamp", "operation", False),
        ],
    )
    with pytest.raises(ValueError):
        store_recommended_lists(sources, warehouse, 20211131)
    store_recommended_lists(make_sources(spark), warehouse, DAY)
    assert warehouse.read(RECOMMENDED_LIST).isEmpty()
