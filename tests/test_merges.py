import pytest

from rankflow import Days
from rankflow.jobs import merges
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at
from tests.support.tables import DAY, content, make_goods_snapshot, make_sources, order


@pytest.fixture
def changes(spark):
    rows = [
        order(order_id=1, order_status="created"),
        order(order_id=2, order_status="closed"),
        *[order(day=DAY + 1, order_id=1, order_status="paid")] * 2,
        order(None, day=DAY + 2, order_id=1, order_status=None),
        order(day=DAY + 2, order_id=3),
    ]
    return make_sources(spark, trade_orders=rows)


def get_order_states(warehouse):
    return merges.read_current_orders(warehouse).drop(
        "product_num", "cid", "order_pay_time"
    )


@pytest.mark.parametrize(
    "batches",
    [[DAY, (DAY + 1, DAY + 2)], [DAY + 2, DAY, (DAY, DAY + 2)]],
    ids=["in order", "out of order and overlapping"],
)
def test_order_states_are_independent_of_batching(changes, warehouse, batches):
    for batch in batches:
        merges.merge_order_changes(changes, warehouse, batch)
    assert not merges.merge_order_changes(changes, warehouse, batches[0])
    assert_same_rows(
        get_order_states(warehouse),
        [
            (1, DAY, DAY + 2, 3, None, None),
            (2, DAY, DAY, 1, "closed", "mug"),
            (3, DAY + 2, DAY + 2, 1, "paid", "mug"),
        ],
    )


def test_merge_rewrites_only_affected_partitions(changes, warehouse):
    merges.merge_order_changes(changes, warehouse, (DAY, DAY + 1))
    assert merges.merge_order_changes(changes, warehouse, DAY + 2) == Days.of(
        [DAY + 1, DAY + 2]
    )


def test_uncommitted_merge_does_not_affect_order_states(changes, warehouse):
    merges.merge_order_changes(changes, warehouse, DAY + 1)
    with stopping_at("append", "order_state_commits"):
        merges.merge_order_changes(changes, warehouse, DAY + 2)
    assert_same_rows(
        get_order_states(warehouse), [(1, DAY + 1, DAY + 1, 1, "paid", "mug")]
    )

    merges.merge_order_changes(changes, warehouse, DAY)
    expected = [(1, DAY, DAY + 1, 2, "paid", "mug"), (2, DAY, DAY, 1, "closed", "mug")]
    assert_same_rows(get_order_states(warehouse), expected)


def test_goods_are_delisted_and_relisted(spark, warehouse):
    snapshots = [
        make_goods_snapshot(1, "b"),
        make_goods_snapshot(1, "a"),
        make_goods_snapshot(2, None),
        make_goods_snapshot(None, "x", DAY + 1),
    ]
    sources = make_sources(
        spark, goods_snapshots=[*snapshots, make_goods_snapshot(1, None, DAY + 2)]
    )
    merges.merge_goods_snapshots(sources, warehouse, DAY)
    merges.merge_goods_snapshots(sources, warehouse, DAY + 1)
    delisted_row = (2, DAY, DAY, 1, None, False)
    assert_same_rows(
        merges.read_current_goods(warehouse),
        [(1, DAY, DAY, 1, "a", False), delisted_row],
    )

    assert merges.merge_goods_snapshots(
        sources, warehouse, (DAY, DAY + 2)
    ) == Days.parse(DAY + 2)
    assert not merges.merge_goods_snapshots(sources, warehouse, DAY)
    assert_same_rows(
        merges.read_current_goods(warehouse),
        [(1, DAY, DAY + 2, 2, "a", True), delisted_row],
    )


def test_title_change_or_missing_snapshot_closes_validity_period(spark, warehouse):
    titles_by_hour = {1: "A", 2: "A", 3: "B", 4: "A", 6: "A", 7: None, 8: None}
    snapshots = [
        content("c", title, hour=hour) for hour, title in titles_by_hour.items()
    ]
    sources = make_sources(spark, content_snapshots=[*snapshots, content(None, hour=5)])
    history_df = merges.store_title_history(sources, warehouse)
    assert_same_rows(
        history_df.selectExpr(
            "valid_from % 100", "valid_to % 100", "b_title", "snapshots"
        ),
        [
            (1, 3, "A", 2),
            (3, 4, "B", 1),
            (4, 5, "A", 1),
            (6, 7, "A", 1),
            (7, None, None, 2),
        ],
    )
