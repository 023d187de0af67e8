from rankflow import ALL_DAYS, Days
from rankflow.jobs import daily, reports, restatement
from rankflow.operators.rankings import compute_position_ranks, compute_sales_ranks
from rankflow.storage.rank_tables import POSITION_RANK, SALES_RANK
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at, list_data_files
from tests.support.tables import (
    DAY,
    make_action,
    make_spu_mapping,
    make_goods_snapshot,
    make_sources,
    order,
    make_minimal_tables,
)


def test_catch_up_rewrites_only_days_affected_by_new_loads(spark, warehouse):
    tables = make_minimal_tables(DAY, DAY + 1, DAY + 2)
    initial_sources = make_sources(
        spark, **tables | {"app_actions": tables["app_actions"][:4]}
    )
    assert restatement.catch_up_position_ranks(initial_sources, warehouse) == Days.of(
        [DAY, DAY + 1]
    )
    files_before = list_data_files(warehouse, POSITION_RANK, DAY + 1)

    tables["app_actions"].append(make_action(1, "9", load_hour=(DAY + 2) * 100))
    updated_sources = make_sources(spark, **tables)
    with stopping_at("append", restatement.PROCESSED_LOADS.name):
        restatement.catch_up_position_ranks(updated_sources, warehouse)
    assert restatement.catch_up_position_ranks(updated_sources, warehouse) == Days.of(
        [DAY, DAY + 2]
    )

    assert not restatement.catch_up_position_ranks(updated_sources, warehouse)
    assert list_data_files(warehouse, POSITION_RANK, DAY + 1) == files_before
    assert_same_rows(
        warehouse.read(POSITION_RANK), compute_position_ranks(updated_sources)
    )


def test_catch_up_reprocesses_partially_loaded_hour(spark, warehouse):
    tables = make_minimal_tables(DAY)
    partial_sources = make_sources(
        spark, **tables | {"app_actions": tables["app_actions"][:1]}
    )
    restatement.catch_up_position_ranks(partial_sources, warehouse)
    restatement.catch_up_position_ranks(make_sources(spark, **tables), warehouse)
    assert warehouse.read(POSITION_RANK).count() == 2


def test_report_reflects_catch_up_and_mapping_change(spark, warehouse):
    def assert_report_distances(*distances):
        assert_same_rows(
            reports.disagreement_report(warehouse, DAY, DAY, "Show"),
            [(DAY, *distances)],
        )

    tables = make_minimal_tables(DAY)
    daily.store_all_ranks(make_sources(spark, **tables), warehouse, DAY)
    assert_report_distances(1.0, 0.0, 1.0)
    tables["app_actions"].append(make_action(1, "9", load_hour=(DAY + 2) * 100))
    restatement.catch_up_position_ranks(make_sources(spark, **tables), warehouse)
    assert_report_distances(0.0, 0.0, 0.0)

    remapped_sources = make_sources(
        spark, **tables, spu_map=[make_spu_mapping("lamp", "mug")]
    )
    with stopping_at("replace", SALES_RANK.name):
        restatement.restate_mapping(remapped_sources, warehouse)
    restatement.restate_mapping(remapped_sources, warehouse)
    assert_report_distances(None, None, None)
    assert_same_rows(warehouse.read(SALES_RANK), compute_sales_ranks(remapped_sources))


def test_late_refund_restates_original_sale_day(spark, warehouse):
    refunded_order = order("lamp", 5)
    only_sale_of_day = order("lamp", 1, DAY + 2)
    initial_orders = [
        refunded_order,
        *[order("mug", 2)] * 2,
        order("mug", 1, DAY + 1),
        only_sale_of_day,
    ]
    tables = make_minimal_tables(*range(DAY, DAY + 4)) | {
        "trade_orders": initial_orders
    }
    restatement.store_net_sales_ranks(
        make_sources(spark, **tables), warehouse, (DAY, DAY + 2)
    )
    files_before = list_data_files(warehouse, restatement.NET_SALES_RANK, DAY + 1)

    refund_fields = {
        "imp_date": DAY + 3,
        "order_status": "refunded",
        "is_order_pay_today": 0,
    }
    tables["trade_orders"] = [
        *initial_orders,
        refunded_order | refund_fields,
        only_sale_of_day | refund_fields,
    ]
    written_days = restatement.store_net_sales_ranks(
        make_sources(spark, **tables), warehouse, DAY + 3
    )

    assert written_days == Days.of([DAY, DAY + 2, DAY + 3])
    assert (
        list_data_files(warehouse, restatement.NET_SALES_RANK, DAY + 1) == files_before
    )
    assert_same_rows(
        warehouse.read(restatement.NET_SALES_RANK),
        [(DAY, "Show", "mug", 2, 1), (DAY + 1, "Show", "mug", 1, 1)],
    )


def test_corrected_mapping_restates_ranks_and_scores(spark, warehouse):
    tables = make_minimal_tables(DAY, DAY + 1)
    tables["goods_snapshots"].append(make_goods_snapshot(3, "red mug"))
    tables["app_actions"].append(make_action(3, "8"))
    tables["trade_orders"].append(order("spare bulb", 2))
    initial_sources = make_sources(
        spark, **tables, spu_map=[make_spu_mapping("spare bulb", "mug")]
    )
    daily.store_position_ranks(initial_sources, warehouse, ALL_DAYS)
    daily.store_sales_ranks(initial_sources, warehouse, ALL_DAYS)
    files_before = list_data_files(warehouse, POSITION_RANK, DAY + 1)

    corrected_mapping = [
        make_spu_mapping("red mug", "mug"),
        make_spu_mapping("spare bulb", "lamp"),
    ]
    remapped_sources = make_sources(spark, **tables, spu_map=corrected_mapping)
    changes = [("mug", 1, 2), ("lamp", 2, 1), ("red mug", 3, None)]
    expected = [("position", DAY, "Show", *change) for change in changes]
    assert_same_rows(restatement.restate_mapping(remapped_sources, warehouse), expected)

    # Sales are restated even though only their totals changed, not their ranks.
    assert_same_rows(warehouse.read(SALES_RANK), compute_sales_ranks(remapped_sources))
    assert_same_rows(
        warehouse.read(POSITION_RANK), compute_position_ranks(remapped_sources)
    )
    assert restatement.restate_mapping(remapped_sources, warehouse).isEmpty()
    assert_same_rows(
        warehouse.read(restatement.MAPPING_CHANGES), [(*row, 1) for row in expected]
    )
    assert list_data_files(warehouse, POSITION_RANK, DAY + 1) == files_before
