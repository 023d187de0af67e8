"""Test streaming jobs with out-of-order micro-batches and mid-batch failures."""

import uuid

import pytest

from rankflow import ALL_DAYS, Sources
from rankflow.plans.distances import DISAGREEMENT_BY_TITLE_SQL
from rankflow.plans.ranks import POSITION_RANKS_SQL
from rankflow.sources.files import read_stream
from rankflow.sources.schemas import APP_ACTIONS
from rankflow.streaming import (
    batches,
    click_matches,
    landing,
    ranks,
    slot_changes,
    trending,
)
from rankflow.streaming.batches import (
    BatchLog,
    define_batch_table,
    start_job,
    make_sum_combiner,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import stopping_at, list_data_files
from tests.support.odd_shop import odd_shop
from tests.support.tables import (
    DAY,
    make_action,
    make_df,
    make_sources,
    order,
    make_minimal_tables,
    write_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a new file and streams all of the table's files."""

    def append_and_read_stream(rows, table="app_actions"):
        write_table(tmp_path / table / f"{uuid.uuid4().hex}.parquet", table, rows)
        return read_stream(spark, table, str(tmp_path / table), files_per_batch=1)

    return append_and_read_stream


def make_click(**overrides):
    return make_action(ei="click", **overrides)


def test_micro_batches_use_adaptive_query_execution(arrive, warehouse):
    settings = []

    def record_aqe_setting(batch_df, _):
        settings.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    start_job(
        arrive([make_action()]), warehouse, "probe", record_aqe_setting, None
    ).awaitTermination()
    assert settings == [(1, "true")]


def test_compaction_bounds_file_and_row_counts_despite_failure(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "SPARE_FILES", 1)
    table = define_batch_table("sums", "Partial sums", {"units": "bigint"})
    batch_df = make_df(
        spark, "imp_date bigint, units bigint", [(DAY, 1), (DAY + 1, 10)]
    )
    batch_log = BatchLog(warehouse, table, make_sum_combiner("imp_date"))
    for batch_id in range(11):
        if batch_id == 3:
            with stopping_at("replace", table.name):
                batch_log.add(batch_df, batch_id)
            # Worst-case failure: the partition's old files are deleted but not yet replaced.
            warehouse.clear(table, (DAY,))
            batch_log = BatchLog(warehouse, table, make_sum_combiner("imp_date"))
        batch_log.add(batch_df, batch_id)
        assert (
            len(list_data_files(warehouse, table)) <= 6
            and warehouse.read(table).count() <= 8
        )
    assert list(warehouse.days(table)) == [DAY, DAY + 1]
    assert_same_rows(
        batch_log.read(ALL_DAYS).select("imp_date", "units"),
        [(DAY, 11), (DAY + 1, 110)],
    )


def test_streaming_position_ranks_match_batch_job(spark, arrive, warehouse, odd_dir):
    sources = Sources.from_folder(spark, odd_dir)
    actions = odd_shop()["app_actions"]
    with stopping_at("replace", ranks.LIVE_POSITION_RANK.name):
        ranks.start_position_ranks(
            arrive(actions[::2]), sources, warehouse
        ).awaitTermination()
    ranks.start_position_ranks(
        arrive(actions[1::2]), sources, warehouse
    ).awaitTermination()
    assert_matches_sql(
        warehouse.read(ranks.LIVE_POSITION_RANK), POSITION_RANKS_SQL, odd_dir
    )


def test_spu_can_leave_and_reenter_sales_leaderboard(spark, arrive, warehouse):
    sources = make_sources(spark, **make_minimal_tables(DAY, DAY + 1))

    def run_and_get_top_seller(*rows):
        stream = arrive(rows, "trade_orders")
        ranks.start_sales_board(stream, sources, warehouse, size=1).awaitTermination()
        leaderboard_df = warehouse.read(ranks.SALES_BOARD).where(f"imp_date = {DAY}")
        return leaderboard_df.select("spu", "tot_product_num")

    assert_same_rows(
        run_and_get_top_seller(order("mug", 3), order(day=DAY + 1)), [("mug", 3)]
    )
    files_before = list_data_files(warehouse, ranks.SALES_BOARD, DAY + 1)
    assert_same_rows(run_and_get_top_seller(*[order("lamp", 2)] * 2), [("lamp", 4)])
    assert_same_rows(run_and_get_top_seller(order("lamp", -2)), [("mug", 3)])
    assert list_data_files(warehouse, ranks.SALES_BOARD, DAY + 1) == files_before


def test_distances_are_independent_of_stream_arrival_order(
    spark, arrive, warehouse, odd_dir
):
    sources = Sources.from_folder(spark, odd_dir)
    tables = odd_shop()

    def run_job(**row_slices):
        streams = [
            arrive(tables[name][row_slice], name)
            for name, row_slice in row_slices.items()
        ]
        ranks.start_distances(*streams, sources, warehouse).awaitTermination()

    no_rows, all_rows = slice(0), slice(None)
    with stopping_at("extend", "live_distances_sales"):
        run_job(
            app_actions=slice(900), trade_orders=all_rows, preference_grades=no_rows
        )
    run_job(
        app_actions=slice(900, None), trade_orders=no_rows, preference_grades=no_rows
    )
    run_job(app_actions=no_rows, trade_orders=no_rows, preference_grades=all_rows)
    assert_matches_sql(
        warehouse.read(ranks.LIVE_DISTANCES), DISAGREEMENT_BY_TITLE_SQL, odd_dir
    )


def test_landing_deduplicates_actions_across_batches(arrive, warehouse):
    late_action = make_action(
        at="20211031 23:10", load_hour=2021110102, event_time=None
    )
    early_action = make_action(ei=None, load_hour=DAY * 100 + 9)
    for batch in (
        [late_action, late_action],
        [early_action],
        [],
        [late_action, early_action],
    ):
        stream = arrive(batch)
    landing.start_landing(stream, warehouse).awaitTermination()

    landed_df = warehouse.read(landing.DISTINCT_ACTIONS)
    expected = [
        tuple(row[name] for name in APP_ACTIONS) for row in (late_action, early_action)
    ]
    assert_same_rows(landed_df.select(*APP_ACTIONS), expected)
    expected_lateness = [(2021103123, "imp", 1, 1, 3), (DAY * 100 + 10, None, 1, 0, 0)]
    assert_same_rows(landing.compute_hourly_lateness(landed_df), expected_lateness)


def test_trending_windows_span_midnight_in_both_directions(arrive, warehouse):
    def run_job(*rows):
        trending.start_trending_goods(
            arrive(rows), warehouse, size=1
        ).awaitTermination()

    pre_midnight_click = make_click(goods_id=2, at="20211031 23:59")
    with stopping_at("replace", trending.TRENDING_GOODS.name):
        run_job(pre_midnight_click)
    run_job(
        make_click(goods_id=3, at="20211101 01:00"),
        make_click(goods_id=3, at="20211101 01:59"),
    )
    run_job(
        pre_midnight_click,
        pre_midnight_click,
        make_click(goods_id=1, at="20211031 22:00"),
        make_click(goods_id=None),
        make_action(),
    )
    assert_same_rows(
        warehouse.read(trending.TRENDING_GOODS).select(
            "window_start", "goods_id", "click_count"
        ),
        [(hour, 1, 1) for hour in (2021103120, 2021103121, 2021103122)]
        + [(hour, 3, 2) for hour in (2021103123, 2021110100, 2021110101)],
    )


def test_clicks_match_impressions_regardless_of_arrival_order(arrive, warehouse):
    def run_job(*rows):
        click_matches.start_click_matches(arrive(rows), warehouse).awaitTermination()
        return click_matches.read_matched_clicks(warehouse)

    click = make_click(event_id=1, at="20211101 00:05")
    unmatched_clicks = [
        make_click(event_id=2, user_id=None),
        make_click(event_id=3, event_time=None),
    ]
    expected_unmatched = [(2, None, None, None), (3, None, None, None)]
    matches_df = run_job(click, *unmatched_clicks, make_action(user_id=None))
    assert_same_rows(matches_df, [(1, None, None, None), *expected_unmatched])

    boundary_impression = make_action(item_idx=" 7", event_id=4, at="20211031 23:55")
    with stopping_at("extend", click_matches.CLICK_MATCHES.name):
        run_job(
            boundary_impression, make_action(event_id=5, at="20211031 23:54:59.999999")
        )
    matches_df = run_job(
        click, boundary_impression, make_click(event_id=6, at="20211031 23:55")
    )
    assert_same_rows(
        matches_df,
        [(1, 4, " 7", 600_000), (6, 4, " 7", 0), (6, 5, "0", 0), *expected_unmatched],
    )


def test_late_impressions_add_and_retract_slot_changes(arrive, warehouse):
    def run_job(*rows):
        slot_changes.start_slot_changes(arrive(rows), warehouse).awaitTermination()
        return warehouse.read(slot_changes.SLOT_CHANGES).drop(
            "cid", "goods_id", "imp_date"
        )

    tied_impressions = [
        make_action(1, "0", at="20211101 08:00"),
        *[make_action(1, "4", at="20211101 08:30")] * 2,
    ]
    changes_df = run_job(
        *tied_impressions,
        make_action(1, "5", at="20211120 09:00"),
        make_action(1, "top"),
    )
    assert_same_rows(changes_df, [(2021112009, 2021110108, 1, 6)])
    with stopping_at("replace", slot_changes.SLOT_CHANGES.name):
        run_job(make_action(1, "4", at="20211110 12:00"))
    assert_same_rows(run_job(), [(2021111012, 2021110108, 1, 5)])


def test_slot_changes_handle_out_of_order_batches(arrive, warehouse):
    item_idx_by_hour = {
        "1101 08": "0",
        "1120 08": "3",
        "1120 09": "6",
        "1110 08": "9",
        "1120 07": "8",
    }
    for hour, item_idx in item_idx_by_hour.items():
        stream = arrive([make_action(1, item_idx, at=f"2021{hour}:00")])
        slot_changes.start_slot_changes(stream, warehouse).awaitTermination()
    assert_same_rows(
        warehouse.read(slot_changes.SLOT_CHANGES).select(
            "imp_hour", "old_slot", "new_slot"
        ),
        [(2021111008, 1, 10), (2021112008, 9, 4), (2021112009, 4, 7)],
    )
