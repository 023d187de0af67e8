"""Scalability tests: check the properties that bound disk and memory use on small synthetic inputs."""

from pathlib import Path
from threading import Barrier
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rankflow import Days
from rankflow.analytics.agreement import compute_top_k_overlap
from rankflow.analytics.attribution import attribute_orders
from rankflow.analytics.kendall import compute_kendall_correlations
from rankflow.analytics.scoreboard import find_largest_rank_gaps
from rankflow.analytics.trends import compute_day_over_day_changes
from rankflow.analytics.visits import sessionize_actions
from rankflow.jobs import daily, ingest, refresh, restatement
from rankflow.jobs.compaction import HOURLY_ACTION_LOG
from rankflow.jobs.recommended_lists import store_recommended_lists
from rankflow.models.consensus import rank_by_median
from rankflow.models.imputation import compute_imputed_distances
from rankflow.models.position_bias import estimate_slot_biases
from rankflow.models.uplift import recommend_slots
from rankflow.operators.collection import build_rank_collection, merge_ranks
from rankflow.operators.filling import fill_ranks
from rankflow.operators.groups import ROWS_PER_TASK_KEY
from rankflow.operators.impressions import (
    parse_actions,
    attach_entry_weights,
    attach_spu_weights,
)
from rankflow.operators.nearest import find_nearest_sets
from rankflow.operators.rankings import rank_all
from rankflow.runtime import get_shared_dir
from rankflow.sources.files import read_stream
from rankflow.storage import compaction
from rankflow.streaming import batches, landing, ranks, slot_changes
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.deliveries import write_delivery, json_line
from tests.support.effort import shuffled_by
from tests.support.faults import list_data_files
from tests.support.tables import (
    DAY,
    make_action,
    content,
    make_spu_mapping,
    make_df,
    make_goods_snapshot,
    make_grade,
    make_sources,
    order,
    make_ranked_lists,
    make_minimal_tables,
    write_table,
)


@pytest.fixture
def small_tasks(configure):
    configure(ROWS_PER_TASK_KEY, 50)


def count_nonempty_partitions(df):
    return (
        df.select(F.spark_partition_id(), F.struct("*")).toPandas().iloc[:, 0].nunique()
    )


def make_concordant_lists(spark, *days):
    """Build lists for 100 titles per day, each with ten SPUs ordered identically in all three rankings."""
    entries = [
        (day, f"title {i}", r) for day in days for i in range(100) for r in range(1, 11)
    ]
    return make_ranked_lists(
        spark, [(day, title, f"spu {r}", r, r, r) for day, title, r in entries]
    )


def make_large_sources(spark, **tables):
    """Build sources for 100 titles, each with ten goods graded in display order and a sale of the last."""
    titles = [f"title {i}" for i in range(100)]
    return make_sources(
        spark,
        app_actions=[
            make_action(i, str(i), title) for title in titles for i in range(10)
        ],
        content_snapshots=[content(title, title) for title in titles],
        goods_snapshots=[make_goods_snapshot(i, f"spu {i}") for i in range(10)],
        trade_orders=[order("spu 9", cid=title) for title in titles],
        preference_grades=[
            make_grade(f"spu {i}", 1 - i / 10, t) for t in titles for i in range(10)
        ],
        **tables,
    )


def test_ingestion_does_not_cache_input_or_leave_intermediate_files(
    spark, warehouse, tmp_path
):
    write_delivery(tmp_path / f"load_date={DAY}", [json_line(make_action()), "{"])
    step_dirs_before = set(Path(get_shared_dir(spark)).glob("step_*"))
    with mock.patch.object(type(spark.range(0)), "persist") as mock_persist:
        ingest.ingest_action_log(warehouse, str(tmp_path))
    assert not mock_persist.called
    assert set(Path(get_shared_dir(spark)).glob("step_*")) == step_dirs_before
    summary_df = ingest.summarize_action_loads(warehouse)
    assert_same_rows(summary_df.select("quarantined", "stored"), [(1, 1)])


def test_kendall_pair_counting_sizes_partitions_for_all_digits(spark, configure):
    configure(ROWS_PER_TASK_KEY, 200)
    correlations_df = compute_kendall_correlations(
        fill_ranks(make_concordant_lists(spark, DAY))
    )
    assert count_nonempty_partitions(correlations_df) > 20
    assert_same_rows(correlations_df.select("concordant", "tau_b"), [(45, 1.0)] * 300)


def test_nearest_set_search_does_not_shuffle_all_similar_pairs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sets_df = spark.range(2000).selectExpr("id", "array(-1, -2, -3, -4, id) AS tokens")
    with shuffled_by(spark) as shuffle_metrics:
        matches_df = find_nearest_sets(
            sets_df.where("id < 1000"), sets_df.where("id >= 1000"), 0.5
        )
    assert shuffle_metrics.rows < 1000 * 1000 / 2
    assert_same_rows(matches_df.select("similarity").distinct(), [(4 / 6,)])
    assert matches_df.count() >= 980


def test_landing_shuffles_each_action_once(spark, warehouse, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(batches, "EVENTS_PER_TASK", 300, raising=False)
    rows = [make_action(at=f"{DAY + i % 2} 10:00") for i in range(1000)]
    first_batch, second_batch = (
        make_sources(spark, app_actions=r) for r in (rows[:100], rows + rows[-100:])
    )
    batch_log = batches.BatchLog(warehouse, landing.DISTINCT_ACTIONS)
    batch_log.add_new_events(first_batch.app_actions, 0, "imp_hour")
    with shuffled_by(spark) as shuffle_metrics:
        batch_log.add_new_events(second_batch.app_actions, 1, "imp_hour")
    assert shuffle_metrics.rows < 1300
    landed_df = warehouse.read(landing.DISTINCT_ACTIONS).select("event_id")
    assert_same_rows(landed_df, [(row["event_id"],) for row in rows])


def test_recommended_lists_shuffle_goods_once(spark, warehouse):
    sources = make_sources(
        spark,
        goods_snapshots=[make_goods_snapshot(goods_id) for goods_id in range(100)] * 2,
        preference_grades=[make_grade(name=f"title {i}") for i in range(50)],
    )
    with shuffled_by(spark) as shuffle_metrics:
        lists_df = store_recommended_lists(sources, warehouse, DAY)
    assert shuffle_metrics.rows < 1.5 * 5000
    assert_same_rows(
        lists_df.select("goods_id", "item_idx"), [(i, i) for i in range(100)] * 50
    )


def test_restatement_compares_and_writes_in_one_shuffle(spark, warehouse):
    daily.store_position_ranks(make_large_sources(spark), warehouse, DAY)
    remapped_sources = make_large_sources(
        spark, spu_map=[make_spu_mapping("spu 0", "first")]
    )
    with shuffled_by(spark) as shuffle_metrics:
        changes_df = restatement.restate_mapping(remapped_sources, warehouse)
    assert shuffle_metrics.rows < 6000
    position_changes_df = changes_df.where("ranking = 'position'").select(
        "spu", "old_rank", "new_rank"
    )
    assert_same_rows(
        position_changes_df, [("spu 0", 1, None), ("first", None, 1)] * 100
    )


def test_refresh_builds_all_three_rankings_concurrently(spark, warehouse, monkeypatch):
    start_barrier = Barrier(3, timeout=60)
    for name in ("store_position_ranks", "store_sales_ranks", "store_preference_ranks"):

        def store_after_barrier(*args, store=getattr(daily, name)):
            start_barrier.wait()
            store(*args)

        monkeypatch.setattr(daily, name, store_after_barrier)
    refresh.refresh_ranks(make_sources(spark, **make_minimal_tables(DAY)), warehouse)
    distances_df = refresh.read_distances_before_and_after(warehouse)
    assert_same_rows(distances_df.select("n", "r1_r2"), [(2, 1.0)])


def test_sessionization_shuffles_each_action_once(spark):
    rows = [
        make_action(goods_id, user_id=user)
        for user in range(20)
        for goods_id in range(50)
    ]
    with shuffled_by(spark) as shuffle_metrics:
        sessions_df = sessionize_actions(
            make_sources(spark, app_actions=rows).app_actions
        )
        counts = to_tuples(sessions_df.select("actions", "goods_seen"))
    assert shuffle_metrics.rows < 1.5 * len(rows)
    assert counts == [(50, 50)] * 20


def test_day_over_day_partitions_scale_with_row_count(spark, small_tasks):
    changes_df = compute_day_over_day_changes(
        make_concordant_lists(spark, DAY, DAY + 1).rows
    )
    assert count_nonempty_partitions(changes_df) > 20
    assert_same_rows(changes_df.select("kept", "footrule"), [(10, 0.0)] * 300)


def test_compaction_uses_one_task_per_output_file(spark, warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 20_000)
    action_df = parse_actions(
        make_sources(spark, app_actions=[make_action()]).app_actions
    )
    warehouse.extend(HOURLY_ACTION_LOG, action_df.crossJoin(spark.range(60_000)))
    compaction.rewrite_days(warehouse, HOURLY_ACTION_LOG, Days.of([DAY]))
    assert len(list_data_files(warehouse, HOURLY_ACTION_LOG)) == 3
    assert warehouse.read(HOURLY_ACTION_LOG).count() == 60_000


def test_imputation_partitions_scale_with_row_count(spark, small_tasks):
    distances_df = compute_imputed_distances(make_concordant_lists(spark, DAY, DAY + 1))
    assert count_nonempty_partitions(distances_df) > 20
    assert_same_rows(distances_df.select("n", "r1_r2"), [(10, 0.0)] * 200)


def test_consensus_partitions_scale_with_row_count(spark, small_tasks):
    consensus_df = rank_by_median(merge_ranks(rank_all(make_large_sources(spark))))
    assert count_nonempty_partitions(consensus_df) > 20
    assert consensus_df.where("consensus_rank = r1").count() == 1000


def test_rank_filling_and_rank_gap_partitions_scale_with_row_count(spark, small_tasks):
    filled_df = fill_ranks(
        build_rank_collection(rank_all(make_large_sources(spark)))
    ).rows
    gaps_df = find_largest_rank_gaps(filled_df, size=1)
    assert (
        count_nonempty_partitions(filled_df) > 20
        and count_nonempty_partitions(gaps_df) > 10
    )
    assert_same_rows(gaps_df.select("spu", "gap"), [("spu 0", 9)] * 100)


def test_top_k_overlap_partitions_scale_with_row_count(spark, small_tasks):
    overlaps_df = compute_top_k_overlap(
        merge_ranks(rank_all(make_large_sources(spark)))
    )
    assert count_nonempty_partitions(overlaps_df) > 20
    assert_same_rows(overlaps_df.select("shared"), [(1,), (1,), (10,)] * 100)


def test_attribution_prunes_impressions_outside_lookback_window(
    spark, configure, small_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    old_impressions = [
        make_action(at=f"{DAY - 2} 10:{m:02}:{s:02}")
        for m in range(20)
        for s in range(50)
    ]
    last_impression = make_action(at=f"{DAY - 1} 12:00")
    sources = make_sources(
        spark, app_actions=[*old_impressions, last_impression], trade_orders=[order()]
    )
    with shuffled_by(spark) as shuffle_metrics:
        attributed_orders = to_tuples(
            attribute_orders(sources.trade_orders, sources.app_actions)
        )
    assert shuffle_metrics.rows < 1.5 * len(old_impressions)
    assert [row[2:] for row in attributed_orders] == [
        (last_impression["event_id"], 1, 86_400)
    ]


def test_slot_changes_shuffle_each_impression_once(spark, warehouse, tmp_path):
    rows = [
        make_action(1, slot, at=f"{DAY} 1{slot}:00")
        for slot in "05"
        for _ in range(500)
    ]
    write_table(tmp_path / "part.parquet", "app_actions", rows)
    stream_df = read_stream(spark, "app_actions", str(tmp_path))
    with shuffled_by(spark) as shuffle_metrics:
        slot_changes.start_slot_changes(stream_df, warehouse).awaitTermination()
    assert shuffle_metrics.rows < 1.5 * len(rows)
    changes_df = warehouse.read(slot_changes.SLOT_CHANGES)
    assert_same_rows(changes_df.select("old_slot", "new_slot"), [(1, 6)])


def test_mapped_goods_are_counted_and_joined_in_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    catalog = [make_goods_snapshot(goods_id) for goods_id in (0, *range(1000))]
    sources = make_sources(
        spark, goods_snapshots=catalog, spu_map=[make_spu_mapping("mug", "cups")]
    )
    impressions_df = make_df(
        spark, "imp_date bigint, goods_id bigint", [(DAY, 0), (DAY, 1)]
    )
    with shuffled_by(spark) as shuffle_metrics:
        weighted_rows = to_tuples(attach_spu_weights(impressions_df, sources))
    assert shuffle_metrics.rows < 2.5 * len(catalog)
    assert_same_rows(weighted_rows, [(DAY, 0, "cups", 2), (DAY, 1, "cups", 1)])


def test_position_bias_fit_does_not_reshuffle_on_each_iteration(spark):
    rows = [
        make_action(i, slot, ei=ei)
        for i in range(500)
        for slot in "01"
        for ei in ("imp", "click")
    ]
    actions_df = make_sources(spark, app_actions=rows + rows[:100]).app_actions
    with shuffled_by(spark) as shuffle_metrics:
        biases = to_tuples(estimate_slot_biases(actions_df))
    assert shuffle_metrics.rows < 2.5 * len(rows)
    assert_same_rows(biases, [(1, 500, 500, 1.0), (2, 500, 500, 1.0)])


def test_slots_are_reassigned_in_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    slots = [
        (DAY, f"title {t}", f"spu {i}", 10.0 - i) for t in range(100) for i in range(10)
    ]
    schema = "imp_date bigint, cid_title string, spu string, new_item_idx double"
    recommended_df = recommend_slots(
        make_df(spark, schema, slots), make_large_sources(spark).preference_grades
    )
    with shuffled_by(spark) as shuffle_metrics:
        result = to_tuples(recommended_df)
    assert shuffle_metrics.rows == len(slots)
    assert_same_rows(result, [(*row, 11 - row[3]) for row in slots])


def test_live_distances_aggregate_stored_sums_once(spark, warehouse, tmp_path):
    tables = {
        "app_actions": [make_action(i) for i in range(1000)],
        "trade_orders": [order()],
        "preference_grades": [make_grade("mug")],
    }
    for name, rows in tables.items():
        write_table(tmp_path / name / "part.parquet", name, rows)
    streams = [read_stream(spark, name, str(tmp_path / name)) for name in tables]
    sources = make_sources(
        spark, content_snapshots=[content()], goods_snapshots=[make_goods_snapshot()]
    )
    with shuffled_by(spark) as shuffle_metrics:
        ranks.start_distances(*streams, sources, warehouse).awaitTermination()
    assert shuffle_metrics.rows < 2.5 * 1000
    assert_same_rows(
        warehouse.read(ranks.LIVE_DISTANCES), [(DAY, "Show", 1, None, None, None)]
    )


def test_slot_changes_shuffle_each_hourly_slot_twice(spark, warehouse, tmp_path):
    rows = [
        make_action(i, at=f"{DAY} {hour}:00") for i in range(500) for hour in (10, 11)
    ]
    write_table(
        tmp_path / "part.parquet",
        "app_actions",
        [*rows, make_action(1, "5", at=f"{DAY} 12")],
    )
    stream_df = read_stream(spark, "app_actions", str(tmp_path))
    with shuffled_by(spark) as shuffle_metrics:
        slot_changes.start_slot_changes(stream_df, warehouse).awaitTermination()
    assert shuffle_metrics.rows < 3.5 * len(rows)
    changes_df = warehouse.read(slot_changes.SLOT_CHANGES)
    assert_same_rows(changes_df.select("goods_id", "old_slot", "new_slot"), [(1, 1, 6)])


def test_large_goods_catalog_join_is_partitioned_without_sort(
    spark, small_tasks, capsys
):
    sources = make_sources(
        spark, goods_snapshots=[make_goods_snapshot(i) for i in (0, *range(2000))]
    )
    impressions_df = make_df(
        spark, "imp_date bigint, goods_id bigint", [(DAY, i) for i in range(-1, 2000)]
    )
    weighted_df = attach_spu_weights(impressions_df, sources)
    weighted_df.explain()
    assert (
        count_nonempty_partitions(weighted_df) > 20
        and "Sort" not in capsys.readouterr().out
    )
    assert_same_rows(weighted_df, [(DAY, i, "mug", 1 if i else 2) for i in range(2000)])


def test_large_content_catalog_join_is_partitioned_without_sort(
    spark, small_tasks, capsys
):
    catalog = [content(str(i)) for i in (0, *range(2000))]
    sources = make_sources(
        spark, content_snapshots=catalog, goods_snapshots=[make_goods_snapshot()]
    )
    rows = [(DAY, cid, 1) for cid in (None, *map(str, range(2000)))]
    impressions_df = make_df(
        spark, "imp_date bigint, cid string, goods_id bigint", rows
    )
    weighted_df = attach_entry_weights(impressions_df, sources)
    weighted_df.explain()
    assert (
        count_nonempty_partitions(weighted_df) > 20
        and "Sort" not in capsys.readouterr().out
    )
    expected = [(None, 1), ("Show", 2), *[("Show", 1)] * 1999]
    assert_same_rows(weighted_df.select("cid_title", "copies"), expected)
