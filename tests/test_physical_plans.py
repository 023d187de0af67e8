"""Test the physical plan properties that matter at scale: scan pruning, shuffles and skew handling."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rankflow import ALL_DAYS, Days, Sources
from rankflow.analytics.sales import get_best_sellers
from rankflow.jobs.ingest import ingest_action_log
from rankflow.jobs.restatement import filter_loaded_since
from rankflow.operators import orders, rankings
from rankflow.operators.filling import fill_ranks
from rankflow.operators.groups import MAX_GROUP_ROWS_KEY
from rankflow.operators.impressions import get_card_impressions
from rankflow.operators.joins import join_aggregate, prefilter_by_keys
from rankflow.plans.distances import disagreement_by_title
from rankflow.storage.rank_tables import RANK_COLLECTION
from tests.support.compare import assert_same_rows
from tests.support.deliveries import write_delivery, json_line
from tests.support.tables import DAY, make_action, make_df, make_ranked_lists


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def tiny_skew_limits(configure):
    """Disable broadcast joins and lower the AQE thresholds so small inputs trigger skew join handling."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def test_position_job_scans_log_once_with_day_filter_pushdown(spark, odd_dir, plan_of):
    sources = Sources.from_folder(spark, odd_dir).on(Days.parse(DAY))
    plan = plan_of(rankings.compute_daily_positions(sources))
    (scan,) = [line for line in plan.splitlines() if "app_actions" in line]
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        f"GreaterThanOrEqual(imp_hour,{DAY}00)" in pushed_filters
        and "EqualTo(ei,imp)" in pushed_filters
    )
    assert not re.search("event_id|user_id|event_time|load_hour", read_schema)
    assert plan.count("regexp_extract") == 1
    assert plan.count("from_json") == plan.count("regexp_replace") == 1
    assert f"EqualTo(imp_hour,{DAY}23)" in plan


def test_position_job_shuffles_each_catalog_once(spark, odd_dir, plan_of):
    plan = plan_of(
        rankings.compute_daily_positions(Sources.from_folder(spark, odd_dir))
    )
    assert plan.count("Exchange hashpartitioning") == 4


def test_incremental_read_scans_only_new_loads_without_parsing_json(
    spark, warehouse, tmp_path, plan_of
):
    for day in (DAY, DAY + 1):
        write_delivery(
            tmp_path / f"load_date={day}", [json_line(make_action(load_hour=day * 100))]
        )
    ingest_action_log(warehouse, str(tmp_path))
    log_df = Sources.from_database(spark, warehouse.database).app_actions
    plan = plan_of(get_card_impressions(filter_loaded_since(log_df, (DAY + 1) * 100)))
    assert f"load_date={DAY + 1}" in plan and f"load_date={DAY}" not in plan
    assert "json" not in plan


@pytest.mark.parametrize("far_key", [7, 1 << 62])
def test_state_is_prefiltered_by_batch_keys_without_shuffle(
    spark, odd_dir, plan_of, far_key
):
    state_df = Sources.from_folder(spark, odd_dir).trade_orders.select("order_id")
    existing_id = state_df.first().order_id
    keys_df = make_df(
        spark, "order_id bigint", [(existing_id,), (existing_id - far_key,)]
    )
    filtered_df = prefilter_by_keys(state_df, keys_df, "order_id")
    plan = plan_of(filtered_df)
    assert f"LessThanOrEqual(order_id,{existing_id})" in plan
    assert "Exchange" not in plan.split("FileScan")[0]
    assert_same_rows(
        filtered_df.join(keys_df, "order_id"), state_df.join(keys_df, "order_id")
    )


def test_ranking_collecting_filling_and_comparing_share_one_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(disagreement_by_title(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_filling_oversized_list_checkpoints_once_per_sort_order(spark, configure):
    configure(MAX_GROUP_ROWS_KEY, 4)
    ranked_lists = make_ranked_lists(
        spark, [(DAY, "T", str(spu), spu) for spu in range(1, 10)]
    )
    with mock.patch.object(
        type(ranked_lists.long), "checkpoint", autospec=True
    ) as mock_checkpoint:
        mock_checkpoint.side_effect = lambda df: df
        fill_ranks(ranked_lists)
    assert mock_checkpoint.call_count == 2


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    best_sellers_df = get_best_sellers(
        orders.compute_daily_units(Sources.from_folder(spark, odd_dir)), 3
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_of(best_sellers_df))


def test_reading_one_day_prunes_other_partitions(spark, warehouse, plan_of):
    ranks_df = make_ranked_lists(
        spark, [(DAY, "T", "a", 1), (DAY + 1, "T", "a", 1)]
    ).rows
    warehouse.replace_days(RANK_COLLECTION, ranks_df, ALL_DAYS)
    plan = plan_of(warehouse.read(RANK_COLLECTION, Days.parse(DAY)))
    assert f"imp_date={DAY}" in plan and f"imp_date={DAY + 1}" not in plan


def test_join_aggregate_splits_skewed_partition(spark, tiny_skew_limits, plan_of):
    join_key = F.when(F.col("id") % 5 < 4, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(50_000, numPartitions=8).select("id", join_key)
    joined_df = join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("sum(id + count)")
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
