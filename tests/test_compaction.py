import pytest

from rankflow.jobs.compaction import (
    HOURLY_ACTION_LOG,
    summarize_action_log,
    compact_action_log,
)
from rankflow.operators.impressions import parse_actions
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.faults import stopping_at, list_data_files
from tests.support.tables import DAY, make_action, make_sources


@pytest.mark.parametrize(
    "stop", [("append", "_journal"), ("replace", ""), ("clear", "_journal")]
)
def test_compacts_closed_partitions_without_data_loss_or_duplicates(
    spark, warehouse, stop
):
    table, (method, suffix) = HOURLY_ACTION_LOG, stop
    for hour in range(2):
        overrides = {"load_hour": (DAY + 4) * 100 + hour}
        rows = [make_action(item_idx="", udf_kv=None, **overrides)] * 2 + [
            make_action(at=f"{DAY + 1} 10:00", **overrides)
        ]
        warehouse.extend(
            table, parse_actions(make_sources(spark, app_actions=rows).app_actions)
        )
    original_rows = to_tuples(warehouse.read(table))
    open_partition_files = list_data_files(warehouse, table, DAY + 1)

    with stopping_at(method, table.name + suffix):
        compact_action_log(warehouse)
    if method == "replace":
        # Simulate the worst case: the partition's old files are deleted before the new ones commit.
        warehouse.clear(table, (DAY,))
    compact_action_log(warehouse)
    compacted_files = list_data_files(warehouse, table)

    assert not compact_action_log(warehouse)
    assert (
        list_data_files(warehouse, table) == compacted_files
        and len(compacted_files - open_partition_files) == 1
    )
    assert_same_rows(warehouse.read(table), original_rows)
    assert_same_rows(
        summarize_action_log(warehouse),
        [
            (DAY, True, 4, 2, 2, 0, 1),
            (DAY + 1, False, 2, 2, 2, 44, 2),
        ],
    )
