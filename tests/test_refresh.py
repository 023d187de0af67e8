from rankflow import Days
from rankflow.jobs.refresh import (
    DISTANCE_CHANGES,
    read_distances_before_and_after,
    refresh_ranks,
)
from rankflow.storage.rank_tables import RANK_DISTANCES, RANK_TABLES, SALES_RANK
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at, list_data_files
from tests.support.tables import (
    DAY,
    make_action,
    make_spu_mapping,
    make_sources,
    make_minimal_tables,
)


def test_refresh_rebuilds_only_stale_days_and_keeps_old_distances_after_failure(
    spark, warehouse
):
    def list_partition_files(*days):
        return [
            list_data_files(warehouse, table, *days)
            for table in (*RANK_TABLES, DISTANCE_CHANGES)
        ]

    refresh_ranks(
        make_sources(spark, **make_minimal_tables(DAY, DAY + 1, DAY + 2)), warehouse
    )
    files_before = list_partition_files(DAY + 1), list_data_files(
        warehouse, SALES_RANK, DAY
    )

    tables = make_minimal_tables(DAY, DAY + 1)
    tables["app_actions"] += [
        make_action(1, "9"),
        make_action(ei="click", at=f"{DAY + 1} 10:00"),
    ]
    sources = make_sources(spark, **tables)
    with stopping_at("replace", RANK_DISTANCES.name):
        refresh_ranks(sources, warehouse)
    warehouse.clear(RANK_DISTANCES, (DAY,))
    rewritten_days = {
        name: days for name, days in refresh_ranks(sources, warehouse).items() if days
    }

    assert rewritten_days == {RANK_DISTANCES.name: Days.of([DAY, DAY + 2])}
    assert (
        list_partition_files(DAY + 1),
        list_data_files(warehouse, SALES_RANK, DAY),
    ) == files_before
    assert not any(refresh_ranks(sources, warehouse).values())
    old_values = ("Show", 2, 1.0, 0.0, 1.0)
    assert_same_rows(
        read_distances_before_and_after(warehouse),
        [
            (DAY, *old_values, 2, 0.0, 0.0, 0.0),
            (DAY + 1, *old_values, *old_values[1:]),
            (DAY + 2, *old_values, *[None] * 4),
        ],
    )

    remapped_sources = make_sources(
        spark, **tables, spu_map=[make_spu_mapping("lamp", "light")]
    )
    rewritten_days = refresh_ranks(remapped_sources, warehouse, DAY + 1)
    assert [
        name for name, days in rewritten_days.items() if list(days) != [DAY + 1]
    ] == ["preference_rank"]
