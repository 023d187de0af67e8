import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankflow import ALL_DAYS, Days
from rankflow.jobs import backfill, daily, reports
from rankflow.storage.rank_tables import POSITION_RANK, RANK_COLLECTION, SALES_RANK
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.faults import stopping_at, list_data_files
from tests.support.tables import (
    DAY,
    make_sources,
    make_ranked_lists,
    make_minimal_tables,
)

SPECIAL_CHARS_TITLE = "It's \"100%\" {0} :title'; --\\"


def expected_collection_rows(*days):
    return [
        (day, "Show", *row)
        for day in days
        for row in [("mug", 1, 2, 2), ("lamp", 2, 1, 1)]
    ]


def test_daily_run_writes_only_target_day_and_is_idempotent(spark, warehouse, caplog):
    sources = make_sources(spark, **make_minimal_tables(DAY, DAY + 1))
    manifest = [
        (name, DAY, "Show", 2, 2, 3) for name in ("position", "sales", "preference")
    ]
    manifest.append(("collection", DAY, "Show", 2, 2, 9))
    with caplog.at_level(logging.INFO, "rankflow"):
        assert_same_rows(daily.run_day(sources, warehouse, str(DAY)), manifest)

    events = [record.getMessage().partition(" for ")[0] for record in caplog.records]
    assert events[0] == "daily run started"
    assert events[-3:-1] == ["rank_collection started", "rank_collection finished"]
    assert events[-1] == "daily run finished"
    assert len(events) == 10

    assert_same_rows(daily.run_day(sources, warehouse, DAY), manifest)
    assert_same_rows(warehouse.read(RANK_COLLECTION), expected_collection_rows(DAY))


@pytest.mark.parametrize(
    "job",
    [
        daily.run_day,
        daily.store_position_ranks,
        daily.store_sales_ranks,
        daily.store_preference_ranks,
        daily.store_all_ranks,
        backfill.backfill,
    ],
)
def test_invalid_day_is_rejected_before_any_write(spark, warehouse, job):
    with pytest.raises(ValueError):
        job(make_sources(spark), warehouse, "20211131")
    assert spark.catalog.listTables(warehouse.database) == []


def test_failed_ranking_leaves_collection_unchanged(spark, warehouse):
    daily.rebuild_rank_collection(
        make_sources(spark, **make_minimal_tables(DAY)), warehouse, DAY
    )
    with stopping_at("replace", SALES_RANK.name):
        daily.run_day(make_sources(spark), warehouse, DAY)
    assert_same_rows(warehouse.read(RANK_COLLECTION), expected_collection_rows(DAY))


def test_rerun_with_empty_sources_clears_partition(spark, warehouse):
    daily.store_all_ranks(
        make_sources(spark, **make_minimal_tables(DAY, DAY + 1)), warehouse, ALL_DAYS
    )
    assert daily.run_day(make_sources(spark), warehouse, DAY).isEmpty()
    assert_same_rows(warehouse.read(RANK_COLLECTION), expected_collection_rows(DAY + 1))


def test_interrupted_backfill_resumes_without_rewriting_completed_days(
    spark, warehouse
):
    sources = make_sources(spark, **make_minimal_tables(DAY, DAY + 2))
    days = (DAY, DAY + 2)
    pending_days = backfill.backfill(
        sources, warehouse, days, days_per_step=2, max_steps=1
    )
    assert pending_days == Days.parse(DAY + 2)
    completed_files = list_data_files(warehouse, POSITION_RANK)

    with stopping_at("replace", SALES_RANK.name):
        backfill.backfill(sources, warehouse, days)
    assert_same_rows(warehouse.read(backfill.FINISHED_DAYS), [(DAY,), (DAY + 1,)])

    assert not backfill.backfill(sources, warehouse, days)
    assert list_data_files(warehouse, POSITION_RANK, DAY) == completed_files
    assert_same_rows(
        warehouse.read(RANK_COLLECTION), expected_collection_rows(DAY, DAY + 2)
    )
    summary_df = backfill.summarize_backfill(warehouse, days).where(
        "table_name = 'position'"
    )
    assert_same_rows(
        summary_df.drop("table_name"), [(DAY, 2, 3), (DAY + 1, 0, 0), (DAY + 2, 2, 3)]
    )


@pytest.fixture
def collected(spark, warehouse):
    rows = [
        (day, SPECIAL_CHARS_TITLE, *row)
        for day, _, *row in expected_collection_rows(DAY + 2, DAY, DAY + 9)
    ]
    ranked_lists = make_ranked_lists(spark, rows + expected_collection_rows(DAY + 1))
    warehouse.replace_days(RANK_COLLECTION, ranked_lists.rows, ALL_DAYS)
    return warehouse


def test_report_accepts_special_characters_and_sorts_by_day(collected):
    report_df = reports.disagreement_report(
        collected, DAY, str(DAY + 2), SPECIAL_CHARS_TITLE
    )
    assert to_tuples(report_df) == [(DAY, 1.0, 0.0, 1.0), (DAY + 2, 1.0, 0.0, 1.0)]


def test_parameter_binding_prevents_sql_injection(spark, collected):
    table = collected.open(RANK_COLLECTION)
    query = "SELECT spu, count(*) FROM IDENTIFIER(:table) WHERE cid_title = :title GROUP BY spu"
    result_df = reports.query_table(
        spark, table, query, {"title": SPECIAL_CHARS_TITLE}, ["name", "days"]
    )
    assert result_df.columns == ["name", "days"]
    assert_same_rows(result_df, [("mug", 3), ("lamp", 3)])
    assert reports.query_table(
        spark, table, query, {"title": "' OR '1' = '1"}
    ).isEmpty()
    for invalid_columns in (["name"], ["a", "b", "c"], ["name", "NAME"]):
        with pytest.raises(ValueError):
            reports.query_table(spark, table, query, {"title": ""}, invalid_columns)


def test_published_rows_are_globally_sorted_in_file_name_order(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(DAY + i % 2, "Show", "mug", i * 37 % 101, None, None) for i in range(100)]
    collection_df = make_ranked_lists(spark, rows).rows.drop("units")
    published_df = reports.export_collection(collection_df, str(tmp_path / "out"))

    files = sorted(Path(tmp_path).rglob("*.parquet"))
    assert len(files) > 2
    assert [n for f in files for n in pq.read_table(f)["line_no"].to_pylist()] == [
        *range(1, 101)
    ]
    assert_same_rows(
        published_df, [(line_no, *row) for line_no, row in enumerate(sorted(rows), 1)]
    )


def test_publish_fails_if_output_path_exists(collected, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        reports.publish_stored_collection(collected, DAY, str(tmp_path))
