import pyarrow.parquet as pq
import pytest

from rankflow import ALL_DAYS, Days, Warehouse
from rankflow.storage.table import Field, Table
from tests.support.compare import assert_same_rows
from tests.support.faults import list_data_files
from tests.support.tables import make_df

NOTES_TABLE = Table(
    "notes",
    "A table's comment, with a \\",
    (Field("imp_date", "bigint", "Day"), Field("note", "string", "The day's note")),
    sort_by=("note",),
)

THREE_DAY_ROWS = [(20211101, "a"), (20211102, "b"), (20211103, "c")]


def make_notes_df(spark, rows):
    return make_df(spark, "imp_date bigint, note string", rows)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace_days(NOTES_TABLE, make_notes_df(spark, THREE_DAY_ROWS), ALL_DAYS)
    return warehouse


def test_creates_table_with_partitions_and_comments(spark, warehouse):
    table_name = warehouse.open(NOTES_TABLE)
    columns = [
        (c.name, c.description, c.isPartition)
        for c in spark.catalog.listColumns(table_name)
    ]
    assert spark.catalog.getTable(table_name).description == NOTES_TABLE.comment
    assert columns == [("note", "The day's note", False), ("imp_date", "Day", True)]
    assert warehouse.read(NOTES_TABLE).columns == ["imp_date", "note"]


def test_replace_days_overwrites_only_target_partitions_and_clears_empty_ones(
    spark, filled
):
    files_before = list_data_files(filled, NOTES_TABLE, 20211101)
    notes_df = make_notes_df(spark, [(20211101, "outside the days"), (20211102, "new")])
    filled.replace_days(NOTES_TABLE, notes_df, Days.between(20211102, 20211104))
    assert_same_rows(filled.read(NOTES_TABLE), [(20211101, "a"), (20211102, "new")])
    assert list_data_files(filled, NOTES_TABLE, 20211101) == files_before


def test_empty_write_clears_target_partitions(spark, filled):
    filled.replace_days(
        NOTES_TABLE, make_notes_df(spark, []), Days.of([20211101, 20211103])
    )
    assert_same_rows(filled.read(NOTES_TABLE), [(20211102, "b")])


def test_latest_day_skips_cleared_days_and_days_after_cutoff(spark, filled):
    filled.replace_days(NOTES_TABLE, make_notes_df(spark, []), Days.parse(20211102))
    assert filled.latest_day(NOTES_TABLE, up_to=20211102) == 20211101
    assert filled.latest_day(NOTES_TABLE, up_to=20211031) is None


def test_rows_are_sorted_within_each_file(spark, warehouse):
    rows = [(20211101 + i % 2, str(i * 37 % 101)) for i in range(100)]
    warehouse.replace_days(NOTES_TABLE, make_notes_df(spark, rows), ALL_DAYS)
    for file in list_data_files(warehouse, NOTES_TABLE):
        notes = pq.read_table(file)["note"].to_pylist()
        assert len(notes) == 50 and notes == sorted(notes)


def test_recovers_existing_partitions_missing_from_catalog(spark, filled):
    reopened = Warehouse(spark, f"{filled.database}_again", filled.location)
    reopened.replace_days(NOTES_TABLE, make_notes_df(spark, []), Days.parse(20211102))
    assert_same_rows(reopened.read(NOTES_TABLE), [(20211101, "a"), (20211103, "c")])


def test_rejects_table_if_overwrite_would_delete_other_partitions(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.database}.notes (note string, imp_date bigint) "
        "USING parquet PARTITIONED BY (imp_date)"
    )
    with pytest.raises(ValueError, match="would erase the others"):
        warehouse.replace_days(
            NOTES_TABLE, make_notes_df(spark, THREE_DAY_ROWS), ALL_DAYS
        )


def test_second_warehouse_instance_reads_same_tables(spark, filled):
    assert_same_rows(
        Warehouse(spark, filled.database).read(NOTES_TABLE), THREE_DAY_ROWS
    )


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "a` LOCATION '/elsewhere")
