"""Analyst reports, ad hoc queries and exports of the stored rank collection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.days import Days, DaysLike
from rankflow.jobs.logs import logged_run
from rankflow.operators.disagreement import compute_daily_distances
from rankflow.operators.groups import Groups, sort_with_row_numbers
from rankflow.operators.keys import LIST_KEYS
from rankflow.storage.rank_tables import RANK_COLLECTION, RANK_TABLES
from rankflow.storage.warehouse import Warehouse

READING_ORDER = (
    "imp_date",
    "cid_title",
    "r1_operation",
    "spu",
    "r2_product_num",
    "r3_recommendation",
)


def disagreement_report(
    warehouse: Warehouse, first_day: int | str, last_day: int | str, title: str
) -> DataFrame:
    """Return the daily distances between a title's three rankings, in ascending date order."""
    stored = warehouse.read(RANK_COLLECTION, Days.between(first_day, last_day))
    return compute_daily_distances(
        Groups.of(stored.where(F.col("cid_title") == title), LIST_KEYS)
    )


def query_table(
    spark: SparkSession,
    table_name: str,
    sql: str,
    parameters: Mapping[str, object],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query, optionally renaming the result columns by position.

    The query references the table as ``IDENTIFIER(:table)`` and a parameter as ``:name``.
    Parameters are bound rather than interpolated, so their values cannot inject SQL.
    """
    result = spark.sql(sql, args={**parameters, "table": table_name})
    if columns is None:
        return result
    if len(columns) != len(result.columns):
        raise ValueError(
            f"the result has {len(result.columns)} columns, not {len(columns)}"
        )
    if len({name.lower() for name in columns}) != len(columns):
        raise ValueError(
            f"column names must differ from each other, got {list(columns)}"
        )
    return result.toDF(*columns)


def query_stored_table(
    warehouse: Warehouse,
    table: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query on a rank table or any other table in the database."""
    tables = {rank_table.name: rank_table for rank_table in RANK_TABLES}
    name = (
        warehouse.open(tables[table])
        if table in tables
        else f"{warehouse.database}.{table}"
    )
    return query_table(warehouse.spark, name, sql, parameters or {}, columns)


def export_collection(collection: DataFrame, folder: str) -> DataFrame:
    """Export the collection to a new folder, sorted and with line numbers, and read it back.

    The output is partitioned by day. Reading a partition's files by name preserves the sort order.
    """
    with logged_run("publication", folder):
        lines = sort_with_row_numbers(collection, READING_ORDER, "line_no")
        sorted_lines = lines.sortWithinPartitions("imp_date", "line_no")
        sorted_lines.write.partitionBy("imp_date").parquet(folder, mode="errorifexists")
    return (
        collection.sparkSession.read.schema(lines.schema)
        .parquet(folder)
        .select(*lines.columns)
    )


def publish_stored_collection(
    warehouse: Warehouse, days: DaysLike, folder: str
) -> DataFrame:
    """Export the given days of the stored collection to a new folder, sorted by `READING_ORDER`."""
    return export_collection(warehouse.read(RANK_COLLECTION, Days.parse(days)), folder)
