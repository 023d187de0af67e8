"""Daily jobs that build the three rankings and the collection table that combines them.

Each job takes a yyyyMMdd day or a date range, validates it before writing, overwrites only the
matching partitions of its table, and returns the rows stored in those partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days, DaysLike
from rankflow.jobs.logs import logged_run
from rankflow.operators.collection import build_rank_collection
from rankflow.operators.groups import Groups
from rankflow.operators.joins import union_by_name
from rankflow.operators.keys import RANK_COLUMNS
from rankflow.operators.rankings import (
    compute_position_ranks,
    compute_preference_ranks,
    rank_all,
    compute_sales_ranks,
    union_rankings,
)
from rankflow.runtime import run_concurrently
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import (
    POSITION_RANK,
    PREFERENCE_RANK,
    RANK_COLLECTION,
    SALES_RANK,
)
from rankflow.storage.table import Table
from rankflow.storage.warehouse import Warehouse

# Maps each name in the manifest to its table, title column and rank columns.
MANIFEST_TABLES = {
    "position": (POSITION_RANK, "cid_title", ["rank_num"]),
    "sales": (SALES_RANK, "cid_title", ["rank_num"]),
    "preference": (PREFERENCE_RANK, "prefer_name", ["rank_num"]),
    "collection": (RANK_COLLECTION, "cid_title", list(RANK_COLUMNS.values())),
}


def _write_partitions(
    warehouse: Warehouse,
    table: Table,
    days: DaysLike,
    build: Callable[[Days], DataFrame],
    rebalance: bool = False,
) -> DataFrame:
    """Overwrite the partitions for ``days``. Set ``rebalance`` unless rows are range-partitioned."""
    days = Days.parse(days)
    with logged_run(table.name, days):
        warehouse.replace_days(table, build(days), days, rebalance)
    return warehouse.read(table, days)


def store_position_ranks(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Rank each title's SPUs by mean display slot and store the result."""
    return _write_partitions(
        warehouse,
        POSITION_RANK,
        days,
        lambda run_days: compute_position_ranks(sources.on(run_days)),
    )


def store_sales_ranks(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Rank each title's SPUs by paid units and store the result."""
    return _write_partitions(
        warehouse,
        SALES_RANK,
        days,
        lambda run_days: compute_sales_ranks(sources.on(run_days)),
    )


def store_preference_ranks(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Rank the SPUs of each title and franchise by recommender grade and store the result."""
    return _write_partitions(
        warehouse,
        PREFERENCE_RANK,
        days,
        lambda run_days: compute_preference_ranks(sources.on(run_days)),
    )


def read_stored_rankings(warehouse: Warehouse, days: Days = ALL_DAYS) -> Groups:
    """Read and union the three stored rankings, grouped by day and title."""
    tables = (POSITION_RANK, SALES_RANK, PREFERENCE_RANK)
    return union_rankings(*(warehouse.read(table, days) for table in tables))


def store_rank_collection(warehouse: Warehouse, days: DaysLike) -> DataFrame:
    """Combine the three stored rankings into the collection table."""

    def build(run_days: Days) -> DataFrame:
        return build_rank_collection(read_stored_rankings(warehouse, run_days)).rows

    return _write_partitions(warehouse, RANK_COLLECTION, days, build)


def rebuild_rank_collection(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Rebuild the collection table directly from the sources, skipping the three rank tables."""

    def build(run_days: Days) -> DataFrame:
        return build_rank_collection(rank_all(sources.on(run_days))).rows

    return _write_partitions(warehouse, RANK_COLLECTION, days, build, rebalance=True)


def store_all_ranks(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Store the three rankings concurrently, then store and return the collection.

    If any ranking fails, the run fails and the collection is left unchanged.
    """
    days = Days.parse(days)
    run_concurrently(
        warehouse.spark,
        lambda: store_position_ranks(sources, warehouse, days),
        lambda: store_sales_ranks(sources, warehouse, days),
        lambda: store_preference_ranks(sources, warehouse, days),
    )
    return store_rank_collection(warehouse, days)


def read_stored_entries(warehouse: Warehouse, days: Days) -> DataFrame:
    """Read and union all four tables as (table_name, imp_date, title, spu, rank_sum)."""

    def read_entries(
        name: str, table: Table, title_column: str, rank_columns: Sequence[str]
    ) -> DataFrame:
        return warehouse.read(table, days).select(
            F.lit(name).alias("table_name"),
            "imp_date",
            F.col(title_column).alias("title"),
            "spu",
            sum(F.coalesce(column, F.lit(0)) for column in rank_columns).alias(
                "rank_sum"
            ),
        )

    return union_by_name(
        *(read_entries(name, *spec) for name, spec in MANIFEST_TABLES.items())
    )


def run_day(sources: Sources, warehouse: Warehouse, day: int | str) -> DataFrame:
    """Build all four tables for one day and return a manifest of statistics per table and title."""
    days = Days.of([day])
    with logged_run("daily run", days):
        store_all_ranks(sources, warehouse, days)
    return (
        read_stored_entries(warehouse, days)
        .groupBy("table_name", "imp_date", "title")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("spu").alias("spus"),
            F.sum("rank_sum").alias("rank_sum"),
        )
    )
