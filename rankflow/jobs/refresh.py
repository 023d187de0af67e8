"""Detect daily partitions whose inputs have changed, and rebuild them and their dependents.

Each partition is recorded with a digest of the source rows it was built from, directly or through
other tables. A partition is stale when that digest differs from the current one. The digest is
recorded after the partition is written, so the next run completes an interrupted refresh.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days, DaysLike
from rankflow.functions.calendar import day_of_hour
from rankflow.jobs import daily
from rankflow.jobs.logs import logged_run
from rankflow.operators import catalogs, impressions, orders, rankings
from rankflow.operators.disagreement import compute_collection_distances
from rankflow.operators.groups import Groups
from rankflow.operators.joins import union_by_name
from rankflow.operators.keys import LIST_KEYS
from rankflow.runtime import run_concurrently, create_small_dataframe
from rankflow.sources.tables import Sources
from rankflow.storage import rank_tables
from rankflow.storage.rank_tables import RANK_COLLECTION, RANK_DISTANCES
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse

_MEASURES = [field for field in RANK_DISTANCES.fields if field.name not in LIST_KEYS]

DISTANCE_CHANGES = Table(
    "rank_distance_changes",
    "The distances before and after the latest rebuild of each day",
    (
        rank_tables.DAY_FIELD,
        rank_tables.TITLE_FIELD,
        *(field._replace(name=f"old_{field.name}") for field in _MEASURES),
        *_MEASURES,
    ),
    sort_by=("cid_title",),
)

BUILDS = Table(
    "rank_builds",
    "What each stored day was built from; its greatest build is current",
    (
        Field("build", "bigint", "Number of the write, counted per table"),
        Field("table_name", "string", "The table written"),
        rank_tables.DAY_FIELD,
        Field(
            "inputs",
            "string",
            "Row counts and hashes of the sources; empty if it had none",
        ),
    ),
    partition_by=(),
)

_POSITION_INPUTS = ["impressions", "content", "goods", "mapping"]
_SALES_INPUTS = ["orders", "content", "mapping"]
_ALL_INPUTS = ["impressions", "orders", "grades", "content", "goods", "mapping"]

# Tables in the same stage are independent and are built concurrently.
_REFRESH_STAGES = (
    (rank_tables.POSITION_RANK, rank_tables.SALES_RANK, rank_tables.PREFERENCE_RANK),
    (RANK_COLLECTION,),
    (DISTANCE_CHANGES,),
    (RANK_DISTANCES,),
)

# Hashes are summed in three parts to avoid 64-bit overflow. Decimals would be far slower.
_PART_BITS = 22


def refresh_ranks(
    sources: Sources, warehouse: Warehouse, days: DaysLike = ALL_DAYS
) -> dict[str, Days]:
    """Rebuild stale partitions of the rankings, the collection and the distances, in that order.

    Returns the days that were rewritten in each table.
    """
    days = Days.parse(days)
    digests = _compute_input_digests(sources.on(days))
    steps: dict[Table, tuple[Sequence[str], Callable[[Warehouse, Days], object]]] = {
        rank_tables.POSITION_RANK: (
            _POSITION_INPUTS,
            partial(daily.store_position_ranks, sources),
        ),
        rank_tables.SALES_RANK: (
            _SALES_INPUTS,
            partial(daily.store_sales_ranks, sources),
        ),
        rank_tables.PREFERENCE_RANK: (
            ["grades"],
            partial(daily.store_preference_ranks, sources),
        ),
        RANK_COLLECTION: (_ALL_INPUTS, daily.store_rank_collection),
        # Save the old distances in this table before the next step overwrites them.
        DISTANCE_CHANGES: (_ALL_INPUTS, _store_changes),
        RANK_DISTANCES: (_ALL_INPUTS, _store_distances),
    }
    builds = _read_current_builds(warehouse)
    builds_lock = Lock()

    def rebuild(table: Table) -> tuple[str, Days]:
        inputs, store = steps[table]
        built = builds[table.name]
        current = _combine_digests_by_day(digests, inputs)
        candidates = {day for day in built.keys() | current.keys() if day in days}
        stale = Days.of(
            day
            for day in candidates
            if built.get(day, (0, ""))[1] != current.get(day, "")
        )
        if stale:
            with logged_run(f"refresh of {table.name}", stale):
                store(warehouse, stale)
            with builds_lock:
                _record_build(
                    warehouse,
                    table,
                    1 + max(built.values(), default=(0,))[0],
                    stale,
                    current,
                )
        return table.name, stale

    rewritten = {}
    for stage in _REFRESH_STAGES:
        rewritten.update(
            run_concurrently(warehouse.spark, *(partial(rebuild, t) for t in stage))
        )
    return rewritten


def read_distances_before_and_after(warehouse: Warehouse) -> DataFrame:
    """Return the distances for all stored days, before and after the most recent refresh."""
    builds = _read_current_builds(warehouse)[DISTANCE_CHANGES.name]
    latest_build, _ = max(builds.values(), default=(0, ""))
    refreshed_days = Days.of(
        day for day, (build, _) in builds.items() if build == latest_build
    )
    unchanged = warehouse.read(RANK_DISTANCES).where(~refreshed_days.covers("imp_date"))
    with_old_values = unchanged.withColumns(
        {f"old_{f.name}": F.col(f.name) for f in _MEASURES}
    )
    return warehouse.read(DISTANCE_CHANGES, refreshed_days).unionByName(with_old_values)


def _compute_input_digests(sources: Sources) -> dict[tuple[str, int | None], str]:
    """Return a digest of the rows used for ranking per (input, day). The mapping's day is None."""
    card_impressions = sources.app_actions.where(
        impressions.is_card_action(impressions.IMPRESSION)
    )
    day = day_of_hour(F.col("imp_hour")).alias("imp_date")
    paid_orders = orders.filter_paid_orders(sources.trade_orders)
    inputs = {
        "impressions": card_impressions.select(day, "goods_id", "item_idx", "udf_kv"),
        "orders": paid_orders.select("imp_date", "cid", "product_title", "product_num"),
        "grades": rankings.ranked_grades(sources.preference_grades),
        "content": catalogs.get_daily_content(sources),
        "goods": catalogs.get_daily_goods(sources.goods_snapshots),
        "mapping": catalogs.select_mapping_columns(sources.spu_map).withColumn(
            "imp_date", F.lit(None)
        ),
    }

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return df.select(F.lit(name).alias("input"), "imp_date", row_hash.alias("hash"))

    hashes = union_by_name(*(hash_rows(name, df) for name, df in inputs.items()))
    low, middle, high = (F.shiftright("hash", part * _PART_BITS) for part in range(3))
    mask = (1 << _PART_BITS) - 1
    parts = low.bitwiseAND(mask), middle.bitwiseAND(mask), high
    totals = hashes.groupBy("input", "imp_date").agg(F.count("*"), *map(F.sum, parts))
    return {
        (
            name,
            day,
        ): f"{count}/{sum(total << part * _PART_BITS for part, total in enumerate(sums))}"
        for name, day, count, *sums in totals.collect()
    }


def _combine_digests_by_day(
    digests: Mapping[tuple, str], inputs: Sequence[str]
) -> dict[int, str]:
    return {
        day: " ".join(
            digests.get((name, day)) or digests.get((name, None), "0")
            for name in inputs
        )
        for day in {day for name, day in digests if day and name in inputs}
    }


def _read_current_builds(warehouse: Warehouse) -> dict[str, dict[int, tuple[int, str]]]:
    """Return the latest (build number, input digest) for each table and day."""
    builds = defaultdict(dict)
    grouped = warehouse.read(BUILDS).groupBy("table_name", "imp_date")
    for name, day, build in grouped.agg(F.max(F.struct("build", "inputs"))).collect():
        builds[name][day] = tuple(build)
    return builds


def _record_build(
    warehouse: Warehouse,
    table: Table,
    build: int,
    days: Days,
    digests: Mapping[int, str],
) -> None:
    records = create_small_dataframe(
        warehouse.spark, imp_date=list(days), inputs=[digests.get(d, "") for d in days]
    )
    warehouse.append(
        BUILDS,
        records.withColumns({"build": F.lit(build), "table_name": F.lit(table.name)}),
    )


def _store_changes(warehouse: Warehouse, days: Days) -> None:
    lists = Groups.of_stored(warehouse.read(RANK_COLLECTION, days), LIST_KEYS)
    new = compute_collection_distances(lists.gathered())
    old_names = {field.name: f"old_{field.name}" for field in _MEASURES}
    old = warehouse.read(RANK_DISTANCES, days).withColumnsRenamed(old_names)
    warehouse.replace_days(DISTANCE_CHANGES, old.join(new, LIST_KEYS, "full"), days)


def _store_distances(warehouse: Warehouse, days: Days) -> None:
    current = warehouse.read(DISTANCE_CHANGES, days).dropna(subset="n")
    warehouse.replace_days(RANK_DISTANCES, current, days)
