"""Turn the recommender's ranking of SPUs into the goods lists that the app would show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.days import Days, DaysLike
from rankflow.jobs.logs import logged_run
from rankflow.operators import catalogs
from rankflow.operators.collection import merge_ranks
from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.operators.rankings import rank_all
from rankflow.sources.tables import Sources
from rankflow.storage.rank_tables import DAY_FIELD, TITLE_FIELD
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse

RECOMMENDED_LIST = Table(
    "recommended_list",
    "Each title's goods in the order in which the recommender would show them",
    (
        DAY_FIELD,
        TITLE_FIELD,
        Field("goods_id", "bigint", "Goods"),
        Field("item_idx", "bigint", "Slot in the list, counted from 0"),
        Field("spu", "string", "The best placed SPU that has the goods"),
        Field("basis", "string", "The ranking that placed the SPU"),
        Field("is_new", "boolean", "Whether the operators didn't display the SPU"),
    ),
    sort_by=("cid_title", "item_idx"),
)

# Rankings in order of sort precedence.
_RANK_COLUMN_BY_BASIS = {
    "recommendation": "r3_recommendation",
    "operation": "r1_operation",
    "sales": "r2_product_num",
}
_DAILY_SPU_KEY = ["imp_date", "spu"]


def build_recommended_lists(ranks: DataFrame, sources: Sources) -> DataFrame:
    """Rank each list's goods by their SPU's preference, position, sales and name, then by id."""
    mapped = catalogs.map_goods_to_spus(
        sources.goods_snapshots, catalogs.deduplicate_mapping(sources.spu_map)
    )
    # Repartition by the join key so that deduplication and the join share one shuffle.
    goods = (
        mapped.select(*_DAILY_SPU_KEY, "goods_id")
        .dropna()
        .repartition(*_DAILY_SPU_KEY)
        .distinct()
    )
    candidates = ranks.select(*ENTRY_KEYS, *_RANK_COLUMN_BY_BASIS.values()).join(
        goods, _DAILY_SPU_KEY
    )
    sort_order = [
        *(F.col(rank).asc_nulls_last() for rank in _RANK_COLUMN_BY_BASIS.values()),
        "spu",
    ]
    lists = (
        Groups.of(candidates, LIST_KEYS)
        .gathered(in_ranges=True)
        .numbered("offer", sort_order, within=["goods_id"])
        .where(F.col("offer") == 1)
        .numbered("place", [*sort_order, "goods_id"])
    )
    bases = (
        F.when(F.col(rank).isNotNull(), basis)
        for basis, rank in _RANK_COLUMN_BY_BASIS.items()
    )
    return lists.rows.select(
        *LIST_KEYS,
        "goods_id",
        (F.col("place") - 1).alias("item_idx"),
        "spu",
        F.coalesce(*bases).alias("basis"),
        F.col("r1_operation").isNull().alias("is_new"),
    )


def store_recommended_lists(
    sources: Sources, warehouse: Warehouse, days: DaysLike
) -> DataFrame:
    """Overwrite the recommended goods lists for the given days and return the stored rows."""
    days = Days.parse(days)
    with logged_run(RECOMMENDED_LIST.name, days):
        lists = build_recommended_lists(
            merge_ranks(rank_all(sources.on(days))).rows, sources.on(days)
        )
        warehouse.replace_days(RECOMMENDED_LIST, lists, days, rebalance=False)
    return warehouse.read(RECOMMENDED_LIST, days)
