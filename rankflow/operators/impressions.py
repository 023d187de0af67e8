"""Extract goods-card impressions from the raw action log and add their title, SPU and slot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.calendar import MICROS_PER_SECOND, day_of_hour
from rankflow.functions.parsing import content_id, display_slot
from rankflow.operators import catalogs
from rankflow.operators.groups import Groups, repartition_by_keys
from rankflow.operators.keys import ENTRY_KEYS
from rankflow.sources.tables import Sources

# Log codes for a title's goods list page (pgid), its card element (eid) and action types (ei).
GOODS_LIST_PAGE = "page_goods_list_h5"
GOODS_CARD = "goods_card"
IMPRESSION = "imp"
CLICK = "click"
CART = "cart"

# Attribution window: the maximum delay between an impression and its click.
CLICK_WINDOW_MICROS = 10 * 60 * MICROS_PER_SECOND

# Keys for joining impressions to the catalogs.
DISPLAY_KEYS = ["imp_date", "cid", "goods_id"]


def is_card_action(*actions: str) -> Column:
    """Check whether a log row is one of the given actions on a goods card in a title's list."""
    is_goods_card = (F.col("pgid") == GOODS_LIST_PAGE) & (F.col("eid") == GOODS_CARD)
    return is_goods_card & F.col("ei").isin(*actions)


def parse_actions(app_actions: DataFrame) -> DataFrame:
    """Add ``imp_date``, ``cid`` and ``slot``, unless they were already stored at ingestion.

    Spark prunes any of these columns that a query does not use.
    """
    derived_cols = {
        "imp_date": day_of_hour(F.col("imp_hour")),
        "cid": content_id(F.col("udf_kv")),
        "slot": display_slot(F.col("item_idx")),
    }
    existing_cols = app_actions.columns
    return app_actions.withColumns(
        {name: derived_cols[name] for name in derived_cols if name not in existing_cols}
    )


def get_card_impressions(app_actions: DataFrame) -> DataFrame:
    """Return parsed goods-card impressions from a table or a stream. Duplicates are kept."""
    return parse_actions(app_actions.where(is_card_action(IMPRESSION)))


def count_distinct_actions(
    app_actions: DataFrame,
    by: Sequence[str],
    together: Sequence[str] = (),
    size: int = 0,
) -> DataFrame:
    """Count distinct events per group as ``impressions``, ``click_count`` and ``cart_count``.

    If ``together`` is given, the actions (about ``size`` rows) are first repartitioned by those
    columns. Co-locating similar actions improves compression and yields fewer partial aggregates.
    """
    action_types = {"impressions": IMPRESSION, "click_count": CLICK, "cart_count": CART}
    actions = parse_actions(app_actions).select(
        "event_id", "ei", *dict.fromkeys([*by, *together])
    )
    events = (
        repartition_by_keys(actions, together, size) if together else actions
    ).distinct()
    return events.groupBy(*by).agg(
        *(F.count_if(F.col("ei") == action_types[k]).alias(k) for k in action_types)
    )


def attach_title(df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Left join the content catalog on day and cid, keeping every match."""
    return df.join(content_df, ["imp_date", "cid"], "left")


def enrich_impressions(sources: Sources) -> DataFrame:
    """Join card impressions to the catalogs, returning one row per combination of matches.

    Impressions of goods that have no title on that day are dropped.
    """
    # Map the catalog to SPUs first to avoid an extra join on the much larger log.
    spus = catalogs.map_goods_to_spus(
        sources.goods_snapshots, catalogs.select_mapping_columns(sources.spu_map)
    )
    with_spu = get_card_impressions(sources.app_actions).join(
        spus, ["imp_date", "goods_id"]
    )
    return attach_title(with_spu, catalogs.get_daily_content(sources)).select(
        "event_id", "imp_date", "user_id", "cid", "cid_title", "spu", "item_idx", "slot"
    )


def attach_spu_weights(agg_df: DataFrame, sources: Sources) -> DataFrame:
    """Join on day and goods_id to add ``spu`` and the match multiplicity, ``copies``."""
    mapped_goods = catalogs.map_goods_to_spus(
        sources.goods_snapshots, catalogs.select_mapping_columns(sources.spu_map)
    )
    join_keys = ["imp_date", "goods_id"]
    row_count = sources.goods_snapshots.count()
    spus = catalogs.deduplicate_for_join(
        mapped_goods.select(*join_keys, "spu"), join_keys, "copies", row_count
    )
    return agg_df.join(spus, join_keys)


def attach_entry_weights(agg_df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``cid_title``, ``spu`` and ``copies`` to impressions aggregated by `DISPLAY_KEYS`.

    Sums weighted by ``copies`` equal the sums over `enrich_impressions`. Pre-aggregating keeps
    the raw log out of the joins, avoiding most of the skew from popular titles or pinned products.
    """
    joined_df = attach_title(
        attach_spu_weights(agg_df, sources), catalogs.get_content_counts(sources)
    )
    multiplicity = F.col("copies") * catalogs.multiplicity_or_one("titlings")
    return joined_df.withColumn("copies", multiplicity).drop("titlings")


def weighted_sum(name: str) -> Column:
    """Sum the named column, weighted by ``copies``."""
    return F.sum(F.col(name) * F.col("copies"))


def display_totals(
    impressions: DataFrame, by: Sequence[str] = tuple(DISPLAY_KEYS)
) -> DataFrame:
    """Compute the slot sum and count, the additive partial aggregates of a mean position.

    An unparseable slot counts in ``slot_count`` but adds nothing to ``slot_sum``.
    """
    return impressions.groupBy(*by).agg(
        F.sum("slot").alias("slot_sum"), F.count("item_idx").alias("slot_count")
    )


def count_impressions_per_spu(sources: Sources) -> DataFrame:
    """Count impressions that have a slot, parseable or not, per day, title and SPU as ``tot``."""
    totals = attach_entry_weights(
        display_totals(get_card_impressions(sources.app_actions)), sources
    )
    return totals.groupBy(*ENTRY_KEYS).agg(weighted_sum("slot_count").alias("tot"))


def count_impressions_per_slot(sources: Sources) -> DataFrame:
    """Compute each SPU's impression distribution by slot, which weights its mean position."""
    totals = display_totals(
        get_card_impressions(sources.app_actions), [*DISPLAY_KEYS, "slot"]
    )
    grouped_by_slot = attach_entry_weights(totals, sources).groupBy(*ENTRY_KEYS, "slot")
    counts = grouped_by_slot.agg(weighted_sum("slot_count").alias("num"))
    return (
        Groups.of(counts, ENTRY_KEYS)
        .with_totals(tot=F.col("num"))
        .rows.withColumn("tot", F.when(F.col("cid_title").isNotNull(), F.col("tot")))
        .withColumn("slot_share", F.try_divide("num", "tot"))
    )
