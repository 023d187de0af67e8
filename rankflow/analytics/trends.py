"""Ranking trends across days. Windows over days hold at most one row per day, so they stay small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.calendar import DAYS_PER_WEEK, add_days, day_number, week_start
from rankflow.functions.distances import total_displacement, footrule, max_displacement
from rankflow.operators import impressions, orders, rankings
from rankflow.operators.comparison import rerank_common_spus
from rankflow.operators.disagreement import compute_list_distances
from rankflow.operators.groups import Groups
from rankflow.operators.joins import join_aggregate, union_by_name
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.runtime import checkpoint
from rankflow.sources.tables import Sources


def compute_day_over_day_changes(merged_ranks: DataFrame) -> DataFrame:
    """Count the SPUs retained, added and dropped since the previous day, per list and ranking.

    ``footrule`` is the distance between the two days' rankings of the retained SPUs.
    """
    rank_columns = {
        "operation": "r1_operation",
        "sales": "r2_product_num",
        "recommendation": "r3_recommendation",
    }
    # Emit each rank twice: as the current rank for its day and the previous rank for the next day.
    day, is_later = F.col("imp_date"), F.col("later")
    exploded = merged_ranks.select(
        *ENTRY_KEYS,
        *rank_columns.values(),
        F.explode(F.lit([True, False])).alias("later")
    )
    aligned = exploded.withColumn(
        "imp_date", F.when(is_later, day).otherwise(add_days(day, 1))
    )
    rank_pairs = [
        F.struct(
            F.lit(name).alias("ranking"),
            F.min(F.when(~is_later, F.col(rank_column))).alias("first"),
            F.min(F.when(is_later, F.col(rank_column))).alias("second"),
        )
        for name, rank_column in rank_columns.items()
    ]

    def pair_consecutive_days(df: DataFrame) -> DataFrame:
        entries = df.groupBy(*ENTRY_KEYS).agg(F.array(*rank_pairs).alias("ranks"))
        return entries.select(*ENTRY_KEYS, F.inline("ranks")).dropna(
            "all", subset=["first", "second"]
        )

    paired = Groups.of(aligned, LIST_KEYS).gathered().transform(pair_consecutive_days)
    changes = rerank_common_spus(paired, ["ranking"]).summarise(
        F.count("first_place").alias("kept"),
        F.count_if(F.col("first").isNull()).alias("entered"),
        F.count_if(F.col("second").isNull()).alias("dropped"),
        footrule("first_place", "second_place").alias("footrule"),
        within=["ranking"],
    )
    return changes.where(F.col("kept") + F.least("entered", "dropped") > 0)


def compute_lagged_distances(
    preference_ranks: DataFrame, sales_ranks: DataFrame, reach: int = 3
) -> DataFrame:
    """Compute each title's distance between preference ranks and sales ranks ``lag_days`` later.

    A smaller distance at positive lags means that the recommender anticipates sales.
    """
    lags = F.sequence(F.lit(-reach), F.lit(reach))
    renamed = preference_ranks.withColumnRenamed("prefer_name", "cid_title")
    best_preference_ranks = renamed.groupBy(*ENTRY_KEYS).agg(
        F.min("rank_num").alias("first")
    )
    lagged_sales = (
        sales_ranks.select(*ENTRY_KEYS, F.col("rank_num").alias("second"))
        .withColumn("lag_days", F.explode(lags))
        .withColumn("imp_date", add_days(F.col("imp_date"), -F.col("lag_days")))
    )
    matched = Groups.of(
        best_preference_ranks.join(lagged_sales, ENTRY_KEYS), [*LIST_KEYS, "lag_days"]
    )
    daily_displacements = rerank_common_spus(matched).summarise(
        F.count("*").alias("n"),
        total_displacement("first_place", "second_place").alias("moved"),
    )
    pooled_footrule = F.sum("moved") / F.sum(max_displacement(F.col("n")))
    return (
        daily_displacements.where(F.col("n") >= 2)
        .groupBy("cid_title", "lag_days")
        .agg(F.count("*").alias("days"), pooled_footrule.alias("footrule"))
    )


def compute_weekly_distances(sources: Sources) -> DataFrame:
    """Compute pairwise rank distances per week and title, over SPUs present in all three rankings."""
    week_keys = ["week_start", "cid_title"]
    group_keys = [week_start(F.col("imp_date")).alias("week_start"), "cid_title", "spu"]
    impression_totals = impressions.display_totals(
        impressions.get_card_impressions(sources.app_actions)
    )
    positions = (
        impressions.attach_entry_weights(impression_totals, sources)
        .groupBy(*group_keys)
        .agg(rankings.mean_slot().alias("position"))
    )
    units = orders.compute_daily_units(sources).select(
        *group_keys, F.col("tot_product_num").alias("units")
    )
    grades = rankings.get_title_grades(sources.preference_grades).select(
        *group_keys, "grade"
    )
    scores = (
        union_by_name(positions, units, grades)
        .groupBy(*week_keys, "spu")
        .agg(
            F.min("position").alias("position"),
            F.sum("units").alias("units"),
            F.max("grade").alias("grade"),
        )
    )
    ranked = (
        Groups.of(scores.dropna(), week_keys)
        .numbered("r1", ["position", "spu"])
        .numbered("r2", [F.col("units").desc(), "spu"])
        .numbered("r3", [F.col("grade").desc(), "spu"])
    )
    return compute_list_distances(ranked)


def find_undisplayed_recommendations(
    merged_ranks: DataFrame, top: int = 5
) -> DataFrame:
    """Find SPUs in a title's ``top`` recommendations that it has not displayed for a week.

    Only titles displayed on the day are included. ``other_titles`` counts the titles that do
    display the SPU on that day.
    """
    is_displayed = F.col("r1_operation").isNotNull()
    is_top_recommendation = F.col("r3_recommendation") <= top
    entries = checkpoint(merged_ranks.where(is_displayed | is_top_recommendation))
    displayed = entries.where(is_displayed)

    history_window = Window.partitionBy("cid_title", "spu").orderBy("imp_date")
    days_since_display = day_number(F.col("imp_date")) - day_number(
        F.col("last_displayed")
    )
    last_displayed = F.max(F.when(is_displayed, F.col("imp_date"))).over(history_window)
    undisplayed = (
        entries.withColumn("last_displayed", last_displayed)
        .where(
            is_top_recommendation
            & (F.col("last_displayed").isNull() | (days_since_display >= DAYS_PER_WEEK))
        )
        .join(displayed.select(*LIST_KEYS).distinct(), LIST_KEYS, "left_semi")
    )
    title_counts = displayed.groupBy("imp_date", "spu").agg(
        F.count("*").alias("other_titles")
    )
    return (
        join_aggregate(undisplayed, title_counts, ["imp_date", "spu"])
        .fillna(0, subset="other_titles")
        .select(
            *ENTRY_KEYS, "r3_recommendation", "units", "last_displayed", "other_titles"
        )
    )


def compare_sales_around_rank_changes(
    position_ranks: DataFrame, daily_units: DataFrame
) -> DataFrame:
    """Compare units sold on consecutive days, per title and rank change (up, down or same)."""
    displayed = position_ranks.where(F.col("new_item_idx").isNotNull())
    daily_metrics = F.struct(
        day_number(F.col("imp_date")).alias("day"),
        F.col("rank_num").alias("rank"),
        F.coalesce("tot_product_num", F.lit(0)).alias("units"),
    )
    history_window = Window.partitionBy("cid_title", "spu").orderBy("imp_date")
    rank_gain = F.col("before.rank") - F.col("after.rank")
    direction = (
        F.when(rank_gain > 0, "up").when(rank_gain < 0, "down").otherwise("same")
    )
    lift = F.when(
        F.col("units_before") > 0, F.col("units_after") / F.col("units_before")
    )
    return (
        displayed.join(
            daily_units.select(*ENTRY_KEYS, "tot_product_num"), ENTRY_KEYS, "left"
        )
        .withColumn("after", daily_metrics)
        .withColumn("before", F.lag("after").over(history_window))
        .where(F.col("after.day") - F.col("before.day") == 1)
        .groupBy("cid_title", direction.alias("move"))
        .agg(
            F.count("*").alias("cases"),
            F.sum(F.abs(rank_gain)).alias("places"),
            F.sum("before.units").alias("units_before"),
            F.sum("after.units").alias("units_after"),
        )
        .withColumn("lift", lift)
    )
