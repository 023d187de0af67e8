"""Content title history: validity intervals, and ranking by point-in-time title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days
from rankflow.operators import impressions, rankings
from rankflow.operators.joins import join_aggregate
from rankflow.sources.tables import Sources


def _get_snapshot_titles(content_snapshots: DataFrame) -> DataFrame:
    """Deduplicate by cid and snapshot, which bounds a cid's window by the number of snapshots."""
    valid_snapshots = content_snapshots.where(F.col("cid").isNotNull())
    return valid_snapshots.groupBy("cid", "imp_hour").agg(
        F.min("b_title").alias("b_title")
    )


def build_title_history(content_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per cid and run of consecutive same-title snapshots.

    ``valid_to`` is the hour of the first snapshot after the run, or null for the current run.
    """
    hours = content_snapshots.agg(
        F.sort_array(F.collect_set("imp_hour")).alias("hours")
    )
    # At most 24 rows per day of history, regardless of catalog size.
    snapshot_index = hours.select(
        "hours", F.posexplode("hours").alias("number", "imp_hour")
    ).select(
        "imp_hour", "number", F.get("hours", F.col("number") + 1).alias("next_hour")
    )
    # Gaps and islands: the snapshot index minus the title's row number is constant within a run.
    title_row_number = F.row_number().over(
        Window.partitionBy("cid", "b_title").orderBy("number")
    )
    return (
        _get_snapshot_titles(content_snapshots)
        .join(F.broadcast(snapshot_index), "imp_hour")
        .withColumn("run", F.col("number") - title_row_number)
        .groupBy("cid", "b_title", "run")
        .agg(
            F.min("imp_hour").alias("valid_from"),
            F.max_by("next_hour", "imp_hour").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .select("cid", "valid_from", "valid_to", "b_title", "snapshots")
    )


def _forward_fill_titles(content_snapshots: DataFrame) -> DataFrame:
    """Return each cid's title intervals, forward-filled over missing snapshots and null titles."""
    cid_window = Window.partitionBy("cid").orderBy("imp_hour")
    return (
        _get_snapshot_titles(content_snapshots.where(F.col("b_title").isNotNull()))
        .withColumn(
            "renamed", ~F.col("b_title").eqNullSafe(F.lag("b_title").over(cid_window))
        )
        .where("renamed")
        .select(
            F.col("cid").alias("known_cid"),
            F.col("b_title").alias("cid_title"),
            F.col("imp_hour").alias("known_from"),
            F.lead("imp_hour").over(cid_window).alias("known_until"),
        )
    )


def compute_position_ranks_as_of(sources: Sources, days: Days = ALL_DAYS) -> DataFrame:
    """Compute position ranks using the latest title as of each impression's hour.

    This can rank a day before its final snapshot exists, and later snapshots never change the
    result. The title may come from a snapshot before ``days``.
    """
    card_impressions = impressions.get_card_impressions(sources.on(days).app_actions)
    hourly_totals = impressions.display_totals(
        card_impressions, [*impressions.DISPLAY_KEYS, "imp_hour"]
    )
    hour = F.col("imp_hour")
    known_until = F.col("known_until")
    in_interval = (hour >= F.col("known_from")) & (
        known_until.isNull() | (hour < known_until)
    )
    titles = _forward_fill_titles(sources.content_snapshots)
    joined_df = join_aggregate(
        hourly_totals, titles, (F.col("cid") == F.col("known_cid")) & in_interval
    )
    positions = rankings.mean_positions(
        impressions.attach_spu_weights(joined_df, sources.on(days))
    )
    return rankings.rank_by_position(positions)
