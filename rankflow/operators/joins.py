"""Join and union helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.runtime import checkpoint_with_metric, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
MAX_PAIRS_PER_TASK = 1_000_000
_MAX_KEY_BUCKETS = 1 << 21


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a key replaces a full outer join of any number of tables, with a single
    shuffle and partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a DataFrame to an aggregate that was grouped by the join key.

    AQE splits a skewed join partition only if both sides come directly from that join's own
    shuffles. An aggregate that is already partitioned by the key would skip its shuffle, leaving
    every row of a hot key in one task. Rebalancing the aggregate, the smaller side, prevents that.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def checkpoint_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join input of numeric and string columns, and estimate its size.

    Small inputs get a broadcast hint. Others get a sort-merge hint, and AQE splits hot keys.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 16 * len(df.columns)
    checkpointed_df, total_bytes = checkpoint_with_metric(df, F.sum(row_bytes))
    return checkpointed_df.hint(
        "broadcast" if (total_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, salting hot keys to spread their output across tasks.

    Spark detects skew from a join's input bytes, which do not reflect its output size, so the
    output pairs per key are counted first. Both inputs are read twice and should be cheap to scan.
    """
    tagged_keys = union_by_name(
        left.selectExpr(key, "1 AS left"), right.selectExpr(key, "1 AS right")
    )
    num_pairs = F.count("left") * F.count("right")
    num_salts = F.least(F.ceil(num_pairs / MAX_PAIRS_PER_TASK), F.count("left"))
    hot_keys = checkpoint_and_broadcast_if_small(
        tagged_keys.groupBy(key).agg(num_salts.alias("_parts")).where("_parts > 1")
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key, "left").fillna(1, subset="_parts")
        # An explicit partition count stops AQE from coalescing partitions whose input is small.
        return (
            with_salt_counts.withColumn("_salt", salt)
            .drop("_parts")
            .repartition(num_partitions, key, "_salt")
        )

    hashed_salt = F.pmod(F.xxhash64(*left.columns), F.col("_parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    replicated_right = add_salt(right, all_salts).hint("merge")
    return (
        add_salt(left, hashed_salt).join(replicated_right, [key, "_salt"]).drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table by the integer keys in ``keys_df``, without shuffling it.

    The key range is pushed down to the scan. Within it, keys are matched in buckets that are as
    narrow as a bounded broadcast allows, so the result may contain false positives.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket = F.expr(f"`{key}` div {(max_key - min_key) // _MAX_KEY_BUCKETS + 1}")
    buckets_df = F.broadcast(keys_df.select(bucket.alias("_stretch")).distinct())
    in_range_df = df.where(F.col(key).between(min_key, max_key))
    return in_range_df.join(buckets_df, bucket == F.col("_stretch"), "left_semi")
