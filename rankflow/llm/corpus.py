"""Shared helpers for document operators. Documents have ``doc_id`` and ``text`` columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.staging import store_and_broadcast_if_small

WHITE_SPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a join key that handles duplicate and null IDs. Identical rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def join_findings(
    documents: DataFrame, findings: DataFrame, *derived_cols: Column, how: str = "left"
) -> DataFrame:
    """Join documents to a table that has at most one row per `row_key`.

    The original columns are nested in the ``row`` struct to avoid name collisions.
    ``derived_cols`` are computed before the join so that the text can be pruned from its input.
    """
    wrapped = documents.select(row_key(), F.struct("*").alias("row"), *derived_cols)
    return wrapped.join(store_and_broadcast_if_small(findings), "row_key", how)


def unwrap_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    original_cols = {
        name: F.col("row")[name] for name in df.schema["row"].dataType.names
    }
    output_cols = {
        name.lower(): col.alias(name)
        for name, col in (original_cols | result_cols).items()
    }
    return df.select(*output_cols.values())
