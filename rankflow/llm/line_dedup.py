"""Line-level deduplication of boilerplate across documents, such as licences, menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    row_key,
    unwrap_row,
    join_findings,
)
from rankflow.llm.staging import store_and_broadcast_if_small
from rankflow.runtime import stored_briefly


def drop_common_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` and ``n_dropped`` columns.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing ASCII letters.
    A normalized line is common if it has at least ``min_length`` characters and occurs in at least
    ``min_documents`` documents. It is kept only in the document with the largest id.

    A null or empty text counts as one empty line and is returned as an empty string. Rows that
    share a doc_id count as one document, but each row's text is cleaned separately. Rows with a
    null id are cleaned but not counted. Other columns are unchanged.
    """
    with stored_briefly(_hash_long_lines(documents, min_length)) as lines:
        common_lines = (
            lines.groupBy("line_hash")
            .agg(
                F.count_distinct("row_key.doc_id").alias("holders"),
                F.max("row_key.doc_id").alias("keeper"),
            )
            .where(F.col("holders") >= min_documents)
        )
        dropped_positions = (
            lines.join(store_and_broadcast_if_small(common_lines), "line_hash")
            .where(~F.col("row_key.doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row_key")
            .agg(F.collect_set("position").alias("dropped"))
        )
        return _reassemble_documents(join_findings(documents, dropped_positions))


def _split_lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")


def _hash_long_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Replace each long line with a 128-bit hash, so lines are counted without shuffling text."""
    return (
        documents.select(row_key(), "text")
        .select("row_key", F.posexplode(_split_lines("text")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") >= min_length)
        .select(
            "row_key",
            "position",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash"),
        )
    )


def _reassemble_documents(annotated: DataFrame) -> DataFrame:
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    with_lines = annotated.withColumn("lines", _split_lines("row.text")).withColumn(
        "kept", F.array_except(positions, F.coalesce("dropped", F.array()))
    )
    return unwrap_row(
        with_lines,
        text=F.array_join(
            F.transform("kept", lambda position: F.get("lines", position)), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=(F.size("lines") - F.size("kept")).cast("long"),
    )
