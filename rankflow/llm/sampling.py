"""Deterministic, size-bounded sampling of labelled texts for training the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.staging import store_and_broadcast_if_small, store


def sample_by_label(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Take a stratified sample of (label, text_hash, size) rows, and return (label, text_hash).

    Each label is limited to ``max_rows`` distinct texts and an equal share of ``max_bytes``. Texts
    are selected in hash order. Empty texts and null labels are excluded.
    """
    valid_examples = store(
        examples.select("label", "text_hash", "size").dropna().where("size > 0")
    )
    label_counts = store_and_broadcast_if_small(
        valid_examples.groupBy("label").agg(
            F.approx_count_distinct("text_hash").alias("n")
        )
    )
    bytes_per_label = max_bytes // max(label_counts.count(), 1)
    # Hashes are uniform, so prefilter to the lowest before the window sends each label to one task.
    is_candidate = F.col("text_hash") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / F.col(
        "n"
    )
    label_window = Window.partitionBy("label").orderBy("text_hash")
    return (
        valid_examples.join(label_counts, "label")
        .where(is_candidate & (F.col("size") <= bytes_per_label))
        .distinct()
        .withColumns(
            {
                "place": F.row_number().over(label_window),
                "taken": F.sum("size").over(label_window),
            }
        )
        .where((F.col("place") <= max_rows) & (F.col("taken") <= bytes_per_label))
        .select("label", "text_hash")
    )


def compute_text_metadata(documents: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus the ``text_hash`` and ``size`` that `sample_by_label` needs."""
    metadata_cols = F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias(
        "size"
    )
    return documents.select(*columns, *metadata_cols)


def fetch_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join the sample back to its texts, and return distinct (label, text_hash, text) rows."""
    texts = documents.select("text", F.xxhash64("text").alias("text_hash"))
    sampled_texts = texts.join(F.broadcast(sample), "text_hash")
    return sampled_texts.select("label", "text_hash", "text").distinct()
