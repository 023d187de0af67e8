"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus table
directory. All stages except the last preserve their input columns, including any extra ones. Nulls
in columns other than text pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.blocks import set_default_arrow_batch_size
from rankflow.llm.corpus import read_table, unwrap_row
from rankflow.llm.decontamination import drop_contaminated
from rankflow.llm.line_dedup import drop_common_lines
from rankflow.llm.quality import drop_low_quality, fit_quality_model
from rankflow.llm.queries import build_packing_plan, read_training_labels
from rankflow.llm.simhash import drop_near_duplicates
from rankflow.llm.staging import releasing_shuffles, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null or empty text is scored as a typical document, and duplicate rows get the same result.
    If there are no training labels, all documents are kept.
    """
    set_default_arrow_batch_size(spark)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from each document and update n_chars. Null text becomes empty.

    Rows that share a doc_id count as one document, and all of them are kept.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = drop_common_lines(docs.select("doc_id", "text", row_without_text))
    return unwrap_row(cleaned, text=F.col("text"), n_chars=F.length("text")).to(
        docs.schema
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest doc_id.

    Exact duplicate rows also form a cluster, as do all documents with null text or no words.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Those with null text or no words are kept."""
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Null or empty text counts as one token."""
    set_default_arrow_batch_size(spark)
    return build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each stage's output to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    return docs
