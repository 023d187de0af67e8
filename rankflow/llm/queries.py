"""Predefined queries on a directory of corpus tables: documents, labels, benchmark and embeddings.

Each applies one operator to a whole table, and reports texts, spans and token ids as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import personal_data, secret_scan
from rankflow.llm.corpus import in_fold, read_table
from rankflow.llm.decontamination import find_contamination
from rankflow.llm.embedding_dedup import cluster_embeddings
from rankflow.llm.katz import fit_and_score
from rankflow.llm.language_id import fit_language_model, identify_language
from rankflow.llm.line_dedup import drop_common_lines
from rankflow.llm.packing import chunk_documents, pack_pieces
from rankflow.llm.quality import fit_quality_model, quality_score
from rankflow.llm.simhash import cluster_by_simhash
from rankflow.llm.spans import format_spans

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
_HOLDOUT_FOLD = {"fold": 1, "folds": 3}


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    return drop_common_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = chunk_documents(documents, tokenizer_file, END_OF_DOCUMENT_ID)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, component id and kept flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def _build_span_report(
    annotated: DataFrame, kinds: list[str], *extra_cols: Column
) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return annotated.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *extra_cols,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the rule matches."""
    annotated = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(annotated, list(personal_data.RULES))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a span report of each document's secrets, listing those classified as live or example.

    Each document is treated as a repository, and its source as the owner.
    """
    annotated = secret_scan.find_secrets(_read_documents(spark, data_dir, "source"))

    def format_verdict_spans(verdict: str) -> Column:
        spans = F.filter("spans", lambda span: span.verdict == verdict)
        return format_spans(spans).alias(f"{verdict}_spans")

    return _build_span_report(
        annotated,
        list(secret_scan.RULES),
        format_verdict_spans("live"),
        format_verdict_spans("example"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the third held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").where(~in_fold(**_HOLDOUT_FOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(**_HOLDOUT_FOLD)
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, words[start : start + 9] AS words
    FROM split, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, start, words[start : start + width - 1] AS words
    FROM split, unnest(range(1, len(words) + 1)) AS starts(start),
         (SELECT DISTINCT len(words) AS width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + len(words))) AS word
    FROM stretches JOIN windows USING (words)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    clusters = cluster_by_simhash(_read_documents(spark, data_dir))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log probability under a Katz model trained on 6/7 of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, folds=7)
    model, scores = fit_and_score(documents, training=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    documents = _read_documents(spark, data_dir, "lang")
    held_out = in_fold(0, folds=5)
    prediction = identify_language(fit_language_model(documents.where(~held_out)))
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")
