"""Tests for the predefined queries and the pipeline, using sample tables and edge-case rows."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankflow.llm import queries
from rankflow.llm.corpus import read_table
from rankflow.llm.staging import store
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS
from tests.support.compare import assert_same_rows

TABLES = ["documents", "embeddings", "labels", "benchmark"]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def copy_tables(source_dir, target_dir, keep=slice(None), **extra_rows):
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()[keep] + extra_rows.get(name, [])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir, f"{name}.parquet"),
        )
    return str(target_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["lines", "embeddings", "contamination"],
)
def test_queries_match_reference_sql(spark, data_root, tmp_path, query, sql):
    vectors = [[1.0, 0.0], [1.0, 0.3], [1.0, 0.7], [1.0, 0.7], [0.0, 0.0], None]
    data_dir = copy_tables(
        f"{data_root}/sf0.001",
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCUMENTS[:5]
        ],
        embeddings=[
            {"vec_id": -i, "embedding": v, "label": -1}
            for i, v in enumerate(vectors, 1)
        ],
    )
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    recalls = (
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert dict(recalls)[1] >= 0.95 and dict(recalls)[0] >= 0.8


def test_languages_are_predicted_for_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.personal_data_spans,
        queries.secret_spans,
        queries.language_model_scores,
        queries.predicted_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, query):
    assert (
        query(spark, copy_tables(sample_dir, tmp_path, keep=slice(0))).collect() == []
    )


def test_every_pipeline_stage_takes_effect(spark, sample_dir, tmp_path):
    def read_rows(name):
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    high_quality_ids = {
        label["doc_id"] for label in read_rows("labels") if label["quality"]
    }
    texts = (
        row["text"]
        for row in read_rows("documents")
        if row["doc_id"] in high_quality_ids
    )
    first_text, second_text, *other_texts = [
        " ".join(text.split()[::-1]) for text in texts if len(text) > 3000
    ][:7]
    footer = "This made-up footer ends five of the planted documents."
    synthetic_rows = [
        (-1, "!! ".join(first_text.upper().split())),
        *[(-3, first_text), (-2, first_text.replace(" ", "  ", 5))],
        (-4, f"{second_text} {read_rows('benchmark')[0]['text']}"),
        *((-10 - i, f"{text}\n{footer}") for i, text in enumerate(other_texts)),
    ]
    edge_case_rows = [
        (doc_id and doc_id + 10_000, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in synthetic_rows + edge_case_rows
    ]
    data_dir = copy_tables(sample_dir, tmp_path, documents=extra_rows)
    extra_columns = (
        F.lit(1).alias(name)
        for name in [*CONFLICTING_COLUMNS, "n_lines", "contaminated"]
    )
    docs, rows_by_stage = (
        read_table(spark, data_dir, "documents").select("*", *extra_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows_by_stage[name] = {
            row.doc_id: row for row in docs.where("doc_id < 0").collect()
        }

    footer_doc_ids = set(range(-14, -9))
    assert (
        rows_by_stage["quality"].keys()
        == rows_by_stage["line_dedup"].keys()
        == footer_doc_ids | {-2, -3, -4}
    )
    assert [
        i for i, row in rows_by_stage["line_dedup"].items() if footer in row.text
    ] == [-10]
    assert all(
        row.n_chars == len(row.text) for row in rows_by_stage["line_dedup"].values()
    )
    assert rows_by_stage["near_dedup"].keys() == footer_doc_ids | {-3, -4}
    assert rows_by_stage["decontamination"].keys() == footer_doc_ids | {-3}
    first_pieces = corpus_pipeline.pack(spark, docs, data_dir).where("piece = 0")
    assert_same_rows(first_pieces.select("doc_id"), docs.select("doc_id"))
