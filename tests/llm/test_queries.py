"""Tests for the corpus queries and pipeline on the sample data."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from haunts.llm import queries
from haunts.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, random_prose, with_clashing_columns
from tests.support import make_df, rows, write_file

pytestmark = pytest.mark.overlapping

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_data_dir(data_dir, records, labels, benchmark_texts):
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in records
    ]
    write_file(data_dir / "documents.parquet", document_rows, DOCUMENTS_SCHEMA)
    write_file(data_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    write_file(
        data_dir / "benchmark.parquet",
        list(enumerate(benchmark_texts)),
        "item_id bigint, text string",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.common_lines, queries.COMMON_LINES_SQL),
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
    ],
    ids=["common_lines", "jaccard_components"],
)
def test_query_matches_reference_sql(standard, samples, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(samples / "sf0.01", "documents")).create_view(
            "documents"
        )
        assert rows(query(standard, str(samples / "sf0.01"))) == Counter(
            conn.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_has_high_recall_on_held_out_documents(
    standard, samples, query, label
):
    labels_pdf = pq.read_table(table_path(samples / "sf0.1", "labels")).to_pandas()
    held_out_pdf = (
        query(standard, str(samples / "sf0.1"))
        .where("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    if label == "toxic":
        # Corrupted sample documents keep their toxic label, even though they often have no toxic terms left.
        held_out_pdf = held_out_pdf[
            (held_out_pdf["quality"] == 1) | (held_out_pdf["toxic"] == 0)
        ]
    recalls = (
        (held_out_pdf["predicted"] == held_out_pdf[label])
        .groupby(held_out_pdf[label])
        .mean()
    )
    assert recalls.min() > 0.95


def test_pipeline_applies_every_stage(standard, byte_tokenizer, home):
    rng = random.Random(0)
    footer = "\nThis line stands under many documents."
    high_quality = {
        doc_id: random_prose(rng, rng.randint(150, 300)) for doc_id in range(60)
    }
    low_quality = {
        doc_id: random_prose(rng, 200).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    benchmark_text = random_prose(rng, 20)
    overrides = {doc_id: high_quality[doc_id] + footer for doc_id in (1, 2, 3)}
    overrides |= {
        70: high_quality[4],
        71: f"{high_quality[5]} more",
        6: f"{high_quality[6]} {benchmark_text}",
        72: None,
    }
    labels = [
        (doc_id, int(doc_id in high_quality)) for doc_id in high_quality | low_quality
    ]
    result_df = corpus_pipeline.run(
        standard,
        write_data_dir(
            home,
            (high_quality | low_quality | overrides).items(),
            labels,
            [benchmark_text],
        ),
    )

    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = {
        doc_id: text for doc_id, text in high_quality.items() if doc_id != 6
    } | {3: overrides[3]}
    assert {
        row.doc_id: reference_tokenizer.decode(row.token_ids)
        for row in result_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.filter_quality, [9001, 9002, 9003, None]),
        (corpus_pipeline.dedup_lines, []),
        (corpus_pipeline.dedup_documents, [9005]),
        (corpus_pipeline.decontaminate, []),
        (corpus_pipeline.tokenize, []),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, home, stage, lost
):
    docs_df = make_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    docs_df = with_clashing_columns(docs_df).selectExpr(
        "*", "'mine' AS n_dropped", "'mine' AS score"
    )
    result_df = stage(spark, docs_df, write_data_dir(home, [], [], []))
    assert rows(result_df, "doc_id") + Counter(zip(lost)) == rows(docs_df, "doc_id")
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes


def test_pipeline_returns_no_rows_for_empty_input(spark, home):
    assert not corpus_pipeline.run(spark, write_data_dir(home, [], [], [])).collect()
