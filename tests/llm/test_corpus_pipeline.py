"""Tests for the pipeline, using a corpus with one case per stage. The credential is fake."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from adoptgauge.llm.byte_bpe import ByteBpe
from adoptgauge.llm.corpus import read_table, materialize
from adoptgauge.llm.secret_scan import MASK
from tests.llm.texts import (
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    with_extra_columns,
)

SECRET = "9f3a7c1e5b8d2046a1c3e5f7092b4d6e8f1a3c5e"
QUESTION = " ".join(generate_words(99, 20))
CLEAN_DOCS = {doc_id: " ".join(generate_words(doc_id, 200)) for doc_id in range(20)}
LOW_QUALITY_DOCS = {
    doc_id: "$$$ ".join(generate_words(doc_id, 200)) for doc_id in range(20, 40)
}
DUPLICATE_DOCS = {40: CLEAN_DOCS[0], 41: CLEAN_DOCS[1] + " and more"}
CONTAMINATED_DOCS = {42: " ".join([*generate_words(42, 100), QUESTION])}
RETAINED_DOCS = {
    43: " ".join([*generate_words(43, 30_000), QUESTION]),
    44: " ".join([*generate_words(44, 200), f'token = "{SECRET}"']),
    45: None,
    None: " ".join(generate_words(46, 200)),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | RETAINED_DOCS
    )
    docs = make_documents_df(spark, [*texts.values(), CLEAN_DOCS[2]], [*texts, 2])
    docs = docs.selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    with_extra_columns(docs, "score", "row", "findings", "contaminated").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.range(36).selectExpr("id AS doc_id", "int(id < 20) AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_documents_df(spark, [QUESTION]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_cleans_expected_docs_and_preserves_schema(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    input_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus), name)
        removed_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
        assert docs.dtypes == input_dtypes
    assert list(removed_ids.values()) == [
        set(LOW_QUALITY_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
    ]
    expected = (
        CLEAN_DOCS | RETAINED_DOCS | {44: RETAINED_DOCS[44].replace(SECRET, MASK)}
    )
    rows = docs.collect()
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert all(
        row.n_chars == (row.text and len(row.text)) and row.score == "score"
        for row in rows
    )


def test_pipeline_writes_tokenized_redacted_text(spark, corpus, tmp_path):
    corpus_pipeline.main([corpus, f"{tmp_path}/tokens"], spark)
    tokens = spark.read.parquet(f"{tmp_path}/tokens")
    rows = collect_sorted_by_id(
        tokens.withColumn(
            "text", ByteBpe(spark).decode(col("token_ids")).cast("string")
        )
    )
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | RETAINED_DOCS | {
        44: RETAINED_DOCS[44].replace(SECRET, MASK),
        45: "",
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_pipeline_fails_fast_if_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([f"{tmp_path}/no corpus", str(tmp_path)], spark)


def test_every_stage_handles_empty_input(spark, corpus):
    empty_df = read_table(spark, corpus, "documents").limit(0)
    assert all(
        stage(spark, empty_df, corpus).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
