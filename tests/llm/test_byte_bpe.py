"""Tests that chunked BPE encoding matches tiktoken on the full text and decodes back to the input."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm import queries
from adoptgauge.llm.byte_bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    split_at_safe_boundaries,
)
from adoptgauge.llm.corpus import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(" \n\t\x1c\x85\xa0　'stlre1.!_é中́", max_size=40), st.integers(1, 6))
def test_chunked_encoding_matches_full_text_encoding(plain, text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in plain.encode_ordinary(chunk)
    ] == plain.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, plain):
    long_runs = [
        "a" + " " * 70_000 + "b",
        "\n" * 70_001,
        "x" * 70_000,
        "中" * 40_000 + "\t" * 2_000 + "'s",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " ".join(generate_words(1, 100_000)),
        *long_runs,
    ]
    bpe = ByteBpe(spark)
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)]), "ids"
    )
    rows = (
        docs_df.withColumn("ids", bpe.encode(col("text")))
        .withColumn("back", bpe.decode(col("ids")))
        .collect()
    )
    assert [row.ids for row in rows] == [
        plain.encode_ordinary(text or "") for text in texts
    ]
    assert [bytes(row.back) for row in rows] == [
        (text or "").encode() for text in texts
    ]
    assert make_documents_df(spark, []).select(bpe.encode(col("text"))).collect() == []


def test_whitespace_run_exceeding_regex_engine_limit_round_trips(spark):
    bpe = ByteBpe(spark)
    text = "a" + " " * 1_200_000 + "b"
    assert (
        make_documents_df(spark, [text])
        .select(bpe.decode(bpe.encode(col("text"))))
        .first()[0]
        == text.encode()
    )


def test_partial_utf8_character_decodes_to_raw_bytes(spark, plain):
    ids = lit([plain.encode_single_token(b"\xf0")])
    decoded_df = spark.range(2).select(ByteBpe(spark).decode(when(col("id") == 0, ids)))
    assert [bytes(value) for (value,) in decoded_df.collect()] == [b"\xf0", b""]


def test_raises_when_rank_file_is_not_configured(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InvalidSettingError):
        ByteBpe(spark)


def test_round_trip_report_digests_match_tiktoken(spark, sample, plain):
    def build_expected_row(row):
        ids = plain.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        return row.doc_id, len(ids), *digests

    docs = collect_sorted_by_id(read_table(spark, sample, "documents"))
    assert collect_sorted_by_id(queries.token_round_trip(spark, sample)) == list(
        map(build_expected_row, docs)
    )
