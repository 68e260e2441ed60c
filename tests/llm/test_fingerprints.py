"""Tests for content-defined chunking against a byte-by-byte reference, and for fingerprint containment."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import create_small_df
from adoptgauge.llm.fingerprints import (
    GEAR,
    Chunking,
    fingerprint_to_hex,
    containment,
    fingerprint,
    split_into_chunks,
)
from adoptgauge.schemas import TEXT, build_schema
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_extra_columns,
)

ESSAY, OTHER = (" ".join(generate_words(seed, 4_000)) for seed in (1, 2))


def byte_by_byte(text: str | None) -> list[bytes]:
    chunks, gear_hash = [b""], 0
    for byte in (text or "").encode():
        gear_hash = (2 * gear_hash + int(GEAR[byte])) % 2**32
        chunks[-1] += bytes([byte])
        size = len(chunks[-1])
        if size == 256 or (
            size >= 16 and gear_hash >> 32 - (8 if size <= 64 else 4) == 0
        ):
            chunks.append(b"")
    return list(filter(None, chunks))


def compute_containments(spark, pairs) -> list[float]:
    pairs_df = create_small_df(spark, pairs, build_schema(own=TEXT, other=TEXT))
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint(col(name)) for name in pairs_df.columns}
    )
    return [
        score
        for (score,) in fingerprints_df.select(
            containment(col("own"), col("other"))
        ).collect()
    ]


def test_chunks_match_reference_rolling_hash_regardless_of_preceding_text():
    texts = [
        *EDGE_CASE_TEXTS,
        ESSAY,
        "a" * 1_000,
        *(OTHER[n : 2 * n] for n in range(200)),
    ]
    assert list(
        split_into_chunks(pa.array(["left out", *texts])[1:], Chunking())
    ) == list(map(byte_by_byte, texts))


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    pairs = [
        (ESSAY, "x" + ESSAY),
        (ESSAY, OTHER + ESSAY),
        (OTHER + ESSAY, ESSAY),
        (ESSAY, OTHER),
        (ESSAY, ESSAY),
    ]
    chunk_sets = [[set(byte_by_byte(text)) for text in pair] for pair in pairs]
    scores = compute_containments(spark, pairs)
    assert scores == pytest.approx(
        [
            sum(map(len, left & right)) / sum(map(len, left))
            for left, right in chunk_sets
        ]
    )
    assert scores == pytest.approx([1, 1, 0.5, 0, 1], abs=0.03)


def test_containment_handles_empty_texts_and_edit_at_end_of_long_text(spark):
    long_text = " ".join(generate_words(3, 200_000))
    scores = compute_containments(
        spark, [(None, ""), ("", "a"), ("a", None), (long_text, long_text[:-1] + "!")]
    )
    assert scores[:3] == [1, 0, 0] and 0.999 < scores[3] < 1


def test_fingerprint_depends_only_on_text(spark):
    docs = with_extra_columns(
        make_documents_df(spark, [ESSAY, OTHER, ESSAY, None, ""], [None, 1, 1, 2, 3]),
        "chunks",
    )
    fingerprints_df = docs.withColumn("chunks", fingerprint(col("text"))).select(
        fingerprint_to_hex(col("chunks"))
    )
    essay_hex, other_hex, duplicate_hex, null_hex, empty_hex = (
        value for (value,) in fingerprints_df.collect()
    )
    assert essay_hex == duplicate_hex != other_hex and null_hex == empty_hex == ""
    assert len(essay_hex) == 16 * len(set(byte_by_byte(ESSAY)))
    assert make_documents_df(spark, []).select(fingerprint(col("text"))).collect() == []


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(InvalidSettingError):
        Chunking(least=128)
