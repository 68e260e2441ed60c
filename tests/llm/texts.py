"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from adoptgauge.frames import create_small_df
from adoptgauge.schemas import INT, LONG, TEXT, build_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "École ß \U0001f600 中文",
    "a\x00b\x1fc\x85d\xa0e",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with sequential IDs from 0 unless `ids` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_df(spark, rows, build_schema(doc_id=LONG, text=TEXT))


def examples(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of labelled examples from (text, label) pairs."""
    return create_small_df(spark, rows, build_schema(text=TEXT, label=INT))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append a string column for each name, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def generate_words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random alphabetic words from the given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return [
        "".join(chr(ord("a") + int(digit)) for digit in str(word_id)) + "o"
        for word_id in word_ids
    ]


def plain_words(text: str | None) -> list[str]:
    """Tokenize text in pure Python, as a reference for `arrays.tokenize_words`."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def word_ngrams(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    """Return all n-grams of `length` consecutive words."""
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expand_spans(spans: Iterable[Row]) -> list[int]:
    """Return every position covered by the [start, end) spans."""
    return [position for span in spans for position in range(span.start, span.end)]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
