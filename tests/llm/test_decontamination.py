"""Tests for winnowing-based decontamination against a brute-force n-gram comparison."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, size, split

from adoptgauge import frames
from adoptgauge.llm import arrays, queries, queries_sql
from adoptgauge.llm.decontamination import mark_contamination, winnow
from adoptgauge.session import session_settings
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    expand_spans,
    make_documents_df,
    collect_sorted_by_id,
    plain_words,
    get_query_plan,
    generate_words,
    word_ngrams,
    with_extra_columns,
)


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(text, items, window=13):
    words = plain_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(plain_words, items)):
        if length := min(len(item_words), window):
            item_ngrams = set(word_ngrams(item_words, length))
            for start in (
                i
                for i, ngram in enumerate(word_ngrams(words, length))
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def collect_results(df):
    return [
        (r.n_words, r.n_hit, expand_spans(r.spans), r.item_ids, r.contaminated)
        for r in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize(
    ("lengths", "gram"),
    [((13, 14, 30, 60), 6), ((1, 3, 5, 6, 9, 12, 13, 40), 6), ((20,), 13)],
)
def test_finds_all_shared_windows_among_near_misses(spark, lengths, gram):
    # A two-word vocabulary makes chance matches and tied hashes common.
    items = [
        " ".join(generate_words(n, n, vocabulary=2 if n > 3 else 9)) for n in lengths
    ] + [None, "", "ao " * 20]
    texts = [
        " ".join(generate_words(100 + n, 11 * n, vocabulary=2)) for n in range(60)
    ] + EDGE_CASE_TEXTS
    texts += (
        [f"Before, {item.upper().replace(' ', ' - ')}!after" for item in items if item]
        + items
        + ["ao " * 12]
    )
    marked = mark_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), gram=gram
    )
    assert collect_results(marked) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_detects_trailing_match_and_applies_five_percent_threshold(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [" ".join([*generate_words(1, n - 13), item]) for n in (260, 261, 150_000)]
    marked = collect_sorted_by_id(
        mark_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, [item])
        )
    )
    assert [(row.n_hit, row.contaminated) for row in marked] == [
        (13, True),
        (13, False),
        (13, False),
    ]


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    docs = make_documents_df(
        spark, ["one two", "one two", "one two", "three"], [None, 1, 1, 1]
    )
    items = with_extra_columns(
        make_benchmark_df(spark, ["one", "one", "two"], [7, 7, None]), "doc_id", "words"
    )
    marked = mark_contamination(
        with_extra_columns(docs, "version", "spans", "n_words", "key", "a.b"), items
    ).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.item_ids) for r in marked) == [
        (0, 2, [7]),
        (1, 0, []),
        *[(1, 2, [7])] * 2,
    ]
    assert {(row.version, row.key, row["a.b"]) for row in marked} == {
        ("version", "key", "a.b")
    }


def test_handles_empty_tables(spark):
    assert collect_results(
        mark_contamination(
            make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
        )
    ) == [(2, 0, [], [], False)]
    assert mark_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, ["a b"])
    ).isEmpty()


def test_tokenizer_matches_reference_without_regex_ranges(spark):
    texts = [
        f"{c}A{c}z{c}{c}9" for c in map(chr, [*range(0x180), 0x212A, 0xFFFF, 0x1F600])
    ] + EDGE_CASE_TEXTS[1:]
    word_columns = {
        "words": arrays.tokenize_words(col("text")),
        "n_words": arrays.word_count(col("text")),
    }
    rows = collect_sorted_by_id(
        make_documents_df(spark, texts).withColumns(word_columns)
    )
    assert [(row.words, row.n_words) for row in rows] == [
        (words, len(words)) for words in map(plain_words, texts)
    ]
    assert "-" not in arrays.WORD_PATTERN


def test_winnowing_selects_about_two_ninths_of_ngrams(spark):
    n_selected = size(winnow(split("text", " "), gram=6, guarantee=13))
    assert make_documents_df(spark, [" ".join(generate_words(2, 9_000))]).select(
        n_selected
    ).first()[0] == pytest.approx(2_000, rel=0.1)


def test_large_benchmark_uses_shuffle_join_without_python_udfs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    texts = [" ".join(generate_words(3, 50))]
    items = [" ".join(generate_words(3, 20))]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked = mark_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
        assert not re.search(
            "Broadcast|Python|Arrow|Pandas", get_query_plan(marked, capsys)
        )
        assert collect_results(marked) == [brute_force_contamination(texts[0], items)]


def test_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample),
        sample,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
