"""Tests for substring deduplication by level-wise doubling against a brute-force n-gram lookup."""

from __future__ import annotations

import pytest

from adoptgauge.llm import queries, queries_sql
from adoptgauge.llm.substrings import remove_repeated_passages
from adoptgauge.session import session_settings
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    expand_spans,
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    word_ngrams,
    with_extra_columns,
)


def words_of(text):
    return (text or "").encode().split()


def brute_force_substring_dedup(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        ngrams = word_ngrams(words, window)
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return results


def extract_results(rows):
    return [
        (row.n_words, row.n_removed, expand_spans(row.spans), words_of(row.text))
        for row in rows
    ]


@pytest.mark.parametrize("window", [2, 9])
def test_removes_exactly_the_windows_seen_in_earlier_documents(spark, window):
    texts = [
        " \t\n"[n % 3].join(generate_words(n, n, vocabulary=2 if window > 2 else 30))
        for n in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "la " * 30, " la" * 31]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated = collect_sorted_by_id(
            remove_repeated_passages(make_documents_df(spark, texts), window)
        )
    assert extract_results(deduplicated) == brute_force_substring_dedup(texts, window)


def test_doubling_continues_until_no_candidates_remain(spark):
    source_words = generate_words(0, 120_000)
    overlap_lengths = (49, 50, 99, 230, 900)
    texts = [
        source_words,
        *(
            ["start", *source_words[-n * 9 : -n * 8], "end", *generate_words(n, 60)]
            for n in overlap_lengths
        ),
    ]
    texts = [" ".join(words) for words in texts]
    deduplicated = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [row.n_removed for row in deduplicated] == [0, 0, 50, 99, 230, 900]
    assert [row.repeat_level for row in deduplicated[:4]] == [0, 0, 50, 50]
    assert all(
        row.repeat_level <= row.n_removed < 4 * row.repeat_level
        for row in deduplicated[2:]
    )
    assert deduplicated[0].text == texts[0]


def test_preserves_whitespace_and_handles_edge_case_ids_and_column_collisions(spark):
    texts = ["a b c", "a b c a b c", "a b c a b c", " x\ta b c  y\n\nz", "p q r s t"]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None, -5, -5, 2**62, 2**62]),
        "version",
        "spans",
        "length",
    )
    deduplicated = remove_repeated_passages(docs, window=3).collect()
    assert sorted(row.text for row in deduplicated) == sorted(
        [*texts[:3], " x\ty\n\nz", texts[4]]
    )
    assert {(row.version, row.length) for row in deduplicated} == {
        ("version", "length")
    }


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample):
    report = queries.repeated_passages(spark, sample).drop("repeat_level")
    assert_matches_sql(report, sample, queries_sql.WORDS_AFTER_PASSAGE_DEDUP)
