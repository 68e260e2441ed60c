"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the minimum hash in each sliding window of word k-grams. Two texts that share a full window select
the same k-gram from it, so joining on fingerprints finds every shared window. Each match is then extended word
by word, which makes the result exact. The implementation uses only DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import broadcast_if_small
from adoptgauge.llm.arrays import (
    let,
    tokenize_words,
    prefix_scan,
    sliding_reduce,
    word_count,
)
from adoptgauge.llm.corpus import (
    join_doc_results,
    select_versioned_texts,
    text_or_empty,
)

# The k-gram's position is packed into these low bits of a fingerprint, so the minimum also carries its position.
POSITION_BITS = 30
# A document is contaminated when at least one in this many words matches the benchmark.
WORDS_PER_HIT = 20


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 6
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark table of `item_id` and `text`.

    A window is `window` consecutive words of an item (see `tokenize_words`); a shorter item is one window, and an
    item without words has none. A word matches if it falls within an occurrence of a window. `gram`, the length of
    the fingerprinted k-grams, affects performance but never the result. The added columns are:

    - `spans`: maximal runs of matched words, as zero-based `start` and exclusive `end`;
    - `item_ids`: distinct, sorted ids of the matched items; an item with a null id matches but is not listed;
    - `n_words`, `n_hit` and `contaminated`.

    Each row is evaluated on its own text, even with a null or duplicate id. Null or empty text is never contaminated.
    """
    if not 1 <= gram <= window:
        raise InvalidSettingError("gram must be between 1 and window")
    runs = _find_shared_runs(select_versioned_texts(docs), benchmark, window, gram)
    matches = runs.groupBy("doc_id", "version").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    docs_with_counts = docs.withColumn("n_words", word_count(text_or_empty()))
    annotated = join_doc_results(
        docs_with_counts, matches.withColumn("spans", _merge_spans(col("spans")))
    )
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (n_hit > 0) & (WORDS_PER_HIT * n_hit >= col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def winnow(words: Column, gram: int, guarantee: int) -> Column:
    """Compute the fingerprints of a word array. Texts sharing `guarantee` consecutive words share at least one."""
    hashes = sliding_reduce(
        transform(words, lambda word: xxhash64(word)), gram, xxhash64
    )
    packed = transform(
        hashes,
        lambda value, position: shiftleft(value, POSITION_BITS).bitwiseOR(position),
    )
    return array_distinct(sliding_reduce(packed, guarantee - gram + 1, least))


def _find_shared_runs(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Find runs of words shared by a document and a benchmark item. Together they cover every matching window."""
    items = benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
    items = items.withColumn("needed", least(size("words"), lit(window))).filter(
        "needed > 0"
    )
    # An item shorter than `gram` words is fingerprinted whole, so there are at most `gram` distinct k-gram sizes.
    gram_stats = (
        items.groupBy(least("needed", lit(gram)))
        .agg(F.min("needed"), F.sum(size("words")))
        .collect()
    )
    winnow_params = sorted(
        (length, min_window) for length, min_window, _ in gram_stats
    ) or [(gram, window)]

    gram_size = least("needed", lit(gram))
    item_exprs = [
        when(gram_size == k, winnow(col("words"), k, n)).otherwise(array())
        for k, n in winnow_params
    ]
    item_fingerprints = (
        _with_context(items, item_exprs, window, gram).drop("position").distinct()
    )
    item_fingerprints = item_fingerprints.withColumnRenamed("context", "item_context")
    tokenized = docs.select(
        "doc_id", "version", tokenize_words(col("text")).alias("words")
    )
    doc_fingerprints = _with_context(
        tokenized, [winnow(col("words"), k, n) for k, n in winnow_params], window, gram
    )

    # If the benchmark keys can be broadcast, only matches are shuffled. The word count bounds the number of keys.
    keys = broadcast_if_small(
        item_fingerprints.select("key").distinct(),
        sum(n_words for _, _, n_words in gram_stats),
    )
    candidates = doc_fingerprints.join(keys, "key").join(item_fingerprints, "key")

    lookback = window - gram
    match_mask = zip_with(
        "context", "item_context", lambda a, b: when(a == b, "=").otherwise("x")
    )
    n_backward = F.length(substring_index(substring("agreement", 1, lookback), "x", -1))
    n_forward = F.length(
        substring_index(substring("agreement", lookback + 1, window), "x", 1)
    )
    runs = candidates.withColumn("agreement", array_join(match_mask, ""))
    runs = runs.withColumns(
        {"start": col("position") - n_backward, "end": col("position") + n_forward}
    )
    return runs.filter(col("end") - col("start") >= col("needed"))


def _with_context(
    texts: DataFrame, fingerprints: Sequence[Column], window: int, gram: int
) -> DataFrame:
    """Return one row per fingerprint with its `key`, `position` and `context` (the words of all windows covering it)."""
    lookback = window - gram
    other_cols = [name for name in texts.columns if name != "words"]
    padded = concat(array_repeat(lit(None).cast("string"), lookback), "words")
    # Exploding a plain column stays in whole-stage codegen, which passes the words through without copying them.
    # `explode_outer` prevents Spark from recomputing the fingerprints just to check for an empty array.
    fingerprinted = texts.select(
        *other_cols, padded.alias("padded"), concat(*fingerprints).alias("chosen")
    )
    exploded = fingerprinted.select(
        *other_cols, "padded", explode_outer("chosen").alias("fingerprint")
    )
    position = col("fingerprint").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    return exploded.select(
        *other_cols,
        shiftright("fingerprint", POSITION_BITS).alias("key"),
        position.alias("position"),
        F.slice("padded", position + 1, lookback + window).alias("context"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge(max_ends: Column) -> Column:
        starts = F.filter(
            spans["start"],
            lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    return let(prefix_scan(spans["end"], greatest), merge)
