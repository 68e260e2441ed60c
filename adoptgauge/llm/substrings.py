"""Deduplicate passages across documents with a seed-and-extend search that doubles the window length at each level.

A window of words can be a duplicate only if its *core* is. The core is the window's minimizer: the half-length
subwindow with the smallest hash. Identical windows have identical cores, and adjacent windows usually share one.
The first pass therefore aggregates only cores, about one per thirteen words, and extends the duplicates to the
enclosing windows of twice the length. This repeats until no candidates remain.

At the removal length every candidate is aggregated, so the result is exact. These windows are compared by two
64-bit hashes: the window's and its core's. At greater lengths, only cores are aggregated.

Each distinct window is joined back only to the first document that contains it. Any other document treats a
candidate missing from its `owned` list as a duplicate. This avoids joining on every occurrence of a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    when,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import union_by_name
from adoptgauge.llm import hashing
from adoptgauge.llm.batches import apply_sliced_udf, to_list_array, iter_slices
from adoptgauge.llm.corpus import materialize
from adoptgauge.llm.hashing import NON_WHITESPACE, Words

SEEDS_SCHEMA = "doc_id long, key long"
CANDIDATES_SCHEMA = "doc_id long, core long, key long, length int"
REMOVAL_SCHEMA = "text string, spans array<struct<start: int, end: int>>, n_words long, n_removed long"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched against the
    original input. `text` is replaced by the remaining text, with its spacing preserved, and these columns are added:

    - `spans`: the removed word ranges, as zero-based `start` and exclusive `end`;
    - `n_words` and `n_removed`: the original and removed word counts;
    - `repeat_level`: the largest window length at which this id matched an earlier document, or 0. The longest
      shared passage has at least that many words, and fewer than four times as many.

    A null text becomes empty. Repeats within the same id are ignored, so duplicate rows get identical results. Rows
    with a null id are excluded from matching and have nothing removed.
    """
    if window < 2:
        raise InvalidSettingError("window must be at least 2")
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    cores_df = _find_repeated_cores(texts, window)
    windows_df = _count_windows(texts.join(cores_df, "doc_id"), window)
    owned_df = (
        windows_df.filter(col("length") == window)
        .groupBy("doc_id")
        .agg(collect_list("key").alias("owned"))
    )
    matches_df = cores_df.join(owned_df, "doc_id", "left").join(
        _find_max_repeat_levels(windows_df, window), "doc_id", "left"
    )

    # Pack the intermediate columns into a struct named after an output column to avoid colliding with input columns.
    matches_df = matches_df.select(
        "doc_id", struct("cores", "owned", "level").alias("repeat_level")
    )
    joined_df = docs.drop("repeat_level").join(
        materialize(matches_df, "repeat_findings"), "doc_id", "left"
    )
    inputs = map(col, ("text", "repeat_level.cores", "repeat_level.owned"))
    deduped_df = joined_df.withColumn(
        "spans",
        apply_sliced_udf(
            partial(_remove_repeated_windows, window=window), REMOVAL_SCHEMA, *inputs
        ),
    )
    level = when(
        col("spans.n_removed") > 0, coalesce("repeat_level.level", lit(window))
    ).otherwise(0)
    output_columns = {
        name: col("spans")[name] for name in ("text", "n_words", "n_removed", "spans")
    }
    return deduped_df.withColumns(output_columns | {"repeat_level": level})


def _find_repeated_cores(texts: DataFrame, window: int) -> DataFrame:
    """Run the first pass: collect the `cores` each document shares with another, omitting documents with none."""
    seeds_df = materialize(
        texts.mapInArrow(partial(_generate_seeds, window=window), SEEDS_SCHEMA),
        "window_seeds",
    )
    shared_df = seeds_df.join(_find_shared_windows(seeds_df), "key", "left_semi")
    return materialize(
        shared_df.groupBy("doc_id").agg(collect_set("key").alias("cores")),
        "repeated_cores",
    )


def _count_windows(texts: DataFrame, window: int) -> DataFrame:
    """Aggregate the candidate windows of all lengths.

    Each distinct candidate of `window` words gets one row with its minimum (`doc_id`) and maximum (`last`) document
    id. Longer candidates keep one row per document.
    """
    candidates_df = texts.mapInArrow(
        partial(_generate_candidates, window=window), CANDIDATES_SCHEMA
    )
    doc_group_key = when(col("length") > window, col("doc_id")).alias("kept_apart")
    windows_df = candidates_df.groupBy("length", "core", "key", doc_group_key)
    windows_df = windows_df.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    return materialize(windows_df.drop("kept_apart"), "window_candidates", "length")


def _find_max_repeat_levels(windows_df: DataFrame, window: int) -> DataFrame:
    """Return the largest window length (`level`) at which each document duplicates an earlier one.

    The length is doubled until no shared windows remain.
    """
    shared_df = windows_df.filter(
        (col("length") == window) & (col("doc_id") < col("last"))
    )
    levels = []
    while not levels or not shared_df.isEmpty():
        doubled_df = windows_df.filter(col("length") == window << len(levels) + 1)
        shared_df = _find_shared_windows(
            doubled_df.join(
                shared_df.select(col("key").alias("core")), "core", "left_semi"
            )
        )
        levels.append(shared_df)
    repeats_df = (
        windows_df.filter(col("length") > window)
        .join(union_by_name(levels), "key")
        .filter("doc_id > first")
    )
    return repeats_df.groupBy("doc_id").agg(F.max("length").alias("level"))


def _find_shared_windows(windows_df: DataFrame) -> DataFrame:
    """Return each window `key` that occurs in multiple documents, with its minimum document id as `first`.

    Occurrences are partially aggregated before the shuffle. Materializing the result also discards its partitioning,
    so Spark can split a skewed key (a very common core) across tasks when the result is joined back.
    """
    id_ranges_df = windows_df.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return materialize(
        id_ranges_df.filter("first < last").drop("last"), "repeated_windows"
    )


def _widen_windows(
    hashes: np.ndarray, length: int, new_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and core position of every window of `new_length` words."""
    return hashing.widen_window_hashes(
        hashes, length, new_length
    ), hashing.sliding_argmin(hashes, new_length - length + 1)


def _extend_cores(
    word_hashes: np.ndarray, text_indices: np.ndarray, cores: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window hashes, core hashes, and a mask of the windows whose core is in their text's repeated `cores`."""
    core_length = (window + 1) // 2
    half_hashes = hashing.widen_window_hashes(word_hashes, 1, core_length)
    hashes, core_pos = _widen_windows(half_hashes, core_length, window)
    return (
        hashes,
        half_hashes[core_pos],
        hashing.within_one_text(text_indices, window)
        & _isin_per_text(half_hashes[core_pos], text_indices, cores),
    )


def _isin_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, hash_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the hashes found in their own text's list. Consecutive duplicates are looked up only once."""
    probe_keys = hashing.combine_hashes(text_indices[: len(hashes)], hashes)
    lookup_keys = hashing.combine_hashes(
        hash_lists.value_parent_indices().to_numpy(), hash_lists.flatten().to_numpy()
    )
    is_run_start = hashing.run_starts(probe_keys)
    left, right = (
        np.searchsorted(np.sort(lookup_keys), probe_keys[is_run_start], side)
        for side in ("left", "right")
    )
    return (left < right)[np.cumsum(is_run_start) - 1]


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct core hashes of each document's windows."""
    core_length = (window + 1) // 2
    for docs in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        words = Words.split(docs["text"], NON_WHITESPACE)
        text_indices = words.owners()
        hashes = hashing.widen_window_hashes(words.hashes(), 1, core_length)
        cores = hashing.sliding_argmin(hashes, window - core_length + 1)[
            hashing.within_one_text(text_indices, window)
        ]
        cores = cores[hashing.run_starts(cores)]
        cores = cores[
            np.sort(
                np.unique(
                    hashing.combine_hashes(text_indices[cores], hashes[cores]),
                    return_index=True,
                )[1]
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(text_indices[cores]),
                "key": hashes[cores].view(np.int64),
            }
        )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate windows of every length in one pass, so later levels do not have to rescan the text."""
    for docs in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        words = Words.split(docs["text"], NON_WHITESPACE)
        text_indices = words.owners()
        hashes, cores, is_candidate = _extend_cores(
            words.hashes(), text_indices, docs["cores"], window
        )
        length = window
        positions = np.flatnonzero(is_candidate)
        while is_candidate.any():
            next_hashes, core_pos = _widen_windows(hashes, length, 2 * length)
            can_extend = (
                is_candidate[:-length]
                & is_candidate[length:]
                & hashing.within_one_text(text_indices, 2 * length)
            )
            if length > window:
                positions = hashing.distinct(core_pos[can_extend])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(text_indices[positions]),
                    "core": cores[positions].view(np.int64),
                    "key": hashes[positions].view(np.int64),
                    "length": np.full(len(positions), length, np.int32),
                }
            )
            length, hashes, cores, is_candidate = (
                2 * length,
                next_hashes,
                hashes[core_pos],
                can_extend,
            )


def _find_repeat_starts(
    words: Words, cores: pa.ListArray, owned: pa.ListArray, window: int
) -> np.ndarray:
    """Return the starting word indices of the candidate windows that first occur in an earlier document."""
    word_indices = np.flatnonzero(np.repeat(cores.is_valid(), words.counts))
    text_indices = words.owners()[word_indices]
    word_hashes = hashing.span_hashes(
        words.data, words.starts[word_indices], words.ends[word_indices]
    )
    hashes, _, is_candidate = _extend_cores(word_hashes, text_indices, cores, window)
    candidates = np.flatnonzero(is_candidate)
    return word_indices[
        candidates[~_isin_per_text(hashes[candidates], text_indices[candidates], owned)]
    ]


def _remove_repeated_windows(
    texts: pa.Array, cores: pa.ListArray, owned: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove duplicate windows and their trailing whitespace from each text."""
    words = Words.split(texts, NON_WHITESPACE)
    text_indices = words.owners()
    word_offsets = hashing.group_offsets(words.counts)
    repeat_starts = _find_repeat_starts(words, cores, owned, window)
    is_span_start = hashing.run_starts(text_indices[repeat_starts])
    is_span_start[1:] |= np.diff(repeat_starts) > window
    first_word = repeat_starts[is_span_start]
    last_word = repeat_starts[np.roll(is_span_start, -1)] + window - 1
    span_text_indices = text_indices[first_word]

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(span_text_indices, weights, len(texts)).astype(np.int64)

    next_word_starts = np.append(words.starts, len(words.data))[last_word + 1]
    n_bytes = (
        np.minimum(next_word_starts, words.offsets[span_text_indices + 1])
        - words.starts[first_word]
    )
    remaining_bytes = np.delete(
        words.data, hashing.concat_ranges(words.starts[first_word], n_bytes)
    )
    offsets = words.offsets - np.append(0, np.cumsum(sum_per_text(n_bytes)))
    deduped_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)
    )
    bounds = [
        (index - word_offsets[span_text_indices]).astype(np.int32)
        for index in (first_word, last_word + 1)
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), sum_per_text(None)
    )
    return pa.StructArray.from_arrays(
        [
            deduped_texts.cast(texts.type),
            spans,
            words.counts,
            sum_per_text(last_word + 1 - first_word),
        ],
        ["text", "spans", "n_words", "n_removed"],
    )
