"""Vectorized 64-bit hashing of words and word windows over batches of texts, using NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lookup tables marking which UTF-8 bytes belong to a word, one per tokenization mode.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])

BLOCK_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(BLOCK_BYTES + 1)], np.uint64
)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in one concatenated buffer."""

    data: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words per text

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray) -> Words:
        """Tokenize each text into maximal runs of `word_bytes`. Null text has no words."""
        data, offsets = text_bytes(texts)
        in_word = np.concatenate(([False], word_bytes.take(data), [False]))
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash the full byte range of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    return np.repeat(starts - group_offsets(counts), counts) + np.arange(counts.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of 64-bit values into order-sensitive hashes."""
    return mix(left.view(np.uint64) * GOLDEN_RATIO + right.view(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.append(data, np.zeros(BLOCK_BYTES, np.uint8)),
        strides=(1,),
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            remaining,
            blocks[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, BLOCK_BYTES)],
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > BLOCK_BYTES)
    n_extra = (lengths[long_spans] - 1) // BLOCK_BYTES
    offsets = np.repeat(starts[long_spans], n_extra) + BLOCK_BYTES * concat_ranges(
        1, n_extra
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(offsets, np.repeat(ends[long_spans], n_extra) - offsets),
        group_offsets(n_extra),
    )
    return hashes


def widen_window_hashes(
    hashes: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Combine the hashes of all `length`-word windows into hashes of all `target_length`-word windows."""
    while length < target_length:
        step = min(length, target_length - length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        length += step
    return hashes


def within_one_text(text_indices: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the `length`-word windows that start and end in the same text."""
    end_text_indices = text_indices[length - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, by upper 32 bits. Ties go to the first."""
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & np.uint64(0xFFFFFFFF)).view(np.int64)
