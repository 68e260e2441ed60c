"""Shingle sets, MinHash signatures, and candidate pair pruning based on signature prefixes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm import hashing
from adoptgauge.llm.hashing import ALPHANUMERIC, Words

# Signatures keep 16 bits of each MinHash value, so a band of four values packs into one 64-bit integer.
ROWS_PER_BAND = 4
MAX_BANDS = 250
SEED = 7
# Exact intersection sizes are products of 0/1 matrices, which are built in chunks of this many cells.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingles of `shingle_words` words is at
    least `threshold`.

    `tolerance` bounds both sources of false negatives: the probability that such a pair shares no band, and the
    posterior probability of reaching the threshold below which a pair is pruned without verification.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise InvalidSettingError(
                "shingle_words must be positive, and threshold and tolerance between 0 and 1"
            )
        if self.bands > MAX_BANDS:
            raise InvalidSettingError(
                f"this needs over {MAX_BANDS} bands; raise the threshold or the tolerance"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed for a pair at the threshold to share one with probability >= 1 - `tolerance`."""
        miss_probability = 1 - self.threshold**ROWS_PER_BAND
        return (
            math.ceil(math.log(self.tolerance, miss_probability))
            if miss_probability
            else 1
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching values a pair needs after each band to remain a candidate.

        Under a uniform prior, m matches in n values give the similarity the posterior Beta(m + 1, n - m + 1).
        Its mass above the threshold t equals the probability that Binomial(n + 1, t) is at most m.
        """
        t, min_matches = self.threshold, []
        for n in range(ROWS_PER_BAND, ROWS_PER_BAND * self.bands + 1, ROWS_PER_BAND):
            posterior = np.cumsum(
                [math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            )
            min_matches.append(int(np.searchsorted(posterior, self.tolerance)))
        return min_matches


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted hashes, ignoring case and ASCII punctuation.

    Sets are never empty: a text with fewer than `length` words yields one shingle, and a text with no words is
    hashed whole as one shingle.
    """
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    padded_counts = np.maximum(words.counts, length)
    offsets = hashing.group_offsets(padded_counts)
    has_no_words = words.counts == 0
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[hashing.concat_ranges(offsets, words.counts)] = words.hashes()
    padded[offsets[has_no_words]] = hashing.span_hashes(
        words.data, words.offsets[:-1][has_no_words], words.offsets[1:][has_no_words]
    )
    shingles = hashing.widen_window_hashes(padded, 1, length)
    return [
        hashing.distinct(shingles[start:end])
        for start, end in zip(
            offsets, offsets + padded_counts - length + 1, strict=True
        )
    ]


def compute_signatures(sets: Sequence[np.ndarray], bands: int) -> np.ndarray:
    """Compute MinHash signatures, returning one row of band keys per set."""
    shingles = np.concatenate(sets).astype(np.uint32)
    offsets = hashing.group_offsets(
        np.array([len(shingle_set) for shingle_set in sets])
    )
    multipliers = (
        hashing.mix(np.arange(bands * ROWS_PER_BAND, dtype=np.uint64) + SEED).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return min_hashes.astype(np.uint16).view(np.int64)


def prune_candidate_pairs(
    band_keys: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    source_bands: np.ndarray,
    min_matches: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures band by band and return the pairs that remain candidates (BayesLSH).

    `band_keys` has a row per band and a column per set. `source_bands` gives the band that generated each set's
    pairs. A pair that shares an earlier band is handled by that band, so every pair is verified only once.
    """
    matches = np.zeros(len(left), np.uint16)
    for band, required_matches in enumerate(min_matches):
        difference = band_keys[band][left] ^ band_keys[band][right]
        matches += np.bitwise_count((difference.view(np.uint16) == 0).view(np.uint32))
        remaining = np.flatnonzero(
            (matches >= required_matches)
            & ((difference != 0) | (source_bands[left] <= band))
        )
        left = left[remaining]
        right = right[remaining]
        matches = matches[remaining]
    return left, right


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair. Memory use is quadratic in the number of sets involved."""
    members = hashing.distinct(np.concatenate((left, right)))
    sizes = np.array([len(sets[member]) for member in members])
    shingles = np.concatenate([sets[member] for member in members])
    order = np.argsort(shingles)
    is_run_start = hashing.run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(members)), sizes)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    left = np.searchsorted(members, left)
    right = np.searchsorted(members, right)
    intersection = np.zeros(len(left))
    chunk_width = MATRIX_CELLS // len(members)
    for start_column in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(
            *np.searchsorted(columns, (start_column, start_column + chunk_width))
        )
        incidence = np.zeros(
            (len(members), columns[chunk][-1] - start_column + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start_column] = 1
        intersection += (incidence @ incidence.T)[left, right]
    return intersection / (sizes[left] + sizes[right] - intersection)
