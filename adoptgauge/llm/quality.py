"""Score document quality with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text is encoded as a TF-IDF vector of hashed words, hashed word shapes and repeated n-gram counts. A truncated
SVD fitted on the labelled sample reduces these vectors to a few dimensions. The sample's embeddings are broadcast,
and documents are scored in blocks by exact, brute-force nearest-neighbour search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adoptgauge.llm import hashing
from adoptgauge.llm.batches import apply_sliced_udf, collect_labelled_matrix
from adoptgauge.llm.hashing import NON_WHITESPACE, Words

# Minimum score for a good document. It is set low because dropping good text costs more than keeping poor text.
THRESHOLD = 0.3
MAX_EXAMPLES = 12_000
BLOCK_ROWS = 256

# Each feature group has its own range of columns.
WORD_COLUMNS = 512
SHAPE_COLUMNS = 508
REPEAT_LENGTHS = (2, 4, 8, 16)
N_COLUMNS = WORD_COLUMNS + SHAPE_COLUMNS + len(REPEAT_LENGTHS)

# Character class of each byte: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits, otherwise itself.
SHAPES = np.arange(256)
SHAPES[ord("a") : ord("z") + 1] = SHAPES[128:] = ord("a")
SHAPES[ord("A") : ord("Z") + 1] = ord("A")
SHAPES[ord("0") : ord("9") + 1] = ord("0")
LONG_WORD_BYTES = 5


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding unit-length training embeddings and the projection that embeds term frequencies."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        frequencies: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        neighbours: int,
    ) -> NeighbourModel:
        """Apply IDF weighting and project the sample onto its leading right singular vectors."""
        idf = 1 + np.log(
            (1 + len(labels)) / (1 + np.count_nonzero(frequencies, axis=0)),
            dtype=np.float32,
        )
        gram = np.zeros((N_COLUMNS, N_COLUMNS))
        for block in _split_into_blocks(frequencies):
            tfidf = _normalise_rows(block * idf)
            gram += tfidf.T @ tfidf
        components = np.linalg.eigh(gram).eigenvectors[:, ::-1][
            :, : min(dimensions, len(labels))
        ]
        projection = (idf[:, None] * components).astype(np.float32)
        examples = np.concatenate(
            [
                _normalise_rows(block @ projection)
                for block in _split_into_blocks(frequencies)
            ]
        )
        return cls(projection, examples, labels, neighbours)

    def vote(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each row's k nearest neighbours, including all ties at rank k."""
        if not len(self.labels):
            return np.full(len(frequencies), 0.5)
        k = min(self.neighbours, len(self.labels))
        scores = []
        for block in _split_into_blocks(frequencies):
            similarities = _normalise_rows(block @ self.projection) @ self.examples.T
            rows, cols = np.nonzero(
                similarities >= np.partition(similarities, -k, axis=1)[:, [-k]]
            )
            weights = np.maximum(similarities[rows, cols], 0)
            total, positive = (
                np.bincount(rows, votes, len(block))
                for votes in (weights, weights * self.labels[cols])
            )
            scores.append(
                np.divide(
                    positive,
                    total,
                    out=np.full(len(block), self.labels.mean()),
                    where=total > 0,
                )
            )
        return np.concatenate(scores)


def fit_quality(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 32,
    neighbours: int = 5,
) -> NeighbourModel:
    """Fit a quality model on `text` and `label` (1: good, 0: poor), ignoring rows with any other label.

    At most `max_examples` rows are sampled by text hash. Regardless of text length, each row uses 2 kB during
    fitting and `dimensions` floats in the fitted model.
    """
    labelled_df = examples.filter(col("label").isin(0, 1))
    frequencies, labels = collect_labelled_matrix(
        labelled_df, term_frequencies, N_COLUMNS, max_examples
    )
    return NeighbourModel.fit(frequencies, labels, dimensions, neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a `score` column between 0 and 1, computed independently for each row from its full text.

    A text with no similar example, such as a null or empty text, gets the mean training label. A model with no
    examples scores every row 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            NeighbourModel(**broadcast_model.value).vote(term_frequencies(texts))
        )

    return docs.withColumn(
        "score", apply_sliced_udf(score_batch, "double", col("text"))
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text, where each value is sqrt(term count / word count)."""
    words = Words.split(texts, NON_WHITESPACE)
    text_indices = words.owners()
    hashes = words.hashes()

    def count_terms(terms: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
        columns = (((terms >> 32) * np.uint64(width)) >> 32).view(np.int64)
        return np.bincount(
            rows * width + columns, minlength=len(texts) * width
        ).reshape(len(texts), width)

    # A word's shape encodes whether it repeats the previous word, whether it is long, and the character classes
    # of its first, second and last bytes.
    repeats_previous = ~(hashing.run_starts(hashes) | hashing.run_starts(text_indices))
    shapes = 2 * repeats_previous + (words.ends - words.starts >= LONG_WORD_BYTES)
    for byte_offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | SHAPES[words.data[byte_offsets]]
    shapes = hashing.mix(shapes.view(np.uint64))
    in_text = hashing.within_one_text(text_indices, 2)
    bigrams = count_terms(
        hashing.widen_window_hashes(shapes, 1, 2)[in_text],
        text_indices[1:][in_text],
        SHAPE_COLUMNS,
    )
    counts = [
        count_terms(hashes, text_indices, WORD_COLUMNS),
        count_terms(shapes, text_indices, SHAPE_COLUMNS) + bigrams,
    ]

    index_bits = len(texts).bit_length()
    for length in REPEAT_LENGTHS:
        hashes = hashing.widen_window_hashes(hashes, length // 2, length)
        ngram_keys = (
            text_indices[: len(hashes)].view(np.uint64) << 64 - index_bits
            | hashes >> index_bits
        )
        ngram_keys = np.sort(ngram_keys[hashing.within_one_text(text_indices, length)])
        repeat_text_indices = (
            ngram_keys[~hashing.run_starts(ngram_keys)] >> 64 - index_bits
        )
        counts.append(
            np.bincount(repeat_text_indices.view(np.int64), minlength=len(texts))[
                :, None
            ]
        )
    return np.sqrt(
        np.hstack(counts) / np.maximum(words.counts, 1)[:, None], dtype=np.float32
    )


def _split_into_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(BLOCK_ROWS, len(matrix), BLOCK_ROWS))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
