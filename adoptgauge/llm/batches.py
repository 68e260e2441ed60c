"""Utilities for running NumPy code on Arrow batches with bounded memory."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.udf import UserDefinedFunction

from adoptgauge.llm.hashing import group_offsets, run_starts

# Target slice size in bytes or list elements, chosen so the working arrays fit in the CPU cache.
SLICE_SIZE = 1 << 19
# Fixed overhead added per row, so slices of empty strings are also bounded.
ROW_SIZE = 256


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds `budget` by at most the size of their last element."""
    starts = np.flatnonzero(run_starts(group_offsets(sizes) // budget))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_SIZE` over a string or list array. An oversized value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return split_by_budget(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_SIZE, SLICE_SIZE
    )


def sliced_udf(func: Callable[..., pa.Array], return_type: str) -> UserDefinedFunction:
    """Create an Arrow UDF that calls `func` on each slice of a batch, sized by `iter_slices` on the first column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[row_slice] for array in arrays))
                for row_slice in iter_slices(arrays[0])
            ]
        )

    return arrow_udf(process_batch, return_type)


def apply_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Wrap `func` in a `sliced_udf` and apply it to `columns`."""
    return sliced_udf(func, return_type)(*columns)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def collect_labelled_matrix(
    examples_df: DataFrame,
    featurize: Callable[[pa.Array], np.ndarray],
    n_features: int,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a float16 feature matrix and labels for at most `max_rows` texts.

    Rows are sampled and ordered by a hash of their text, so the result does not depend on partitioning. Feature
    vectors are mostly zeros, so they are compressed for transfer to the driver.
    """

    def featurize_and_compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(row, 1) for row in featurize(texts).astype(np.float16)],
            pa.binary(),
        )

    features = apply_sliced_udf(featurize_and_compress, "binary", col("text")).alias(
        "described"
    )
    sample_df = examples_df.select(
        xxhash64("text").alias("draw"), "label", features
    ).orderBy("draw", "label")
    rows = sample_df.limit(max_rows).collect()
    matrix = np.empty((len(rows), n_features), np.float16)
    for i, row in enumerate(rows):
        matrix[i] = np.frombuffer(zlib.decompress(row.described), np.float16)
    return matrix, np.array([row.label for row in rows], float)
