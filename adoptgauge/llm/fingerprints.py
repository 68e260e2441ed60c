"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash determines chunk boundaries, so an edit changes only nearby chunks and leaves the rest
identical, however far they shift. A fingerprint is the set of a text's chunk digests and their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lpad,
    size,
    transform,
    try_divide,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm import hashing
from adoptgauge.llm.batches import apply_sliced_udf, to_list_array

# Each chunk is packed into a 64-bit integer: its digest, with its length in these low bits.
LENGTH_BITS = 14
GEAR_BITS = 32
GEAR = hashing.mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
# A boundary requires this many more zero bits before a chunk reaches its normal size, and this many fewer after.
NORMALISATION = 2


@dataclass(frozen=True)
class Chunking:
    """Chunk sizes in UTF-8 bytes. Smaller chunks detect finer edits but produce longer fingerprints."""

    least: int = 16
    normal: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if (
            not 1 << NORMALISATION
            < self.least
            <= self.normal
            <= self.most
            < 1 << LENGTH_BITS
        ):
            raise InvalidSettingError(
                f"chunk sizes must ascend, between {1 << NORMALISATION} and {1 << LENGTH_BITS}"
            )


def fingerprint(text: Column, chunking: Chunking = Chunking()) -> Column:
    """Return the sorted, distinct chunk hashes of a text of any length. Null or empty text gives an empty array.

    The result depends only on the text, so identical texts have identical fingerprints.
    """
    return apply_sliced_udf(
        partial(_compute_fingerprints, chunking=chunking), "array<long>", text
    )


def containment(source: Column, target: Column) -> Column:
    """Return the fraction of the `source` fingerprint's bytes in chunks shared with `target`, from 0 to 1.

    An empty fingerprint is contained only in another empty fingerprint.
    """

    def count_bytes(chunks: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            chunks,
            zero,
            lambda acc, chunk: acc + chunk.bitwiseAND((1 << LENGTH_BITS) - 1),
        )

    ratio = try_divide(
        count_bytes(array_intersect(source, target)), count_bytes(source)
    )
    return coalesce(ratio, (size(target) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a string of 16 hex digits per chunk."""
    return array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")


def split_into_chunks(texts: pa.Array, chunking: Chunking) -> Iterator[list[bytes]]:
    """Yield the list of chunks for each text, in order."""
    data, offsets = hashing.text_bytes(texts)
    hashes = _gear_hashes(data, offsets)
    mask_bits = chunking.normal.bit_length() - 1
    strict_cuts = (hashes < 1 << GEAR_BITS - mask_bits - NORMALISATION).tobytes()
    relaxed_cuts = (hashes < 1 << GEAR_BITS - mask_bits + NORMALISATION).tobytes()
    content = data.tobytes()
    min_size = chunking.least
    normal_size = chunking.normal
    max_size = chunking.most
    for start, stop in pairwise(offsets.tolist()):
        chunks = []
        while start < stop:
            end = strict_cuts.find(1, start + min_size - 1, start + normal_size) + 1
            end = min(
                end
                or relaxed_cuts.find(1, start + normal_size, start + max_size) + 1
                or start + max_size,
                stop,
            )
            chunks.append(content[start:end])
            start = end
        yield chunks


def _gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `(hash << 1) + GEAR[byte]` at each byte, resetting to 0 for each text."""
    hashes = GEAR.take(data)
    for step in (1 << power for power in range(GEAR_BITS.bit_length() - 1)):
        hashes[step:] += hashes[:-step] << step
    # The first hashes of each text include carryover from the end of the previous text, so subtract it.
    has_previous = offsets[:-1] > 0
    starts = offsets[:-1][has_previous]
    lengths = np.minimum(np.diff(offsets)[has_previous], GEAR_BITS - 1)
    carryover = np.repeat(hashes[starts - 1], lengths) << hashing.concat_ranges(
        1, lengths
    ).astype(np.uint32)
    hashes[hashing.concat_ranges(starts, lengths)] -= carryover
    return hashes


def _compute_fingerprints(texts: pa.Array, chunking: Chunking) -> pa.ListArray:
    fingerprints = []
    for chunks in split_into_chunks(texts, chunking):
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        lengths = np.fromiter(map(len, chunks), np.uint64, len(chunks))
        fingerprints.append(
            hashing.distinct((digests << LENGTH_BITS | lengths).view(np.int64))
        )
    return to_list_array(
        np.concatenate(fingerprints),
        [len(chunk_hashes) for chunk_hashes in fingerprints],
    )
