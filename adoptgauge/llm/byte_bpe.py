"""Byte-level BPE tokenization using tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm.batches import apply_sliced_udf, to_list_array, sliced_udf

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 << 20
PIECE_CHARS = 1 << 14
PACKED_ID = np.dtype("<u4")

# GPT-2 pre-tokenization pattern. The boundaries below are only safe for this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode White_Space characters, which \s matches in tiktoken. Python's \s matches four more.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No pre-token crosses from non-whitespace into whitespace, or from an ASCII letter or digit into punctuation.
SAFE_BOUNDARY = re.compile(
    f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])|(?<=[A-Za-z0-9])(?=[!-/:-@])"
)
# Matches long whitespace runs as SPLIT_PATTERN would. Such runs overflow the stack in tiktoken's regex engine.
LONG_WHITESPACE_PATTERN = re.compile(
    f"([{WHITESPACE_CHARS}]{{1024,}})(?![^{WHITESPACE_CHARS}])"
)


class ByteBpe:
    """Byte-level BPE tokenizer for Spark columns. The rank file is read once on the driver and broadcast.

    `rank_file` defaults to `DEFAULT_RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    Each row is processed independently, regardless of its other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        piece_chars: int = PIECE_CHARS,
    ) -> None:
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise InvalidSettingError("pass a rank file, or set TOKENIZER_DIR")
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise InvalidSettingError(f"{path} is too large to be a rank file")
        self._rank_lines = spark.sparkContext.broadcast(path.read_bytes())
        self._piece_chars = piece_chars

    def encode(self, text: Column) -> Column:
        """Encode text of any length to token ids. Null yields no ids; special tokens are treated as plain text."""
        # Mark the UDF nondeterministic so Spark doesn't re-encode the text for every expression that uses the ids.
        return sliced_udf(self._encode, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to raw bytes, which may not be valid UTF-8 for a partial sequence.

        Null yields empty bytes. An id missing from the rank file fails the job.
        """
        return apply_sliced_udf(self._decode, "binary", ids)

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """Encode and decode text in one Python worker instead of two, returning `ids` and the `decoded` bytes.

        If `packed` is true, ids are serialized as little-endian uint32, the format used in training shards.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            output_ids = (
                pa.array(
                    [row_ids.astype(PACKED_ID).tobytes() for row_ids in _id_arrays(ids)]
                )
                if packed
                else ids
            )
            return pa.StructArray.from_arrays(
                [output_ids, self._decode(ids)], ["ids", "decoded"]
            )

        return_type = f"ids {'binary' if packed else 'array<int>'}, decoded binary"
        return sliced_udf(encode_and_decode, return_type).asNondeterministic()(text)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.concatenate(list(self._encode_pieces(text or "")))
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.concatenate(ids).view(np.int32), [len(row_ids) for row_ids in ids]
        )

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        for piece in split_at_safe_boundaries(text, self._piece_chars):
            parts = (
                LONG_WHITESPACE_PATTERN.split(piece)
                if len(piece) > 2 * self._piece_chars
                else [piece]
            )
            for i, part in enumerate(parts):
                encoding = self._unsplit_encoding if i % 2 else self._encoding
                yield encoding.encode_to_numpy(part, disallowed_special=())

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                self._encoding.decode_bytes(row_ids.tolist())
                for row_ids in _id_arrays(ids)
            ],
            pa.binary(),
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._load(SPLIT_PATTERN)

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return self._load("(?s).+")

    def _load(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.value.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split text without changing its tokenization. Each piece ends at the first safe boundary after `min_chars`."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + max(min_chars, 1)):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _id_arrays(ids: pa.ListArray) -> Iterator[np.ndarray]:
    values = ids.flatten().to_numpy()
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
    return (values[start:end] for start, end in pairwise([0, *ends]))
