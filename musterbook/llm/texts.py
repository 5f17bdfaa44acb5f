"""Byte-buffer representations of texts and words, and an Arrow UDF wrapper for processing them."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from musterbook.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    hash_rows,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    rolling_hashes,
    to_struct_array,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Target bytes of text that a task processes at a time. A longer text is still processed whole.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for word splitting. Each maps its separators to spaces.
# Split on ASCII whitespace and leave words unchanged:
WHITESPACE_TRANSLATION = _build_separator_table(string.whitespace.encode())
# Keep runs of letters, digits and non-ASCII characters, and lowercase A-Z:
ALNUM_TRANSLATION = _build_separator_table(_ASCII_NON_ALNUM).lower()
# As above, but treat digits as separators:
ALPHA_TRANSLATION = _build_separator_table(
    _ASCII_NON_ALNUM + string.digits.encode()
).lower()


class Texts:
    """A batch of UTF-8 texts concatenated into one buffer, each followed by a newline."""

    def __init__(self, values: Sequence[bytes]):
        self.values = values
        self.buffer = b"\n".join([*values, b""])
        self.sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.bounds = lengths_to_offsets(self.sizes + 1)
        self.starts = self.bounds[:-1]

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        return cls(column.cast(pa.large_binary()).fill_null(b"").to_pylist())

    def line_ends(self) -> np.ndarray:
        """Return the offsets of all newlines, including the one appended to each text."""
        return np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord("\n"))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted buffer spans by text, with offsets relative to the start of each text."""
        span_offsets = np.searchsorted(starts, self.bounds)
        text_starts = self.starts[offsets_to_row_indices(span_offsets)]
        return to_list_array(
            span_offsets,
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
        """Remove sorted, disjoint buffer spans, returning ``kept`` and ``removed`` for each text."""
        span_offsets = np.searchsorted(starts, self.bounds)
        remaining = list(self.values)
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            gaps = zip(
                [self.starts[row], *ends[row_spans]],
                [*starts[row_spans], self.bounds[row + 1] - 1],
            )
            remaining[row] = b"".join(self.buffer[start:end] for start, end in gaps)
        return to_struct_array(
            kept=pa.array(remaining, pa.binary()), removed=self.spans(starts, ends)
        )


class Words:
    """The buffer offsets and 64-bit hashes of the words in a batch of texts."""

    def __init__(self, texts: Texts, translation_table: bytes):
        self.buffer = texts.buffer.translate(translation_table)
        is_word_byte = np.frombuffer(self.buffer, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_slices(self.buffer, self.starts, self.ends)

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word n-gram within each text."""
        start_indices = expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return start_indices, rolling_hashes(self.hashes, width)[start_indices]

    def phrase(self, start: int, stop: int) -> bytes:
        """Join the words in ``[start, stop)`` with single spaces."""
        return b" ".join(self.buffer[self.starts[start] : self.ends[stop - 1]].split())


def sliding_integer_view(buffer: bytes, dtype: str) -> np.ndarray:
    """Return a strided view with one integer starting at each byte offset of the buffer."""
    return np.ndarray(len(buffer), dtype, buffer + bytes(8), strides=(1,))


def hash_slices(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each buffer span, reading eight bytes at a time."""
    sizes = ends - starts
    block_counts = (sizes + 7) >> 3
    positions = np.repeat(starts, block_counts) + 8 * expand_ranges(0, block_counts)
    excess_bits = 8 * np.maximum(positions + 8 - np.repeat(ends, block_counts), 0)
    blocks = sliding_integer_view(buffer, "<u8")[positions] << excess_bits.view(
        np.uint64
    )
    return mix64(hash_rows(blocks, block_counts) + sizes.view(np.uint64))


def get_chunk_slices(
    column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + _BYTES_PER_ROW
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[1:] // chunk_bytes, prepend=-1)
    )
    return [
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(column)])
    ]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function mapping ``Texts`` and any extra columns to row values."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in get_chunk_slices(texts, chunk_bytes):
                yield func(
                    Texts.of(texts[chunk]), *(column[chunk] for column in extra_columns)
                )
            pa.default_memory_pool().release_unused()

    # Marking the UDF nondeterministic stops Spark from copying it into every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()
