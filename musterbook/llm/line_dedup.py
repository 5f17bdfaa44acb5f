"""Line and paragraph deduplication: hash normalised units and keep the first occurrence of each.

Two refinements handle text with highly variable line lengths. Long lines are split at
content-defined boundaries, so a passage embedded in a line yields the same units wherever it occurs.
Short units are hashed together with their neighbours, so "Thank you." alone is never a duplicate.

Digests are grouped with a plain aggregation, so frequent ones are combined map-side before the
shuffle. Only first occurrences are joined back, as one bit each, avoiding a skewed join on digests.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct, when

from musterbook.llm.arrays import (
    expand_ranges,
    hash_rows,
    to_list_array,
    merge_spans,
    offsets_to_row_indices,
    to_struct_array,
    winnow,
)
from musterbook.llm.documents import (
    DOC_KEY,
    unpack_flags,
    aggregate_document_flags,
    key_columns,
    get_unused_column_name,
    stored,
    join_findings,
)
from musterbook.llm.texts import ALNUM_TRANSLATION, SPANS_SCHEMA, Texts, Words, text_udf

_BEFORE_BLANK_LINE = re.compile(rb"\n(?=[ \t\r]*\n)")

# Ranges overlap, so expand them to words in batches to limit memory use.
_RANGES_PER_STEP = 2**12


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting a text into deduplication units.

    Units are lines, or blocks separated by blank lines if ``paragraphs`` is set. They are split into
    chunks of at most ``wrap_words`` words, unless that is None. Units under ``min_words`` words are
    compared together with their neighbours. A duplicate passage of ``min_words + 3 * wrap_words``
    words is detected at any offset, and only a few words at its ends remain.
    """

    paragraphs: bool = False
    wrap_words: int | None = 10
    min_words: int = 20

    def __post_init__(self):
        if self.min_words < 1 or (self.wrap_words is not None and self.wrap_words < 1):
            raise ValueError("a unit must have at least one word")


class _WordRanges(NamedTuple):
    """Word ranges to hash, grouped by text."""

    firsts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def deduplicate_lines(
    docs: DataFrame, units: UnitConfig = UnitConfig(), spans_column: str = "removed"
) -> DataFrame:
    """Remove units from ``text`` that occur in an earlier document or earlier in the same one.

    Units are compared by their words, ignoring ASCII case, whitespace and punctuation.
    ``spans_column`` lists the removed byte spans of the original text. Every row is kept, even if
    its text becomes empty; null text stays null. See ``documents`` for ID ordering. Duplicate rows
    get the same result, other columns are preserved, and empty input returns no rows.
    """
    hash_udf = text_udf(
        partial(_hash_ranges, units=units), "array<struct<high: bigint, low: bigint>>"
    )
    hashed_df = docs.select(*key_columns(), hash_udf("text").alias("digests"))
    occurrences_df = hashed_df.select(
        *DOC_KEY, posexplode("digests").alias("item", "digest")
    )
    by_digest = occurrences_df.select(*DOC_KEY, "item", "digest.*").groupBy(
        "high", "low"
    )
    earliest_df = by_digest.agg(F.min(struct(*DOC_KEY, "item")).alias("first")).select(
        "first.*"
    )

    temp_col = get_unused_column_name(docs, "cut")
    dedup_udf = text_udf(
        partial(_remove_duplicate_ranges, units=units),
        f"kept binary, removed {SPANS_SCHEMA}",
    )
    flagged_df = join_findings(
        docs, stored(aggregate_document_flags(earliest_df)), temp_col
    )
    deduped_df = flagged_df.withColumn(
        temp_col, dedup_udf("text", col(temp_col)["flags"])
    )
    text = when(col("text").isNotNull(), col(temp_col)["kept"].cast("string"))
    return deduped_df.withColumns(
        {"text": text, spans_column: col(temp_col)["removed"]}
    ).drop(temp_col)


def _hash_ranges(texts: Texts, units: UnitConfig) -> pa.Array:
    words = Words(texts, ALNUM_TRANSLATION)
    starts, stops, offsets = _build_word_ranges(texts, words, units)
    digests = []
    for batch in np.array_split(
        np.arange(len(starts)), len(starts) // _RANGES_PER_STEP + 1
    ):
        lengths = stops[batch] - starts[batch]
        hashes = words.hashes[expand_ranges(starts[batch], lengths)]
        digests.append(
            to_struct_array(
                high=hash_rows(hashes, lengths), low=hash_rows(~hashes, lengths)
            )
        )
    return to_list_array(offsets, pa.concat_arrays(digests))


def _remove_duplicate_ranges(
    texts: Texts, earliest: pa.ListArray, units: UnitConfig
) -> pa.Array:
    """Remove ranges not flagged as first occurrences, including the newline of fully removed lines."""
    words = Words(texts, ALNUM_TRANSLATION)
    starts, stops, offsets = _build_word_ranges(texts, words, units)
    is_duplicate = ~unpack_flags(earliest, offsets)
    starts = starts[is_duplicate]
    stops = stops[is_duplicate]

    line_ends = texts.line_ends()
    line_starts = np.concatenate([[0], line_ends + 1])
    line_idx = np.append(np.searchsorted(line_ends, words.starts), -1)
    next_start = np.append(words.starts, 0)[stops]
    at_line_start = line_idx[starts] != line_idx[starts - 1]
    at_line_end = line_idx[stops] != line_idx[stops - 1]
    span_starts, span_ends = merge_spans(
        np.where(at_line_start, line_starts[line_idx[starts]], words.starts[starts]),
        np.where(at_line_end, line_ends[line_idx[stops - 1]], next_start),
    )
    inner_ends = np.setdiff1d(line_ends, texts.bounds - 1)
    covers_full_lines = np.isin(span_starts, line_starts) & np.isin(
        span_ends, inner_ends
    )
    return texts.without(*merge_spans(span_starts, span_ends + covers_full_lines))


def _build_word_ranges(texts: Texts, words: Words, units: UnitConfig) -> _WordRanges:
    """Return the shortest runs of units that contain at least ``min_words`` words.

    Each run starts at a unit boundary or ends at a line or paragraph break.
    """
    breaks = _find_breaks(texts, words, units.paragraphs)
    is_boundary = np.zeros(len(words.hashes) + 1, bool)
    is_boundary[breaks] = True
    if units.wrap_words:
        window_counts = np.diff(breaks) - units.wrap_words + 1
        is_boundary[
            winnow(words.hashes, units.wrap_words, breaks[:-1], window_counts).chosen
            + 1
        ] = True
    boundaries = np.flatnonzero(is_boundary)

    stop_idx = np.searchsorted(boundaries, boundaries + units.min_words)
    break_idx = np.searchsorted(boundaries, breaks)
    start_idx = np.searchsorted(boundaries, breaks - units.min_words, "right") - 1
    needs_tail_range = (start_idx >= 0) & (stop_idx[start_idx] != break_idx)
    is_complete = stop_idx < len(boundaries)
    starts = np.concatenate(
        [boundaries[is_complete], boundaries[start_idx[needs_tail_range]]]
    )
    stops = np.concatenate(
        [boundaries[stop_idx[is_complete]], breaks[needs_tail_range]]
    )

    row_idx = offsets_to_row_indices(words.bounds)
    valid_idx = np.flatnonzero(row_idx[starts] == row_idx[stops - 1])
    valid_idx = valid_idx[np.argsort(starts[valid_idx], kind="stable")]
    return _WordRanges(
        starts[valid_idx],
        stops[valid_idx],
        np.searchsorted(starts[valid_idx], words.bounds),
    )


def _find_breaks(texts: Texts, words: Words, paragraphs: bool) -> np.ndarray:
    """Return the word index that follows each line or paragraph break."""
    if paragraphs:
        ends = [match.start() for match in _BEFORE_BLANK_LINE.finditer(texts.buffer)]
    else:
        ends = texts.line_ends()
    return np.union1d(np.searchsorted(words.starts, ends), words.bounds)
