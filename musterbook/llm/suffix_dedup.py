"""Exact substring deduplication using a depth-limited suffix sort.

Suffixes are sorted by their first ``min_bytes`` bytes (their *window*) with an MSD radix sort. The
suffixes that still share a bucket at that depth are exactly the duplicate windows.

Shuffling every window would move about 100 times the corpus size. Instead, the first radix digit is
the window's *anchor*, or minimizer: its lowest-hashing substring of about a third of its length.
Equal windows have equal anchors, and adjacent windows usually share one, so they are shuffled as a
single *run* of bytes. Singleton buckets need no further sorting, so anchors are counted first and
runs with a unique anchor are skipped. Hashes only partition the work; every removal is verified by
byte comparison.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from musterbook.llm.arrays import (
    MinimizerRuns,
    expand_ranges,
    to_list_array,
    merge_spans,
    mix64,
    factorize_values,
    offsets_to_row_indices,
    rolling_hashes,
    to_struct_array,
    unnest,
    winnow,
)
from musterbook.llm.documents import (
    DOC_KEY,
    unpack_flags,
    aggregate_document_flags,
    key_columns,
    get_unused_column_name,
    stored,
    with_struct_fields,
    join_findings,
)
from musterbook.llm.texts import SPANS_SCHEMA, Texts, sliding_integer_view, text_udf
from musterbook.operators.skew import salted_join
from musterbook.session import get_shuffle_partitions

_DIGIT_BYTES = 4

# Target number of runs that a task sorts at a time. A run contains about 35 windows.
_RUNS_PER_SORT = 2**13

# An anchor is a hot key if it has more distinct runs than the average shuffle partition, with the
# threshold clamped to these bounds. The windows of a hot anchor are shuffled individually.
_CROWD_LIMITS = (2**9, 2**15)

# Hashing every byte allocates several arrays of 8x the text size, which should fit in CPU cache.
_CHUNK_BYTES = 2**16

_SUSPECTS = f"suspect {SPANS_SCHEMA}, runs array<struct<anchor: bigint, start: bigint, bytes: binary>>"


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also starts earlier in the corpus.

    Occurrences are ordered by document rank, then by offset. Substrings may overlap but never cross
    document boundaries. Adds ``kept`` (the remaining bytes, which may split a multibyte character)
    and ``removed`` (the maximal removed spans). Null text is treated as empty. Ids are ranked as
    described in ``documents``, duplicate rows get the same result, other columns are preserved, and
    empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("a match must have at least one byte")
    candidates = _find_candidate_runs(docs.select("doc_id", "text"), min_bytes)
    first_occurrences = _find_first_occurrences(
        candidates.select(*DOC_KEY, inline("runs")), min_bytes
    )
    combined = first_occurrences.unionByName(
        candidates.drop("runs"), allowMissingColumns=True
    )
    spans_by_doc = combined.groupBy(*DOC_KEY).agg(
        F.first("suspect", ignorenulls=True).alias("suspect"),
        collect_list("original").alias("original"),
    )

    spans_col = get_unused_column_name(docs, "windows")
    dedup_udf = text_udf(
        partial(_remove_duplicate_windows, window=min_bytes),
        f"kept binary, removed {SPANS_SCHEMA}",
    )
    result = dedup_udf("text", col(spans_col)["suspect"], col(spans_col)["original"])
    return with_struct_fields(
        join_findings(docs, stored(spans_by_doc), spans_col), result
    ).drop(spans_col)


def find_duplicate_suffixes(
    buffer: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match an earlier suffix in the same group.

    Each radix pass sorts the groups by their next digit and drops singletons. The sort is stable,
    so the earliest suffix of each group stays first.
    """
    digits = sliding_integer_view(buffer, f">u{_DIGIT_BYTES}")
    groups = groups.astype(np.int64)
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(suffixes):
            break
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        keys = (groups << 8 * _DIGIT_BYTES) | (digits[suffixes + offset] >> excess_bits)
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        has_match = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[order[has_match]]
        groups = np.cumsum(is_boundary[:-1][has_match])
    return suffixes[1:][groups[1:] == groups[:-1]]


def _find_candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's ``runs`` with a non-unique anchor, and the spans of their windows."""
    anchors_udf = text_udf(
        partial(_extract_anchors, window=window), "array<bigint>", _CHUNK_BYTES
    )
    doc_anchors = docs.select(*key_columns(), anchors_udf("text").alias("anchors"))
    runs = doc_anchors.select(*DOC_KEY, posexplode("anchors").alias("item", "anchor"))
    # For an anchor with a single run, these aggregates identify that run, which avoids a join.
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "item")]
    unique_runs = (
        runs.groupBy("anchor")
        .agg(count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )

    flagged_docs = join_findings(
        docs, stored(aggregate_document_flags(unique_runs)), "unique"
    )
    runs_udf = text_udf(partial(_extract_runs, window=window), _SUSPECTS, _CHUNK_BYTES)
    candidates = flagged_docs.select(
        *key_columns(), runs_udf("text", "unique.flags").alias("found")
    )
    return stored(candidates.select(*DOC_KEY, "found.*").filter(size("runs") > 0))


def _find_first_occurrences(runs: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes of the runs and return the spans of windows that are first occurrences."""
    runs = stored(_deduplicate_runs(runs))
    num_runs = runs.count()
    num_partitions = get_shuffle_partitions(runs.sparkSession)
    skew_threshold = int(np.clip(num_runs // num_partitions, *_CROWD_LIMITS))
    anchor_counts = runs.groupBy("anchor").count()
    hot_anchors = stored(
        anchor_counts.filter(col("count") > skew_threshold).select("anchor")
    )

    regular_runs = salted_join(runs, hot_anchors, ["anchor"], "left_anti")
    hot_windows = _split_runs_into_windows(
        salted_join(runs, hot_anchors, ["anchor"], "left_semi"), window
    )
    num_buckets = max(math.ceil(num_runs / _RUNS_PER_SORT), 8 * num_partitions)
    bucketed = regular_runs.unionByName(_deduplicate_runs(hot_windows))
    bucketed = bucketed.withColumn("sort", pmod(xxhash64("anchor"), lit(num_buckets)))
    output_schema = (
        "rank bigint, variant bigint, original struct<start: bigint, end: bigint>"
    )
    return bucketed.groupBy("sort").applyInArrow(
        lambda table: _sort_run_suffixes(table, window), output_schema
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the earliest of identical runs, since only it can contain a first occurrence.

    Partial aggregation merges duplicates within each task before the shuffle.
    """
    first = F.min(struct(*DOC_KEY, "start")).alias("first")
    return (
        runs.groupBy("anchor", "bytes").agg(first).select("anchor", "bytes", "first.*")
    )


def _split_runs_into_windows(runs: DataFrame, window: int) -> DataFrame:
    """Explode runs into one run per window, using the hash of the whole window as its anchor."""
    exploded = runs.withColumn(
        "shift", explode(sequence(lit(0), length("bytes") - window))
    )
    window_bytes = substring("bytes", col("shift") + 1, window)
    start = (col("start") + col("shift")).alias("start")
    return exploded.select(
        xxhash64(window_bytes).alias("anchor"),
        window_bytes.alias("bytes"),
        *DOC_KEY,
        start,
    )


def _compute_runs(texts: Texts, window: int) -> tuple[MinimizerRuns, np.ndarray]:
    """Return the minimizer runs of a batch of texts and the anchor hash of each run."""
    anchor_bytes = max(window // 3, 1)
    blocks = sliding_integer_view(texts.buffer, "<u8").copy()
    if anchor_bytes < 8:
        hashes = mix64(blocks << (64 - 8 * anchor_bytes))
    else:
        anchor_bytes -= anchor_bytes % 8
        hashes = rolling_hashes(blocks, anchor_bytes // 8, stride=8)
    runs = winnow(
        hashes, window - anchor_bytes + 1, texts.starts, texts.sizes - window + 1
    )
    return runs, hashes[runs.chosen].view(np.int64)


def _extract_anchors(texts: Texts, window: int) -> pa.Array:
    runs, anchors = _compute_runs(texts, window)
    return to_list_array(runs.bounds, anchors)


def _extract_runs(texts: Texts, unique: pa.ListArray, window: int) -> pa.Array:
    """Return each text's candidate spans and runs, skipping runs flagged as ``unique``.

    Runs are deduplicated within each text, because repetitive text can produce one run per byte.
    """
    runs, anchors = _compute_runs(texts, window)
    candidate_indices = np.flatnonzero(~unpack_flags(unique, runs.bounds))
    rows = offsets_to_row_indices(runs.bounds)[candidate_indices]
    starts = runs.starts[candidate_indices]
    stops = starts + runs.windows[candidate_indices]
    first_seen = {}
    for i, (row, start, stop) in enumerate(zip(rows, starts.tolist(), stops.tolist())):
        first_seen.setdefault((row, texts.buffer[start : stop + window - 1]), i)
    first_indices = np.fromiter(first_seen.values(), np.int64)
    distinct_runs = to_struct_array(
        anchor=anchors[candidate_indices[first_indices]],
        start=(starts - texts.starts[rows])[first_indices],
        bytes=pa.array([content for _, content in first_seen], pa.binary()),
    )
    runs_by_text = to_list_array(
        np.searchsorted(starts[first_indices], texts.bounds), distinct_runs
    )
    return to_struct_array(
        suspect=texts.spans(*merge_spans(starts, stops)), runs=runs_by_text
    )


def _sort_run_suffixes(runs: pa.Table, window: int) -> pa.Table:
    runs = runs.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    texts = Texts.of(runs["bytes"])
    window_counts = texts.sizes - window + 1
    buckets, bucket_sizes = factorize_values(runs["anchor"].to_numpy())
    candidate_counts = np.where(bucket_sizes[buckets] > 1, window_counts, 0)
    suffixes = expand_ranges(texts.starts, candidate_counts)
    duplicates = find_duplicate_suffixes(
        texts.buffer, suffixes, np.repeat(buckets, candidate_counts), window
    )

    starts, ends = _subtract_spans(
        texts.starts, texts.starts + window_counts, duplicates, duplicates + 1
    )
    run_indices = np.searchsorted(texts.starts, starts, "right") - 1
    shift = (runs["start"].to_numpy() - texts.starts)[run_indices]
    first_occurrences = to_struct_array(start=starts + shift, end=ends + shift)
    return (
        runs.select(DOC_KEY)
        .take(run_indices)
        .append_column("original", first_occurrences)
    )


def _remove_duplicate_windows(
    texts: Texts, suspect: pa.ListArray, original: pa.ListArray, window: int
) -> pa.Array:
    """Remove all bytes of each candidate window that is not a first occurrence."""

    def to_buffer_offsets(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        rows, starts, ends = unnest(spans)
        return starts + texts.starts[rows], ends + texts.starts[rows]

    starts, stops = _subtract_spans(
        *to_buffer_offsets(suspect), *to_buffer_offsets(original)
    )
    return texts.without(*merge_spans(starts, stops + window - 1))


def _subtract_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    excluded_starts: np.ndarray,
    excluded_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Subtract disjoint excluded spans from the disjoint spans that contain them."""
    new_starts = np.sort(np.concatenate([starts, excluded_ends]))
    new_ends = np.sort(np.concatenate([ends, excluded_starts]))
    return new_starts[new_starts < new_ends], new_ends[new_starts < new_ends]
