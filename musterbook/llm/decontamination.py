"""Detect benchmark contamination in training documents using winnowing.

Each window of words uses its minimum k-gram hash as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003). Identical windows have the same
fingerprint, so joining documents to benchmark items on it finds every shared window-length span.
Each candidate match is then expanded to its surrounding windows, which are compared word for word.

A Bloom filter of benchmark fingerprints discards nearly all non-matching ones during the scan. The
search never shuffles full texts and supports benchmarks of any size. Windows shared by many items,
such as a common prompt, are deduplicated; item ids are looked up only when a report needs them.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from musterbook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    rolling_hashes,
    to_struct_array,
    winnow,
)
from musterbook.llm.bloom import BloomFilter
from musterbook.llm.documents import (
    DOC_KEY,
    key_columns,
    get_unused_column_name,
    stored,
    join_findings,
)
from musterbook.llm.texts import ALNUM_TRANSLATION, Texts, Words, text_udf
from musterbook.operators.running import PRECEDING_FRAME
from musterbook.operators.skew import salted_join

# Each entry in marks holds a fingerprint and the words and start of the windows that selected it.
_FINGERPRINTS_SCHEMA = """n_words bigint,
    marks array<struct<fingerprint: bigint, width: int, start: bigint, words: binary>>"""

_WINDOW_KEYS = ("fingerprint", "width", "words")


class _SearchResult(NamedTuple):
    """Per-row word counts, document windows that match the benchmark, and benchmark windows."""

    rows: DataFrame
    matches: DataFrame
    item_windows: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word matches
    if it is in a span equal to ``window_words`` consecutive words of an item, or to an entire
    shorter item. Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched
    words, and the sorted matching ``item_ids``. ``gram_words`` affects only performance.

    Texts are never truncated. Null and empty texts have no words and match nothing. Items with a
    null id still match but are not listed, and duplicate ids are listed once. Duplicate rows get
    the same result, and other columns are ignored. An empty benchmark produces no matches, and
    empty ``docs`` returns no rows.
    """
    word_counts, matches, item_windows = _search_benchmark(
        docs, benchmark, window_words, gram_words
    )
    matches = stored(matches)
    hits = stored(
        _merge_matched_windows(matches).join(
            _find_matched_items(matches, item_windows), list(DOC_KEY)
        )
    )
    return salted_join(word_counts, hits, DOC_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns.

    Null and empty texts are kept, duplicate rows are treated alike, and empty input returns no rows.
    """
    matches = _search_benchmark(docs, benchmark, window_words, gram_words).matches
    hits_col = get_unused_column_name(docs, "hits")
    flagged = join_findings(docs, stored(matches.groupBy(*DOC_KEY).count()), hits_col)
    return flagged.filter(col(hits_col).isNull()).drop(hits_col)


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> _SearchResult:
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams must have at least one word")
    fingerprint_items_udf = text_udf(
        partial(_fingerprint_items, window=window_words, gram=gram_words),
        _FINGERPRINTS_SCHEMA,
    )
    items = benchmark.select("item_id", fingerprint_items_udf("text").alias("found"))
    item_windows = _expand_to_windows(items.select("item_id", inline("found.marks")))
    item_windows = stored(item_windows.drop("start").distinct())
    windows = stored(item_windows.select(*_WINDOW_KEYS).distinct())
    fingerprints = stored(windows.select("fingerprint", "width").distinct())

    widths = [row.width for row in fingerprints.select("width").distinct().collect()]
    bloom_filter = BloomFilter.of(fingerprints, "fingerprint")
    fingerprint_docs = partial(
        _fingerprint_documents,
        widths=widths or [window_words],
        gram=gram_words,
        wanted=bloom_filter,
    )
    scanned = docs.select(
        "doc_id",
        *key_columns(),
        text_udf(fingerprint_docs, _FINGERPRINTS_SCHEMA)("text").alias("found")
    )
    scanned = stored(scanned.select("doc_id", *DOC_KEY, "found.*"))

    doc_fingerprints = scanned.select(*DOC_KEY, inline("marks"))
    candidates = salted_join(
        doc_fingerprints, fingerprints, ["fingerprint", "width"], "left_semi"
    )
    matches = salted_join(
        _expand_to_windows(candidates), windows, _WINDOW_KEYS, "left_semi"
    )
    return _SearchResult(scanned.drop("marks"), matches, item_windows)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the full windows around its k-gram."""
    tokenized = fingerprints.withColumn(
        "words", split(col("words").cast("string"), " ")
    )
    shifts = sequence(lit(0), size("words") - col("width"))
    words = array_join(F.slice("words", col("shift") + 1, col("width")), " ")
    window_cols = {"words": words, "start": col("start") + col("shift")}
    return (
        tokenized.withColumn("shift", explode(shifts))
        .withColumns(window_cols)
        .drop("shift")
    )


def _merge_matched_windows(matches: DataFrame) -> DataFrame:
    """Merge the matched windows of each document into maximal spans."""
    end = (col("start") + col("width")).alias("end")
    windows = matches.select(*DOC_KEY, "start", end).distinct()
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window_spec.rowsBetween(*PRECEDING_FRAME))
    with_span_starts = windows.withColumn("opens", col("start") > prev_max_end)
    with_span_ids = with_span_starts.withColumn(
        "span", count_if("opens").over(window_spec)
    )

    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    spans = with_span_ids.groupBy(*DOC_KEY, "span").agg(*span_bounds)
    return spans.groupBy(*DOC_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _find_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect each document's matching ``item_ids``, deduplicating its windows before the join."""
    matched_items = salted_join(
        stored(matches.drop("start").distinct()), item_windows, _WINDOW_KEYS
    )
    return matched_items.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _fingerprint_items(texts: Texts, window: int, gram: int) -> pa.Array:
    """Fingerprint benchmark items, treating an item shorter than ``window`` as a single window."""
    words = Words(texts, ALNUM_TRANSLATION)
    item_widths = np.clip(words.counts, 1, window)
    window_counts_by_width = {
        width: np.where(item_widths == width, words.counts - width + 1, 0)
        for width in np.unique(item_widths).tolist()
    }
    return _compute_fingerprints(words, window_counts_by_width, gram, None)


def _fingerprint_documents(
    texts: Texts, widths: Sequence[int], gram: int, wanted: BloomFilter
) -> pa.Array:
    """Fingerprint documents once for each window width in the benchmark."""
    words = Words(texts, ALNUM_TRANSLATION)
    return _compute_fingerprints(
        words, {width: words.counts - width + 1 for width in widths}, gram, wanted
    )


def _compute_fingerprints(
    words: Words,
    window_counts_by_width: dict[int, np.ndarray],
    gram: int,
    wanted: BloomFilter | None,
) -> pa.Array:
    row_index_chunks, fingerprint_chunks = [], []
    for width, window_counts in window_counts_by_width.items():
        hashes = rolling_hashes(words.hashes, min(gram, width))
        runs = winnow(
            hashes, max(width - gram, 0) + 1, words.bounds[:-1], window_counts
        )
        fingerprints = mix64(hashes[runs.chosen] + np.uint64(width))
        keep = wanted.admits(fingerprints) if wanted else slice(None)
        row_indices = offsets_to_row_indices(runs.bounds)[keep]
        starts = runs.starts[keep]
        stops = starts + runs.windows[keep] + width - 1
        chunk = to_struct_array(
            fingerprint=fingerprints[keep],
            width=np.full(len(row_indices), width, np.int32),
            start=starts - words.bounds[row_indices],
            words=pa.array(map(words.phrase, starts, stops), pa.binary()),
        )
        row_index_chunks.append(row_indices)
        fingerprint_chunks.append(chunk)
    row_indices = np.concatenate(row_index_chunks)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(words.counts)))
    sorted_by_row = pa.concat_arrays(fingerprint_chunks).take(
        np.argsort(row_indices, kind="stable")
    )
    return to_struct_array(
        n_words=words.counts, marks=to_list_array(offsets, sorted_by_row)
    )
