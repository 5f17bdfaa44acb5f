"""Rule-based quality filtering using text metrics and per-host boilerplate detection.

Menus, footers and cookie notices recur across a host's documents. Lines are normalised and hashed,
and those whose per-host document frequency exceeds the thresholds are removed. Documents with too
little remaining text are rejected. Evaluation reads each text once and shuffles line digests rather
than text, counting them map-side first so that a large host does not cause skew.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from musterbook.llm.arrays import (
    hash_rows,
    to_list_array,
    offsets_to_row_indices,
    is_duplicate_in_group,
    row_sums,
    to_struct_array,
)
from musterbook.llm.documents import (
    DOC_KEY,
    key_columns,
    get_unused_column_name,
    stored,
    join_findings,
)
from musterbook.llm.texts import (
    ALNUM_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Texts,
    Words,
    text_udf,
)
from musterbook.operators.skew import salted_join

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5

# Bytes excluded from the word character count: whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Compare lines by their words with every digit normalised to 0, so dates and counters are ignored.
_LINE_TRANSLATION = ALNUM_TRANSLATION.translate(
    bytes.maketrans(b"123456789", b"000000000")
)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINES_SCHEMA = "lines array<struct<line: bigint, digest: bigint, words: bigint>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in 5-grams repeated within the text. A line is boilerplate if
    it occurs in more than ``max_line_documents`` of a host's documents and in more than
    ``max_line_share`` of them. A document with boilerplate is marked ``depleted`` if removing it
    leaves fewer than ``min_words`` words or less than ``min_kept_share`` of the original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_kept_share: float = 0.3


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and rule results for each row of ``docs``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words``. ``removed_lines`` lists the zero-based indices of boilerplate
    lines. A document is ``kept`` unless it is ``base_failed`` or ``depleted``.

    Texts are never truncated. Null or empty text has no words and fails. Rows with a null
    ``host`` are grouped as one host. Duplicate rows count as one document and get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    return _apply_rules(docs, host, rules).drop(*DOC_KEY)


def clean_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, removing boilerplate and preserving all columns.

    Null and empty texts are dropped, duplicate rows get the same result, and empty input returns no rows.
    """
    passed_df = (
        _apply_rules(docs, host, rules)
        .filter("kept")
        .select(*DOC_KEY, "removed_lines")
        .distinct()
    )
    temp_col = get_unused_column_name(docs, "verdict")
    filtered_df = join_findings(docs, stored(passed_df), temp_col, scope=host).filter(
        col(temp_col).isNotNull()
    )
    cleaned_text = text_udf(_remove_lines, "binary")(
        "text", col(temp_col)["removed_lines"]
    )
    return filtered_df.withColumn("text", cleaned_text.cast("string")).drop(temp_col)


def _apply_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    metrics_udf = text_udf(
        _compute_metrics,
        ", ".join([*(f"{name} bigint" for name in _METRIC_COLUMNS), _LINES_SCHEMA]),
    )
    id_cols = ["doc_id", *key_columns(scope=host), xxhash64(host).alias("host")]
    metrics_df = docs.select(*id_cols, metrics_udf("text").alias("found"))
    metrics_df = stored(metrics_df.select("doc_id", *DOC_KEY, "host", "found.*"))

    unique_docs_df = stored(
        metrics_df.select(*DOC_KEY, "host", "lines").dropDuplicates(list(DOC_KEY))
    )
    total_words = aggregate(
        "lines.words", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    totals_df = metrics_df.withColumn("line_words", total_words).drop("lines")
    remaining_words = col("line_words") - col("lost_words")
    is_depleted = (remaining_words < rules.min_words) | (
        remaining_words < rules.min_kept_share * col("line_words")
    )
    is_depleted = coalesce(is_depleted, lit(False))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return salted_join(
        totals_df, _find_boilerplate(unique_docs_df, rules), DOC_KEY, "left"
    ).select(
        "doc_id",
        *DOC_KEY,
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``lost_words`` for each document that contains boilerplate."""
    distinct_digests = explode(array_distinct("lines.digest")).alias("digest")
    doc_counts_df = (
        docs.select("host", distinct_digests).groupBy("host", "digest").count()
    )
    doc_counts_df = stored(
        doc_counts_df.filter(col("count") > rules.max_line_documents)
    )
    thresholds_df = docs.groupBy("host").agg(
        (count("*") * rules.max_line_share).alias("limit")
    )
    boilerplate_df = salted_join(doc_counts_df, thresholds_df, ["host"]).filter(
        col("count") > col("limit")
    )

    lines_df = docs.select(*DOC_KEY, "host", inline("lines"))
    removed_df = salted_join(
        lines_df, stored(boilerplate_df), ["host", "digest"], "left_semi"
    )
    return removed_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("line")).alias("removed_lines"),
        F.sum("words").alias("lost_words"),
    )


def _compute_metrics(texts: Texts) -> pa.Array:
    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return np.array([len(text.translate(None, excluded)) for text in texts.values])

    words = Words(texts, WHITESPACE_TRANSLATION)
    non_blank_lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.values
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_bytes_excluding(_IGNORED_BYTES),
        n_symbols=texts.sizes - count_bytes_excluding(_SYMBOLS),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines]
        ),
        n_repeat_words=_count_repeated_words(words),
        lines=_hash_lines(texts),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.grams(_REPEAT_WORDS)
    repeat_starts = starts[
        is_duplicate_in_group(hashes, offsets_to_row_indices(words.bounds)[starts])
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return row_sums(is_repeated, words.bounds)


def _hash_lines(texts: Texts) -> pa.Array:
    """Return the line number, digest and word count of each line that contains a word."""
    words = Words(texts, _LINE_TRANSLATION)
    line_ends = texts.line_ends()
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    non_empty_idx = np.flatnonzero(word_counts)
    line_offsets = np.searchsorted(line_ends, texts.bounds)
    offsets = np.searchsorted(non_empty_idx, line_offsets)
    line_numbers = non_empty_idx - line_offsets[offsets_to_row_indices(offsets)]
    digests = hash_rows(words.hashes, word_counts[non_empty_idx])
    return to_list_array(
        offsets,
        to_struct_array(
            line=line_numbers, digest=digests, words=word_counts[non_empty_idx]
        ),
    )


def _remove_lines(texts: Texts, removed: pa.ListArray) -> pa.Array:
    cleaned_texts = [
        b"\n".join(
            line
            for line_number, line in enumerate(text.split(b"\n"))
            if line_number not in removed_lines
        )
        for text, removed_lines in zip(texts.values, map(set, removed.to_pylist()))
    ]
    return pa.array(cleaned_texts, pa.binary())
