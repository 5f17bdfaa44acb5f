"""A multiple-instance quality classifier that learns passage weights from document labels.

A document is a bag of passages. Each passage's byte, word and repetition features are encoded, then
gated attention pools the passages into a weighted mean, which is scored. Training uses a bounded
sample of labelled documents. Scoring reads each full text once and requires no shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from musterbook.llm import attention
from musterbook.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_list_array,
    offsets_to_row_indices,
    is_duplicate_in_group,
    to_struct_array,
)
from musterbook.llm.documents import with_struct_fields
from musterbook.llm.sampling import (
    OVERSIZED_SHARE,
    sample_per_class,
    text_byte_length,
    limit_bytes_per_class,
)
from musterbook.llm.texts import (
    WHITESPACE_TRANSLATION,
    Texts,
    Words,
    get_chunk_slices,
    text_udf,
)

_WORD_BUCKETS = 128
_WORD_LENGTH_BUCKETS = 24

# Added to each feature's standard deviation so that standardisation does not inflate rare features.
_MIN_FEATURE_SCALE = 0.1

_SCORES_SCHEMA = "score double, passages array<struct<start: bigint, end: bigint, attention: double>>"


class QualityModel(NamedTuple):
    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    network: attention.AttentionNetwork


class _Passages(NamedTuple):
    features: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 1500,
    max_bytes: int = 4 * 2**20,
    steps: int = 500,
) -> QualityModel:
    """Train a model on ``labels``, a DataFrame of ``doc_id`` and a ``label`` of 1 (good) or 0.

    Samples at most ``max_documents`` full texts and ``max_bytes`` per class, skipping texts over a
    sixteenth of ``max_bytes``, and reweights the sample to the original class sizes. Other label
    values, unmatched labels and duplicates are ignored; an ID with both labels is used in both
    classes. With no labels, the model scores every document 0.5.
    """
    valid_labels_df = labels.filter(col("label").isin(0, 1)).select("doc_id", "label")
    valid_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels_df, class_sizes = sample_per_class(
        valid_labels_df, "doc_id", max_documents
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .distinct()
    )
    eligible_df = labelled_df.filter(text_byte_length() <= OVERSIZED_SHARE * max_bytes)
    sample = limit_bytes_per_class(eligible_df, max_bytes).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])

    text_batches = [
        Texts.of(sample["text"][rows]) for rows in get_chunk_slices(sample["text"])
    ]
    passage_batches = [
        _split_passages(texts, passage_words)
        for texts in text_batches or [Texts([b""])]
    ]
    features = np.concatenate([batch.features for batch in passage_batches])
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(batch.bounds) for batch in passage_batches])
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + _MIN_FEATURE_SCALE

    targets = sample["label"].to_numpy().astype(int)
    sample_weights = (
        np.array([class_sizes[t] for t in targets]) / np.bincount(targets)[targets]
    )
    network = attention.fit(
        (features - mean) / scale, offsets, targets, sample_weights, steps
    )
    return QualityModel(passage_words, mean, scale, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``passages`` with their attention weights.

    Passages are byte spans that cover the full text without truncation. Scores depend only on the
    text, so duplicate rows get the same score. Null or empty text is scored as one empty passage.
    Other columns are preserved, and empty input returns no rows.
    """
    return with_struct_fields(
        docs, text_udf(partial(_score_texts, model=model), _SCORES_SCHEMA)("text")
    )


def _score_texts(texts: Texts, model: QualityModel) -> pa.Array:
    features, offsets, starts, ends = _split_passages(texts, model.passage_words)
    result = attention.forward(
        model.network, (features - model.centre) / model.scale, offsets
    )
    passages = to_struct_array(start=starts, end=ends, attention=result.attention)
    return to_struct_array(
        score=result.probability, passages=to_list_array(offsets, passages)
    )


def _split_passages(texts: Texts, passage_words: int) -> _Passages:
    """Split each text evenly into passages of at most ``passage_words`` words and extract features."""
    words = Words(texts, WHITESPACE_TRANSLATION)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    offsets = lengths_to_offsets(passage_counts)
    row_idx = offsets_to_row_indices(offsets)
    passage_idx = expand_ranges(0, passage_counts)
    first_word_idx = (
        words.bounds[row_idx]
        + passage_idx * words.counts[row_idx] // passage_counts[row_idx]
    )
    starts = texts.starts[row_idx]
    starts[passage_idx > 0] = words.starts[first_word_idx[passage_idx > 0]]

    byte_offsets = np.append(starts, len(texts.buffer))
    features = _extract_features(
        texts, words, byte_offsets, np.append(first_word_idx, len(words.hashes))
    )
    ends = np.minimum(byte_offsets[1:] - texts.starts[row_idx], texts.sizes[row_idx])
    return _Passages(features, offsets, starts - texts.starts[row_idx], ends)


def _extract_features(
    texts: Texts, words: Words, byte_offsets: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute each passage's byte, word and word-length histograms, repetition rates and log length."""
    passage_idx = offsets_to_row_indices(word_offsets)
    text_idx = offsets_to_row_indices(words.bounds)

    def compute_repetition_features(
        ngram_size: int, group_ids: np.ndarray
    ) -> np.ndarray:
        starts, hashes = words.grams(ngram_size)
        is_repeat_start = np.zeros(len(passage_idx), np.int64)
        is_repeat_start[starts] = is_duplicate_in_group(hashes, group_ids[starts])
        return _compute_sqrt_frequencies(is_repeat_start, 2, word_offsets)

    columns = [
        _compute_sqrt_frequencies(
            np.frombuffer(texts.buffer, np.uint8), 256, byte_offsets
        ),
        _compute_sqrt_frequencies(
            (words.hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, word_offsets
        ),
        _compute_sqrt_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BUCKETS) - 1,
            _WORD_LENGTH_BUCKETS,
            word_offsets,
        ),
        compute_repetition_features(1, passage_idx),
        compute_repetition_features(2, passage_idx),
        compute_repetition_features(5, text_idx),
        np.log1p(np.diff(word_offsets))[:, None],
    ]
    return np.hstack(columns, dtype=np.float32)


def _compute_sqrt_frequencies(
    values: np.ndarray, num_buckets: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency in each row."""
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_buckets + values,
        minlength=len(sizes) * num_buckets,
    )
    return np.sqrt(
        counts.reshape(-1, num_buckets) / np.maximum(sizes, 1)[:, None],
        dtype=np.float32,
    )
