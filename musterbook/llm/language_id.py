"""Language identification using unigram models that share one public vocabulary.

Each language has its own probabilities for the same pieces, fitted by expectation maximisation. A
text's likelihood sums over all its segmentations, which avoids bias from a tokenizer trained on
another language. Pieces never cross word boundaries, so the sum factorises over words and each task
scores a distinct word only once. Scoring requires no shuffle.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct
from sentencepiece import SentencePieceProcessor

from musterbook.llm.arrays import (
    factorize_values,
    offsets_to_row_indices,
    to_struct_array,
)
from musterbook.llm.documents import get_unused_column_name, with_struct_fields
from musterbook.llm.lattice import Lattice, Vocabulary
from musterbook.llm.sampling import sample_per_class, limit_bytes_per_class
from musterbook.llm.texts import ALPHA_TRANSLATION, Texts, Words, text_udf

UNDETERMINED = "und"

# Probability mass distributed uniformly to cover pieces missing from a language's training sample.
_SMOOTHING = 0.01

# Prior odds of an unknown language against all known languages combined, used when filtering.
_UNKNOWN_ODDS = 1e-4

# Larger chunks deduplicate more words. Languages are scored in batches to bound task memory.
_CHUNK_BYTES = 4 * 2**20
_LANGUAGES_PER_PASS = 4


class LanguageModel(NamedTuple):
    """Unigram models with ``log_probabilities`` by (piece, language) and ``log_priors`` by language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load the SentencePiece pieces that can occur in a space-prefixed lowercase word."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id).replace("▁", " ") for piece_id in range(len(model))
    ]
    lowercase_pieces = [piece.encode() for piece in pieces if piece == piece.lower()]
    valid_pieces = [
        p
        for p in lowercase_pieces
        if b" " not in p.removeprefix(b" ").translate(ALPHA_TRANSLATION)
    ]
    return Vocabulary.of(valid_pieces)


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_documents: int = 1000,
    max_bytes: int = 2 * 2**20,
    iterations: int = 6,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language is fitted in one task, on at most ``max_documents`` distinct, untruncated texts
    and ``max_bytes``. Priors use all eligible rows. If there are none, the model has no languages.
    """
    labelled = docs.select(col("lang").alias("label"), "text").filter(_has_letter())
    sampled, class_counts = sample_per_class(labelled, "text", max_documents)
    training_docs = limit_bytes_per_class(sampled, max_bytes).withColumn(
        "text", lower("text")
    )

    def fit(group: pa.Table) -> pa.Table:
        weights = _fit_language(Texts.of(group["text"].sort()), vocabulary, iterations)
        return pa.table({"label": group["label"][:1], "weights": [weights.tobytes()]})

    fitted = training_docs.groupBy("label").applyInArrow(
        fit, "label string, weights binary"
    )
    weights = {
        label: np.frombuffer(serialized)
        for label, serialized in sorted(fitted.collect())
    }
    weight_matrix = np.reshape(
        list(weights.values()), (len(weights), len(vocabulary.pieces))
    ).T
    return LanguageModel(
        vocabulary,
        list(weights),
        np.log([class_counts[lang] for lang in weights]),
        weight_matrix,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. Only the text is used, so duplicate rows get
    the same result. Other columns are passed through, and empty input returns no rows.
    """
    return with_struct_fields(docs, _build_prediction_column(model))


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose prediction reaches ``min_score``, optionally limited to ``languages``.

    Some language always scores highest, even for text in an unseen script. The filter therefore
    adds an unknown language with uniform piece probabilities and drops the texts assigned to it.
    If the model has no languages, only texts without letters are dropped.

    Null and empty texts are always dropped, duplicates are treated alike, and empty input returns
    no rows.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction_col = get_unused_column_name(docs, "prediction")
    allowed_languages = sorted(
        {*(model.languages if languages is None else languages)} - {UNDETERMINED}
    )
    is_accepted = col(prediction_col)["lang_pred"].isin(allowed_languages) & (
        col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(
            prediction_col, _build_prediction_column(_add_unknown_language(model))
        )
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _add_unknown_language(model: LanguageModel) -> LanguageModel:
    vocab_size = len(model.vocabulary.pieces)
    log_prior = np.logaddexp.reduce(model.log_priors) + np.log(_UNKNOWN_ODDS)
    return LanguageModel(
        model.vocabulary,
        [*model.languages, UNDETERMINED],
        np.append(model.log_priors, log_prior),
        np.column_stack(
            [model.log_probabilities, np.full(vocab_size, -np.log(vocab_size))]
        ),
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _build_prediction_column(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return_schema = "lang_pred string, score double"
    predict_udf = text_udf(partial(_predict, model=model), return_schema, _CHUNK_BYTES)
    return predict_udf(lower("text"), _has_letter())


def _build_word_lattice(
    words: Words, vocabulary: Vocabulary
) -> tuple[Lattice, np.ndarray]:
    """Return a lattice of distinct space-prefixed words and each input word's index in it."""
    word_ids, frequencies = factorize_values(words.hashes)
    unique_indices = np.zeros(len(frequencies), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    spans = words.starts[unique_indices], words.ends[unique_indices] + 1
    return Lattice(vocabulary, b" " + words.buffer, *spans), word_ids


def _fit_language(texts: Texts, vocabulary: Vocabulary, iterations: int) -> np.ndarray:
    lattice, word_ids = _build_word_lattice(Words(texts, ALPHA_TRANSLATION), vocabulary)
    frequencies = np.bincount(word_ids)
    uniform_prob = 1 / len(vocabulary.pieces)
    log_probabilities = np.full(len(vocabulary.pieces), np.log(uniform_prob))
    for _ in range(iterations):
        expected_counts = lattice.expected_uses(log_probabilities, frequencies)
        log_probabilities = np.log(
            (1 - _SMOOTHING) * expected_counts / expected_counts.sum()
            + _SMOOTHING * uniform_prob
        )
    return log_probabilities


def _predict(texts: Texts, has_letter: pa.Array, model: LanguageModel) -> pa.Array:
    words = Words(texts, ALPHA_TRANSLATION)
    lattice, word_ids = _build_word_lattice(words, model.vocabulary)
    row_indices = offsets_to_row_indices(words.bounds)
    log_likelihoods = []
    for batch_start in range(0, len(model.languages), _LANGUAGES_PER_PASS):
        weights = model.log_probabilities[
            :, batch_start : batch_start + _LANGUAGES_PER_PASS
        ]
        for word_scores in lattice.log_likelihoods(np.ascontiguousarray(weights)).T:
            log_likelihoods.append(
                np.bincount(row_indices, word_scores[word_ids], len(texts.values))
            )

    log_joint = np.column_stack(log_likelihoods) + model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    is_scorable = has_letter.to_numpy(zero_copy_only=False)
    label_indices = np.where(
        is_scorable, log_joint.argmax(axis=1), len(model.languages)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    return to_struct_array(
        lang_pred=labels.take(label_indices), score=posterior * is_scorable
    )
