"""Tests for the lattice forward algorithm and language identification on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from musterbook.llm.language_id import (
    identify_languages,
    keep_identified,
    load_vocabulary,
    train_language_model,
)
from musterbook.llm.lattice import Lattice, Vocabulary
from musterbook.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (50, None, "void"),
        (51, "123", "digits"),
        (None, "unlabelled", None),
        rows[0],
    ]
    docs = with_colliding_columns(make_docs_df(spark, rows, "lang string"))
    return train_language_model(docs, vocabulary)


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary.of([b"ab", b"ba", b"aba", b"bab", b"aa", b"abaab"])
    weights = np.random.default_rng(0).uniform(0.01, 0.3, (len(vocabulary.pieces), 2))
    words = [b"abaabab", b"a", b"b\xffaa", b"ababa"]
    frequencies = np.array([1, 5, 2, 3])

    def list_segmentations(word):
        prefixes = [
            (i, p) for i, p in enumerate(vocabulary.pieces) if word.startswith(p)
        ]
        return [
            [i, *rest]
            for i, p in prefixes
            for rest in list_segmentations(word[len(p) :])
        ] or [[]]

    likelihoods = []
    expected_counts = np.zeros(len(weights))
    for word, frequency in zip(words, frequencies):
        likelihoods.append(
            sum(
                weights[piece_ids].prod(axis=0)
                for piece_ids in list_segmentations(word)
            )
        )
        for piece_ids in list_segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                frequency * weights[piece_ids, 0].prod() / likelihoods[-1][0],
            )

    ends = np.cumsum([len(word) for word in words])
    lattice = Lattice(vocabulary, b"".join(words), np.append(0, ends[:-1]), ends)
    assert lattice.log_likelihoods(np.log(weights)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(np.log(weights[:, 0]), frequencies) == pytest.approx(
        expected_counts
    )


def test_classifies_held_out_texts_using_all_words(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 3, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows.append((100, generate_text(rng, 5, "east").upper(), "east"))
    rows.append(
        (
            101,
            f"{generate_text(rng, 3000, 'north')} {generate_text(rng, 9000, 'south')}",
            "south",
        )
    )
    assert model.languages == sorted(SYLLABLES)
    for row in identify_languages(
        make_docs_df(spark, rows, "truth string"), model
    ).collect():
        assert row.lang_pred == row.truth and 0.9 < row.score <= 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        with_colliding_columns(make_docs_df(spark, make_edge_case_rows())), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows, replaced=("score",))
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        identify_languages(make_docs_df(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_docs_df(spark, []), model).isEmpty()


def test_filter_keeps_requested_languages(spark, model):
    rng = random.Random(2)
    rows = [
        (1, generate_text(rng, 9, "south")),
        (2, generate_text(rng, 9, "north")),
        (3, "42"),
        (4, None),
    ]
    docs = with_colliding_columns(make_docs_df(spark, [*rows, rows[0]]))
    assert_columns_preserved(identified_rows := keep_identified(docs, model).collect())
    assert Counter(row.doc_id for row in identified_rows) == {1: 2, 2: 1}
    north_df = keep_identified(docs, model, languages=["north"])
    assert [row.doc_id for row in north_df.collect()] == [2]


def test_filter_rejects_unseen_languages(spark, model):
    rng = random.Random(3)
    scripts = ["αβγδεζηθικλμ", "的一是不了人我在有他", "bcdfgjkpqvxz"]
    unknown_texts = [
        " ".join("".join(rng.choices(script, k=5)) for _ in range(200))
        for script in scripts
    ]
    known_texts = [
        generate_text(rng, num_words, lang)
        for lang in SYLLABLES
        for num_words in (3, 200)
    ]
    mixed_text = f"{generate_text(rng, 100)} {unknown_texts[0][:30]}"
    docs = make_docs_df(
        spark, list(enumerate([*unknown_texts, *known_texts, mixed_text]))
    )
    assert identify_languages(docs, model).filter("score < 0.65").isEmpty()
    assert {row.text for row in keep_identified(docs, model).collect()} == {
        *known_texts,
        mixed_text,
    }


def test_model_trained_without_labels_predicts_undetermined(spark, vocabulary):
    docs = make_docs_df(spark, [(1, "words", None), (2, "", None)], "lang string")
    empty_model = train_language_model(docs, vocabulary)
    assert {row[3:] for row in identify_languages(docs, empty_model).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in keep_identified(docs, empty_model).collect()] == [1]
