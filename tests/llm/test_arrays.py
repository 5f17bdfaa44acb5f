"""Property-based tests comparing the vectorised helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm.arrays import merge_spans, winnow
from musterbook.llm.texts import (
    ALNUM_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Texts,
    Words,
    get_chunk_slices,
)
from tests.llm.corpus import plain_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("aAb \n\t.é\0😀", max_size=40), max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_word_counts_match_and_hashes_are_unique_per_word(values):
    texts = Texts.of(pa.array(values, pa.string()))
    whitespace_tokens = [text.split() for text in texts.values]
    for translation, expected in [
        (ALNUM_TRANSLATION, list(map(plain_words, values))),
        (WHITESPACE_TRANSLATION, whitespace_tokens),
    ]:
        words = Words(texts, translation)
        flat_words = [word for tokens in expected for word in tokens]
        assert words.counts.tolist() == list(map(len, expected))
        assert (
            len(set(zip(flat_words, words.hashes)))
            == len(set(flat_words))
            == len(set(words.hashes))
        )


@hypothesis_settings
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
def test_winnow_selects_leftmost_min_hash_per_window(values, width):
    num_windows = max(len(values) - width + 1, 0)
    runs = winnow(
        np.array(values, np.uint64) << 32, width, np.array([0]), np.array([num_windows])
    )
    expected = [
        min(range(i, i + width), key=values.__getitem__) for i in range(num_windows)
    ]
    assert np.repeat(runs.chosen, runs.windows).tolist() == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9)), max_size=8))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    merged = merge_spans(starts, starts + sizes)
    covered = sorted(
        {pos for start, size in spans for pos in range(start, start + size)}
    )
    assert [pos for start, end in zip(*merged) for pos in range(start, end)] == covered
    assert (merged[0][1:] > merged[1][:-1]).all()


@hypothesis_settings
@given(texts_strategy)
def test_chunk_slices_cover_each_text_exactly_once(values):
    column = pa.array(values, pa.string())
    assert [
        text
        for chunk_slice in get_chunk_slices(column, 150)
        for text in values[chunk_slice]
    ] == values
