"""Suffix-sort deduplication removes the same bytes as a brute-force sliding-window scan."""

import random
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import suffix_dedup
from musterbook.llm.suffix_dedup import find_duplicate_suffixes, deduplicate_substrings
from tests.llm.corpus import (
    assert_columns_preserved,
    apply_random_edits,
    make_docs_df,
    distinct_sorted_by_id,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def assert_matches_brute_force(result, rows, window):
    seen, expected = set(), {}
    for doc_id, text in distinct_sorted_by_id(rows):
        data, removed_offsets = (text or "").encode(), set()
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removed_offsets.update(range(offset, offset + window))
            seen.add(data[offset : offset + window])
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        boundaries = sorted(
            removed_offsets ^ {offset + 1 for offset in removed_offsets}
        )
        expected[doc_id, text] = (
            doc_id,
            kept_bytes,
            *zip(boundaries[::2], boundaries[1::2]),
        )
    actual = Counter(
        (row.doc_id, bytes(row.kept), *map(tuple, row.removed)) for row in result
    )
    assert actual == Counter(map(expected.get, rows))


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(0)
    base = generate_text(rng, 300, "south")
    passage = generate_text(rng, 30)
    texts = [
        apply_random_edits(rng, base, num_edits) for num_edits in (0, 0, 1, 5, 30)
    ] + [base[:700] * 3]
    texts += [
        f"{n}{passage[:size]}{n}" for n, size in enumerate([99, 99, 100, 101, 100, 150])
    ]
    texts += [passage[:60], passage[60:120], "x" * 100, "x" * 101]
    rows = [
        *zip(rng.sample(range(-9, 50), len(texts)), texts),
        (None, base),
        *make_edge_case_rows(),
    ]
    result = deduplicate_substrings(
        with_colliding_columns(make_docs_df(spark, rows))
    ).collect()
    assert_columns_preserved(result, replaced=("kept", "removed"))
    assert_matches_brute_force(result, rows, 100)


@pytest.mark.parametrize("window", [11, 25])
def test_matches_brute_force_with_skewed_anchors(
    spark, no_broadcast, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "_CROWD_LIMITS", (12, 12))
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices(["a", "ab", "bbba", "é"], k=150))) for n in range(60)
    ]
    result = deduplicate_substrings(make_docs_df(spark, rows), window).collect()
    assert 0 < sum(len(row.removed) for row in result)
    assert_matches_brute_force(result, rows, window)


@pytest.mark.parametrize("depth", [1, 4, 7, 13])
def test_radix_sort_respects_depth_limit(depth):
    data = bytes(random.Random(depth).choices(b"\0\xff", k=3000))
    suffixes = np.arange(len(data) - depth + 1)
    duplicates = find_duplicate_suffixes(data, suffixes, np.zeros_like(suffixes), depth)
    assert sorted(duplicates) == [
        offset
        for offset in suffixes
        if data.find(data[offset : offset + depth]) < offset
    ]


def test_long_repeated_byte_run_deduplicates_to_single_byte(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, repeat('x', 3000000) AS text")
    assert deduplicate_substrings(docs_df).select("kept", "removed").first() == (
        b"x",
        [(1, 3_000_000)],
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_docs_df(spark, [])).isEmpty()
