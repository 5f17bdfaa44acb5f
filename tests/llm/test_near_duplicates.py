"""Tests that LSH Forest near-duplicate detection matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from musterbook.llm import tiling
from musterbook.llm.lsh_forest import LSHForest
from musterbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.comparing import row_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    apply_random_edits,
    make_docs_df,
    make_edge_case_rows,
    plain_words,
    generate_text,
    with_colliding_columns,
)


def shingles(text):
    words = plain_words(text)
    return {
        tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
    }


def brute_force_similar_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    intersection_sizes = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(rows)), 2)
    }
    jaccard = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.8
    }


def compute_component_ids(rows, edges):
    """Return the minimum non-null document ID in each row's connected component."""
    components = [{i} for i in range(len(rows))]
    for a, b in edges:
        merged = components[a] | components[b]
        for member in merged:
            components[member] = merged
    return [
        min({rows[m][0] for m in component} - {None}, default=None)
        for component in components
    ]


@pytest.fixture
def dealt(monkeypatch):
    """Capture each DataFrame that ``tiling.spread_by`` partitions into tiles."""
    original_spread_by = tiling.spread_by
    captured_dfs = []
    monkeypatch.setattr(
        tiling,
        "spread_by",
        lambda df, by: captured_dfs.append(df) or original_spread_by(df, by),
    )
    return captured_dfs


@pytest.fixture(scope="module")
def rows():
    """Build near and exact duplicates, an edit chain, a shared passage and a 0.8 Jaccard pair."""
    rng = random.Random(0)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    threshold_text = generate_text(rng, 14)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
        + chain
        + [base.upper()] * 5
    )
    texts += [f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(40)]
    texts += [
        threshold_text,
        threshold_text.rsplit(" ", 2)[0],
        "Two words",
        "two, WORDS!",
        "words two",
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize("page", [256, 2], ids=["one page of cells", "several pages"])
def test_components_and_degrees_match_brute_force(
    spark, no_broadcast, monkeypatch, rows, page
):
    monkeypatch.setattr(tiling, "_CELL_NODES", 15)
    monkeypatch.setattr(tiling, "_PAGE_CELLS", page)
    rows = rows + make_edge_case_rows()
    edges = brute_force_similar_pairs(rows)
    component_ids = compute_component_ids(rows, edges)
    degree = Counter(node for pair in edges for node in pair)
    expected = [
        (row[0], component_ids[i], degree[i], row[0] != component_ids[i])
        for i, row in enumerate(rows)
    ]
    actual = find_near_duplicates(
        with_colliding_columns(make_docs_df(spark, rows))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_dedup_matches_brute_force(spark, no_broadcast, monkeypatch, dealt, rows):
    monkeypatch.setattr(tiling, "_CELL_NODES", 10)
    deduped_rows = drop_near_duplicates(make_docs_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {*compute_component_ids(rows, brute_force_similar_pairs(rows))}
    )
    assert not any(df.isEmpty() for df in dealt)


def test_dedup_skips_comparisons_within_connected_components(spark, dealt):
    rng = random.Random(3)
    base = generate_text(rng, 170)
    docs = make_docs_df(
        spark, [(doc_id, apply_random_edits(rng, base, 2)) for doc_id in range(4000)]
    )
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    # An all-pairs comparison would replicate each document to 20 tiles.
    assert sum(df.count() for df in dealt) < 4 * 4000


def test_highly_similar_docs_are_counted_without_tiled_comparison(spark, dealt):
    rng = random.Random(2)
    base = generate_text(rng, 120)
    docs = make_docs_df(
        spark, [(doc_id, apply_random_edits(rng, base, 1)) for doc_id in range(3000)]
    )
    assert row_multiset(find_near_duplicates(docs).select("class_id", "n_links")) == {
        (0, 2999): 3000
    }
    assert dealt[0].isEmpty()


def test_similar_pairs_report_exact_jaccard_similarity(spark, rows):
    representatives = sorted(
        {frozenset(shingles(row[1])): row for row in sorted(rows)[::-1]}.values()
    )
    expected = {
        (representatives[a][0], representatives[b][0], s)
        for (a, b), s in brute_force_similar_pairs(representatives).items()
    }
    assert 0.8 in {similarity for _, _, similarity in expected}
    assert sorted(
        map(tuple, find_similar_pairs(make_docs_df(spark, rows)).collect())
    ) == sorted(expected)


def test_dedup_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (None, text, "a"),
        (5, apply_random_edits(rng, text, 1), "z"),
        (7, text, "a"),
        (5, other_text, "b"),
    ]
    docs = with_colliding_columns(
        make_docs_df(spark, [*rows, (5, other_text, "a"), rows[1]], "source string")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(deduped_rows := deduped_df.collect())
    assert sorted(row[:3] for row in deduped_rows) == sorted(
        [rows[1], (5, other_text, "a")]
    )


def test_signature_collision_rate_matches_jaccard_similarity():
    rng = np.random.default_rng(0)
    forest = LSHForest()
    hashes = rng.integers(0, 2**64, (2000, 50), dtype=np.uint64)
    depth = forest.safe_depth()
    collisions = forest.signatures(hashes[:, :45], depth) == forest.signatures(
        hashes[:, 5:], depth
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.all(axis=1).mean() == pytest.approx(0.8**depth, abs=0.01)
    assert collisions.all(axis=1).any(axis=1).mean() >= 0.999


def test_uses_shorter_prefixes_for_sets_with_many_near_threshold_pairs():
    rng = np.random.default_rng(0)
    forest = LSHForest(recall=0.9, trees=4)
    shared_hashes = rng.integers(0, 2**64, 80, dtype=np.uint64)
    sets = [
        np.append(shared_hashes, rng.integers(0, 2**64, 10, dtype=np.uint64))
        for _ in range(60)
    ]
    signatures = forest.signatures(sets, forest.height)
    pair_mask = np.triu(np.ones((60, 60), bool), 1)
    prefixes = signatures[:, : forest.safe_depth()]
    safe_depth_candidates = (prefixes[:, None] == prefixes).all(axis=2).any(
        axis=2
    ) & pair_mask
    assert (
        safe_depth_candidates.sum()
        < len(forest.links(sets, signatures, pair_mask).left)
        > 0.99 * pair_mask.sum()
    )


def test_empty_input_returns_no_rows_and_unreachable_recall_raises(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cannot be met"):
        LSHForest(threshold=0.1, trees=2)
