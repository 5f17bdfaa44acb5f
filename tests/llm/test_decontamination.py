"""Tests that winnowing-based decontamination matches a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from musterbook.llm.decontamination import drop_contaminated, find_contamination
from musterbook.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    plain_words,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize(
    ("window", "gram", "plan"), [(10, 7, "spark"), (8, 2, "no_broadcast")]
)
def test_hits_match_brute_force(spark, request, window, gram, plan):
    request.getfixturevalue(plan)
    rng = random.Random(window)

    def make_random_text(num_words):
        return "".join(rng.choice(["a ", "B, ", "b\n", "é-"]) for _ in range(num_words))

    items = [
        (item_id, make_random_text(rng.choice([5, 8, 9, 10, 11, 30])))
        for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, ""),
        (32, "..."),
        (33, "ONE"),
        (None, make_random_text(6)),
        (3, make_random_text(7)),
    ]
    items.append(items[0])
    rows = [
        (doc_id, make_random_text(rng.randrange(60)) + (rng.choice(items)[1] or ""))
        for doc_id in range(80)
    ]
    rows += make_edge_case_rows()

    docs = with_colliding_columns(make_docs_df(spark, rows))
    benchmark = create_literal_df(spark, items, ITEMS_SCHEMA)
    actual = Counter()
    for row in find_contamination(docs, benchmark, window, gram).collect():
        hit_positions = tuple(pos for span in row.spans for pos in range(*span))
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        actual[
            row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)
        ] += 1
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    question = "which of the four made up rivers is the longest one"
    contaminated = [
        (1, f"Quiz: {question.upper()}?"),
        (9020, question),
        (None, question),
    ]
    near_misses = [(2, question.replace("rivers", "lakes"))]
    docs = with_colliding_columns(
        make_docs_df(spark, contaminated + near_misses + make_edge_case_rows())
    )
    clean_df = drop_contaminated(
        docs, create_literal_df(spark, [(1, question)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert_columns_preserved(rows := clean_df.collect())
    assert Counter(row[:2] for row in rows) == Counter(
        near_misses + make_edge_case_rows()
    )


def test_repeated_shared_prompt_does_not_cause_join_explosion(spark, no_broadcast):
    """Joining every prompt occurrence to every benchmark item would produce 400 million rows."""
    prompt = "choose the one best answer to the question given below "
    benchmark = spark.range(20_000).selectExpr(
        "id AS item_id", f"'{prompt}' || id AS text"
    )
    docs = make_docs_df(spark, [(1, prompt * 20_000), (2, "clean")])
    result_df = find_contamination(docs, benchmark).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert sorted(result_df.collect()) == [(1, 200_000, 20_000), (2, 0, 0)]
    assert drop_contaminated(docs, benchmark).collect() == [(2, "clean")]


def test_empty_tables(spark):
    result_df = find_contamination(
        make_docs_df(spark, [(1, "a b")]), create_literal_df(spark, [], ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(1, 2, 0, [], [])]
    assert find_contamination(
        make_docs_df(spark, []), create_literal_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
