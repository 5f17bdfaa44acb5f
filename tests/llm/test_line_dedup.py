"""Tests for deduplicating lines, paragraphs and passages, keeping the first occurrence."""

import random

import pytest

from musterbook.llm.line_dedup import UnitConfig, deduplicate_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    distinct_sorted_by_id,
    make_edge_case_rows,
    plain_words,
    generate_text,
    with_colliding_columns,
)


def without(text, spans):
    data = bytearray(text.encode())
    for start, end in reversed(spans):
        del data[start:end]
    return data.decode()


def test_whole_line_dedup_matches_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    pool = [generate_text(rng, rng.randint(1, 6), "south") for _ in range(150)] + [
        "",
        "---",
    ]
    formatters = [
        str,
        str.capitalize,
        lambda line: f"  {line}!",
        lambda line: line.replace(" ", ", "),
    ]
    lines = [rng.choice(formatters)(line) for line in rng.choices(pool, k=360)]
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    rows = list(zip([None, *rng.sample(range(-30, 99), 59)], texts))

    seen, expected = set(), {}
    for doc_id, text in distinct_sorted_by_id(rows):
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            words = tuple(plain_words(line))
            expected[doc_id] += "" if words and words in seen else line
            seen.add(words)

    line_config = UnitConfig(wrap_words=None, min_words=1)
    result = deduplicate_lines(make_docs_df(spark, rows), line_config).collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert all(
        without(dict(rows)[row.doc_id], row.removed) == row.text for row in result
    )


def test_paragraph_mode_compares_whole_paragraphs(spark):
    rows = [(1, "a b\nc d\n\ne f"), (2, "a b\nx\n \nA b c\nd.\n\nlast")]
    paragraph_config = UnitConfig(paragraphs=True, wrap_words=None, min_words=1)
    result_df = deduplicate_lines(make_docs_df(spark, rows), paragraph_config).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {1: rows[0][1], 2: "a b\nx\n \n\nlast"}


def test_removes_duplicate_passage_within_line_and_preserves_other_text(spark):
    rng = random.Random(1)
    passages = [generate_text(rng, 50, "east") for _ in range(20)]
    doc_parts = [
        (generate_text(rng, 40), passages[doc_id % 20], generate_text(rng, 40))
        for doc_id in range(120)
    ]
    rows = [
        (doc_id, f"Thank you.\n{' '.join(parts)}")
        for doc_id, parts in enumerate(doc_parts)
    ]
    num_removed_words = 0
    for row in deduplicate_lines(make_docs_df(spark, rows)).collect():
        prefix, _, suffix = doc_parts[row.doc_id]
        assert row.text.startswith(f"Thank you.\n{prefix} ") and row.text.endswith(
            f" {suffix}"
        )
        assert bool(row.removed) == (row.doc_id >= 20)
        assert without(rows[row.doc_id][1], row.removed) == row.text
        num_removed_words += 132 - len(row.text.split())
    assert num_removed_words > 0.8 * 100 * 50


def test_edge_case_rows_are_not_dropped(spark):
    duplicate_row = (9999, make_edge_case_rows()[8][1])
    rows = deduplicate_lines(
        with_colliding_columns(
            make_docs_df(spark, [duplicate_row, *make_edge_case_rows()])
        )
    ).collect()
    assert_columns_preserved(rows, replaced=("removed",))
    changed = {row.doc_id: row.text for row in rows if row.removed}
    assert changed == {9007: "ab ", 9999: ""}
    unchanged = [(row.doc_id, row.text) for row in rows if not row.removed]
    assert sorted(unchanged, key=str) == sorted(
        (r for r in make_edge_case_rows() if r[0] != 9007), key=str
    )
    assert deduplicate_lines(make_docs_df(spark, [])).isEmpty()


def test_unit_config_rejects_zero_min_words():
    with pytest.raises(ValueError, match="at least one word"):
        UnitConfig(min_words=0)
