"""Tests for locating license text with exact and fuzzy matching."""

import random
from collections import Counter

import pytest

from musterbook.llm import licenses
from musterbook.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from musterbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    plain_words,
    generate_text,
    with_colliding_columns,
)


@pytest.mark.parametrize("plan", ["spark", "no_broadcast"])
def test_phrase_occurrences_match_brute_force(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(0)
    templates = [*PHRASES, LicenseTemplate("echo", "la la la la")]
    fragments = [
        "CC BY-NC",
        "cc by",
        "by nc",
        "Under the",
        "the MIT",
        "MIT license",
        "under the mit",
    ]
    fragments += [
        "license",
        "Apache\nLicense, version",
        "2.0",
        "20",
        "3",
        "la la",
        "la",
        "mİt",
        "ncé",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=30))) for doc_id in range(80)
    ] + make_edge_case_rows()

    def find_expected_matches(text):
        words, matches = plain_words(text), []
        for label, phrase, base in templates:
            phrase_words = plain_words(phrase)
            starts = [
                i
                for i in range(len(words))
                if words[i : i + len(phrase_words)] == phrase_words
            ]
            matches += [
                (start, start + len(phrase_words), label, base, 1.0) for start in starts
            ]
        return len(words), *sorted(matches)

    scanned = scan_licenses(
        with_colliding_columns(make_docs_df(spark, rows)), templates
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *map(tuple, row.matches)) for row in scanned
    )
    assert actual == Counter(
        (doc_id, *find_expected_matches(text)) for doc_id, text in rows
    )


def test_fuzzy_match_allows_insertions_and_deletions_but_not_reordering(spark):
    rng = random.Random(1)
    notice = plain_words(NOTICES[0].text)
    # Synthetic variants of the notice: words inserted and deleted, truncated, and reordered.
    edited = [*notice[:10], "kindly", "and", "gladly", *notice[10:30], *notice[32:]]
    reordered = [
        word for i in reversed(range(0, len(notice), 5)) for word in notice[i : i + 5]
    ]
    texts = [
        f"{generate_text(rng, 7)} {' '.join(words)} end"
        for words in (edited, notice[:25], reordered)
    ]
    texts.append("GNU General Public License, version 4")
    matches_by_doc = dict(
        scan_licenses(make_docs_df(spark, list(enumerate(texts))))
        .drop("n_words")
        .collect()
    )
    score = (len(notice) - 2) / len(edited)
    assert matches_by_doc == {
        0: [(7, 7 + len(edited), "mit", False, score)],
        1: [],
        2: [],
        3: [],
    }


def test_scan_runs_no_python_on_executors(spark, monkeypatch):
    original_stored = licenses.stored
    captured_dfs = []
    monkeypatch.setattr(
        licenses, "stored", lambda df: captured_dfs.append(df) or original_stored(df)
    )
    captured_dfs.append(
        scan_licenses(make_docs_df(spark, [(1, "All rights reserved.")]))
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert "BroadcastHashJoin" in plans
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert scan_licenses(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_docs_df(spark, []), [LicenseTemplate("short", "public domain")]
        )


def test_only_non_alphanumeric_ascii_delimits_words(spark):
    chars = [
        *map(chr, range(0x180)),
        "\N{EM SPACE}",
        "\N{KELVIN SIGN}",
        "\N{GRINNING FACE}",
    ]
    rows = list(enumerate(f"{char}CC{char}by{char}{char}nc{char}" for char in chars))
    result_df = scan_licenses(make_docs_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    word_counts = [(doc_id, len(plain_words(text))) for doc_id, text in rows]
    assert sorted(result_df.collect()) == [
        (doc_id, n, int(n == 3)) for doc_id, n in word_counts
    ]
