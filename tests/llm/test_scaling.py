"""Results are stable under data skew (a third of the documents are duplicates) and executor loss."""

import random

import pytest

from musterbook.llm import queries
from musterbook.llm.documents import key_columns, stored, join_findings
from tests.comparing import row_multiset, largest_partition_share
from tests.llm.corpus import (
    apply_random_edits,
    make_docs_df,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def hot_corpus(spark, tmp_path_factory):
    """Write a corpus of equal parts duplicates, near-duplicates and texts sharing a passage."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("hot")
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    triples = [
        (base, apply_random_edits(rng, base, 2), f"{generate_text(rng, 60)} {passage}")
        for _ in range(300)
    ]
    rows = list(enumerate(text for triple in triples for text in triple))
    make_docs_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_classes, queries.deduplicated_bytes, queries.packed_pieces],
)
def test_executor_loss_does_not_change_results(spark, request, hot_corpus, query):
    expected = row_multiset(query(spark, hot_corpus))
    injected_failures = request.getfixturevalue("lost_shuffles")
    assert row_multiset(query(spark, hot_corpus)) == expected
    assert injected_failures


@pytest.mark.parametrize("hot_id", ["0", "null"])
def test_join_findings_spreads_skewed_key_across_partitions(
    spark, no_broadcast, hot_id
):
    ids_df = spark.range(0, 90_000, 1, 64).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id"
    )
    docs_df = with_colliding_columns(
        ids_df.selectExpr("doc_id", "'words' AS text", "map(1, 2) AS tags")
    )
    findings_df = stored(docs_df.select(*key_columns(), "doc_id").distinct())
    joined_df = join_findings(docs_df, findings_df, "result")
    assert joined_df.columns == [*docs_df.columns, "result"]
    assert row_multiset(
        joined_df.selectExpr("isnotnull(result) AND result.doc_id <=> doc_id")
    ) == {(True,): 90_000}
    assert largest_partition_share(joined_df.select("result")) < 1 / 4
