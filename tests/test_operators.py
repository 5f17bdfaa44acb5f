"""Tests for the core operators, checked against naive reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from musterbook.operators.components import connected_components, build_shared_key_edges
from musterbook.operators.edit_distance import find_similar_texts
from musterbook.operators.running import (
    compute_slice_boundaries,
    sample_for_boundaries,
    with_running_totals,
    with_slice,
)
from musterbook.operators.skew import block_join, find_hot_key_hashes, salted_join
from tests.comparing import row_multiset, edit_distance, largest_partition_share


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    return spark.range(0, 90_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot key matches", "hot key does not"]
)
def test_salted_join_matches_regular_join(spark, no_broadcast, skewed, how, first_key):
    lookup_df = spark.range(first_key, 500).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    assert row_multiset(salted_join(skewed, lookup_df, ["key"], how)) == row_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, no_broadcast, skewed
):
    lookup_df = spark.range(1000).toDF("key")
    assert len(find_hot_key_hashes(skewed, ["key"])) == 1
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_share(salted_join(skewed, lookup_df, ["key"])) < 1 / 4


def test_salted_join_preserves_conflicting_and_unhashable_columns(
    spark, no_broadcast, skewed
):
    df = skewed.selectExpr("key", "'mine' AS _salt", "map(1, 2) AS `a.b`")
    joined = salted_join(
        df, spark.range(1000).toDF("key"), ["key"], salt_columns=["key"]
    )
    assert row_multiset(joined.selectExpr("_salt", "`a.b`[1]")) == {("mine", 2): 90_000}
    assert largest_partition_share(joined.select("key")) < 1 / 4


def test_hot_keys_are_salted_in_proportion_to_row_count(spark, no_broadcast):
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "floor(-log2((id % 1000 + 1) / 1000)) AS key"
    )
    assert sorted(find_hot_key_hashes(df, ["key"]).values())[-3:] == pytest.approx(
        [2, 4, 8], abs=1
    )
    lookup_df = spark.range(1, 20).toDF("key")
    salted = salted_join(df, lookup_df, ["key"])
    unsalted = df.join(lookup_df, "key")
    assert row_multiset(salted.groupBy("key").count()) == row_multiset(
        unsalted.groupBy("key").count()
    )


def test_block_join_matches_regular_join_and_distributes_hot_key(spark):
    left = spark.range(60).selectExpr("if(id < 50, 0, id) AS key", "id % 40 AS a")
    right = spark.range(4000).selectExpr("if(id > 55, 0, id) AS key", "id AS b")
    joined = block_join(left, right, ["key"])
    assert row_multiset(joined) == row_multiset(left.join(right, "key"))
    assert largest_partition_share(joined) < 0.3


def test_running_totals_match_unsliced_window(spark):
    df = spark.range(-500, 500).selectExpr(
        "id", "hash(id) % 3 AS key", "hash(id, 1) % 9 AS n"
    )
    (boundaries,) = compute_slice_boundaries(sample_for_boundaries(df, 8), ["id"], 8)
    sliced = with_slice(df, "id", boundaries, "slice")
    sums = {"sum": col("n")}
    lags = {"lag": col("id")}
    totals = with_running_totals(sliced, ["key"], "slice", ["id"], sums, lags)
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select("id", F.sum("n").over(window), lag("id").over(window))
    assert sliced.select("slice").distinct().count() >= 8
    assert row_multiset(totals.select("id", "sum", "lag")) == row_multiset(expected)


def test_boundary_sample_has_bounded_size_and_detects_hot_value(spark):
    df = spark.range(5_000_000).selectExpr("if(id % 3 = 0, 7, id) AS value")
    sample = sample_for_boundaries(df, slices=16)
    (boundaries,) = compute_slice_boundaries(sample, ["value"], slices=16)
    assert sample.count() < 1_500
    assert [value for value, count in Counter(boundaries).items() if count > 1] == [7]


def brute_force_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return Counter(
        (node, min(ids), len(ids)) for node, ids in components.items() if len(ids) > 1
    )


@pytest.mark.parametrize(
    "edges_per_task", [100, 10_000], ids=["many passes", "one pass"]
)
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(400)]
    star = [(2**63 - 1, -n) for n in range(1, 200)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges = [*chain, *chain[:5], *star, *random_edges, (5000, 5000), (-(2**63), 7000)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    assert row_multiset(actual) == brute_force_components(edges)


def test_shared_key_edge_count_is_linear_in_node_count(spark):
    df = spark.range(1000).withColumn("key", lit("same"))
    assert build_shared_key_edges(df, "id", ["key"]).count() == 999


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(("max_edits", "comparisons"), [(1, 30), (2, 30), (2, 10**6)])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, max_edits, comparisons
):
    rng = random.Random(max_edits)
    alphabet = "abé🌱 \n"
    stems = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 2, 4, 7, 12, 12, 25)
    ]
    texts = {
        (rng.randrange(2), add_typos(rng, stem, alphabet))
        for stem in stems
        for _ in range(40)
    }
    expected = Counter(
        (key, a, b, distance)
        for (key, a), (other_key, b) in combinations(sorted(texts), 2)
        if key == other_key and (distance := edit_distance(a, b)) <= max_edits
    )
    df = spark.createDataFrame(sorted(texts), "key int, text string")
    assert (
        row_multiset(find_similar_texts(df, ["key"], max_edits, comparisons))
        == expected
    )


def test_find_similar_texts_handles_long_common_prefix_and_suffix(spark):
    codes = [f"{i * 7919 % 10**5:05d}" for i in range(120)]
    notes = [("pasted " * 100 + code + " note" * 100,) for code in codes]
    df = spark.createDataFrame(notes, ["text"])
    expected_count = sum(edit_distance(a, b) <= 2 for a, b in combinations(codes, 2))
    assert find_similar_texts(df, [], 2).count() == expected_count > 0
