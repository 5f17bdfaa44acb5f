"""A self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Documents with the same shingle set collapse into one *node*, so exact duplicates add no work.
2. Spark groups the nodes by *branch*: their signature in each tree, truncated to the depth that
   meets the target recall. A node that shares no branch has no candidates and is skipped.
3. The remaining nodes are partitioned into *tiles* of bounded size (see ``tiling``), so a large
   group of near-duplicates is distributed across many tasks.
4. A task searches each tile's forest and verifies the candidate pairs exactly. It emits one row per
   node, not per pair: a link count and an edge to the root of its connected component in the tile.
"""

from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from musterbook.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    to_list_array,
    rolling_hashes,
    to_struct_array,
)
from musterbook.llm.documents import (
    DOC_KEY,
    key_columns,
    get_unused_column_name,
    stored,
    with_struct_fields,
    join_findings,
)
from musterbook.llm.lsh_forest import LSHForest, VerifiedPairs
from musterbook.llm.texts import ALNUM_TRANSLATION, Texts, Words, text_udf
from musterbook.llm.tiling import (
    crowded,
    partition_adjacent_tiles,
    partition_tiles,
    find_cliques,
    assign_home_buckets,
    unpack_sets,
)
from musterbook.operators.components import connected_components
from musterbook.operators.skew import salted_join


class _LSHIndex(NamedTuple):
    """Each row's ``content`` hash, one node per hash, and the shingle sets of nodes with candidates."""

    rows: DataFrame
    nodes: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``is_duplicate`` for each row of ``docs``.

    Two rows are linked if the similarity of their shingle sets meets the forest's threshold. Each
    connected component is a cluster whose ``class_id`` is the ID of its first document; the others
    are duplicates. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    Texts are never truncated. A text with fewer than ``shingle_words`` words is a single shingle.
    A text with no words, such as null or empty text, links only to identical texts. See
    ``documents`` for ID ordering. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    index = _build_index(docs, shingle_words, forest)
    return _assign_clusters(
        index, find_cliques(index.members, forest.threshold), forest
    ).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` cluster, preserving all columns.

    Duplicate rows collapse to one row, as do all null and empty texts. Ties on ID and text are
    broken by the JSON sort order of the remaining columns. Empty input returns no rows.

    Links are not counted, so members of a large group are not compared once they are connected.
    """
    index = _build_index(docs, shingle_words, forest)
    clusters_df = _assign_clusters(
        index, _find_large_connected_groups(index.members, forest), forest
    )
    duplicates_df = stored(
        clusters_df.filter("is_duplicate").select(*DOC_KEY, "is_duplicate").distinct()
    )
    temp_col = get_unused_column_name(docs, "duplicate")
    flagged_df = join_findings(docs, duplicates_df, temp_col, once_each=True)
    return flagged_df.filter(col(temp_col).isNull()).drop(temp_col)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return similar pairs as ``doc_id_a``, ``doc_id_b`` and their exact ``jaccard`` similarity.

    Only the first document with each distinct shingle set is included. All near-duplicate pairs
    are returned, so the output can be quadratic in the size of a group.
    """
    tiles = partition_tiles(
        _build_index(docs, shingle_words, forest).members, cliques=None
    )
    schema = "doc_id_a bigint, doc_id_b bigint, jaccard double"
    return tiles.applyInArrow(lambda tile: _build_pairs_table(tile, forest), schema)


def _assign_clusters(
    index: _LSHIndex, cliques_df: DataFrame, forest: LSHForest
) -> DataFrame:
    rows_df, nodes_df, members_df = index
    summary_df = stored(
        _summarize_tiles(partition_tiles(members_df, cliques_df), forest).union(
            _summarize_cliques(cliques_df)
        )
    )
    link_counts_df = summary_df.groupBy("node").agg(F.sum("links").alias("links"))

    linked_df = nodes_df.join(
        link_counts_df.join(_find_components(summary_df), "node"), "node", "left"
    ).select(
        "content",
        "first",
        coalesce("component", "node").alias("component"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked_df = stored(linked_df.filter(col("n_links") > 0))
    canonical_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    clustered_df = stored(
        salted_join(linked_df.drop("first"), canonical_df, ["component"])
    )
    row_key = struct(*DOC_KEY, "doc_id")
    canonical_key = coalesce("leader", row_key)
    return salted_join(rows_df, clustered_df, ["content"], "left").select(
        "doc_id",
        *DOC_KEY,
        canonical_key["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key != row_key).alias("is_duplicate"),
    )


def _find_large_connected_groups(members_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Find large transitively connected groups. Treating them as cliques gives the same clusters."""
    components_df = _find_components(
        _summarize_tiles(partition_adjacent_tiles(members_df), forest)
    )
    cliques_df = components_df.select("node", col("component").alias("clique"))
    clique_members_df = stored(
        members_df.select("node", "size", "copies").join(cliques_df, "node")
    )
    return stored(
        crowded(clique_members_df, "clique").select("node", "copies", "clique")
    )


def _summarize_tiles(tiles: GroupedData, forest: LSHForest) -> DataFrame:
    """Return the component ``root`` and ``links`` count of each linked ``node`` in each tile."""
    schema = "node bigint, root bigint, links bigint"
    return tiles.applyInArrow(lambda tile: _summarize_tile(tile, forest), schema)


def _summarize_cliques(cliques_df: DataFrame) -> DataFrame:
    """Derive each node's root and link count from its clique, without pairwise comparisons."""
    clique_stats_df = cliques_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return salted_join(cliques_df, clique_stats_df, ["clique"]).selectExpr(
        "node", "root", "size - copies"
    )


def _find_components(summary_df: DataFrame) -> DataFrame:
    return connected_components(summary_df.selectExpr("node AS a", "root AS b"))


def _build_index(docs: DataFrame, shingle_words: int, forest: LSHForest) -> _LSHIndex:
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    options = {"width": shingle_words, "forest": forest}
    keyed_df = docs.select(col("doc_id").cast("bigint"), *key_columns(), "text")
    sketch_udf = text_udf(
        partial(_compute_sketches, **options),
        "content binary, size int, branches array<long>",
    )
    rows_df = stored(
        keyed_df.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", *DOC_KEY, "sketch.*"
        )
    )
    nodes_df = rows_df.groupBy("content").agg(
        F.min(struct(*DOC_KEY, "doc_id")).alias("first"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("branches").alias("branches"),
    )
    nodes_df = stored(nodes_df.withColumn("node", monotonically_increasing_id()))

    candidates_df = nodes_df.select("node", "copies", "first.*").join(
        assign_home_buckets(nodes_df), "node"
    )
    texts_df = (
        keyed_df.drop("doc_id")
        .dropDuplicates(list(DOC_KEY))
        .join(stored(candidates_df), list(DOC_KEY))
    )
    serialize_udf = text_udf(
        partial(_serialize_shingles_and_signatures, **options),
        "shingles binary, signature binary",
    )
    members_df = stored(
        with_struct_fields(texts_df, serialize_udf("text")).drop("text", *DOC_KEY)
    )
    return _LSHIndex(
        rows_df.select("doc_id", *DOC_KEY, "content"), nodes_df, members_df
    )


def _build_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Sets are never empty."""
    words = Words(texts, ALNUM_TRANSLATION)
    shingles = rolling_hashes(words.hashes, width)
    sets = []
    for text, (start, stop) in zip(texts.values, pairwise(words.bounds.tolist())):
        if stop - start >= width:
            hashes = np.sort(shingles[start : stop - width + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            shingle = words.phrase(start, stop) if stop > start else text
            sets.append(
                np.frombuffer(blake2b(shingle, digest_size=8).digest(), np.uint64)
            )
    return sets


def _compute_sketches(texts: Texts, width: int, forest: LSHForest) -> pa.Array:
    sets = _build_shingle_sets(texts, width)
    depth = forest.safe_depth()
    prefixes = forest.signatures(sets, depth).transpose(0, 2, 1)
    tagged_prefixes = (
        prefixes + (np.arange(forest.trees, dtype=np.uint64) << 16)[:, None]
    )
    branches = hash_rows(
        tagged_prefixes.ravel(), np.full(len(sets) * forest.trees, depth)
    )
    return to_struct_array(
        content=pa.array(
            blake2b(shingles, digest_size=16).digest() for shingles in sets
        ),
        size=np.array([len(shingles) for shingles in sets], np.int32),
        branches=to_list_array(
            lengths_to_offsets(np.full(len(sets), forest.trees)),
            branches.view(np.int64),
        ),
    )


def _serialize_shingles_and_signatures(
    texts: Texts, width: int, forest: LSHForest
) -> pa.Array:
    sets = _build_shingle_sets(texts, width)
    return to_struct_array(
        shingles=pa.array(shingles.tobytes() for shingles in sets),
        signature=pa.array(
            signature.tobytes() for signature in forest.signatures(sets, forest.height)
        ),
    )


def _find_tile_pairs(tile: pa.Table, forest: LSHForest) -> VerifiedPairs:
    """Find similar pairs within a single-cell tile, or across the cells of a two-cell tile."""
    sets = unpack_sets(tile["shingles"])
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
    cells = tile["cell"].to_numpy()
    pair_mask = np.triu(
        (cells[:, None] != cells) | (tile["low"][0] == tile["high"][0]), 1
    )
    return forest.links(
        sets, signatures.reshape(-1, forest.height, forest.trees), pair_mask
    )


def _build_pairs_table(tile: pa.Table, forest: LSHForest) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, jaccard = _find_tile_pairs(tile, forest)
    ids = tile["doc_id"]
    return pa.table(
        {"doc_id_a": ids.take(left), "doc_id_b": ids.take(right), "jaccard": jaccard}
    )


def _summarize_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Return each linked node's component root and the number of rows it links to in this tile."""
    left, right, _ = _find_tile_pairs(tile, forest)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    nodes = tile["node"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[root][has_links],
            "links": link_counts[has_links],
        }
    )
