"""Partition the candidate pairs of a similarity join into tiles of bounded size.

Each node is a set, and two nodes are candidates if they share a *branch* of the LSH forest. A
node's *home* bucket is the smallest node it shares a branch with, so near-duplicates usually land
in the same bucket. Buckets are split into *cells*, and two cells that share a branch form a *tile*.
Every candidate pair belongs to exactly one tile.

The number of tiles is quadratic in bucket size. *Cliques* avoid that cost for close duplicates. If
one set is missing ``m`` elements of a set C and has ``e`` extra elements, and another has ``m'``
and ``e'``, their similarity is at least ``(|C| - m - m') / (|C| + e + e')``. All nodes close enough
to C are therefore guaranteed to match each other and need no pairwise comparison.

If only cluster membership is needed, nodes already connected by a path need no comparison either.
These paths are found first using adjacent tiles, which pair each cell only with the next one in
its bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from musterbook.llm.documents import stored
from musterbook.operators.frames import create_empty_df
from musterbook.operators.layout import spread_by
from musterbook.operators.skew import salted_join

# Cell size limits. A tile contains two cells and needs at most about 100 MB.
_CELL_NODES = 200
_CELL_SHINGLES = 2**19

# Cells per page. Cell lists are paginated so that row size does not grow with bucket size.
_PAGE_CELLS = 256


def assign_home_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``size``, ``home`` and shared ``branches`` for nodes that share a branch."""
    node_branches = nodes.select("node", "size", explode("branches").alias("branch"))
    hubs = node_branches.groupBy("branch").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    hubs = stored(hubs.filter(col("nodes") > 1).drop("nodes"))
    by_node = salted_join(node_branches, hubs, ["branch"]).groupBy("node", "size")
    return by_node.agg(
        F.min("hub").alias("home"), collect_list("branch").alias("branches")
    )


def crowded(nodes: DataFrame, key: str) -> DataFrame:
    """Return the nodes whose key needs more than one cell, with the cell count as ``parts``."""
    return salted_join(nodes, _find_hot_keys(nodes, key), [key])


def find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for nodes near a multi-cell bucket's consensus set.

    The consensus is computed from one cell. It affects only performance, never which nodes match.
    """
    hot_buckets = _find_hot_keys(members, "home")
    if hot_buckets.isEmpty():
        return create_empty_df(
            members.sparkSession, "node bigint, copies bigint, clique bigint"
        )
    shingle_sets = members.select("node", "copies", "home", "shingles")
    sample = (
        salted_join(shingle_sets, hot_buckets, ["home"])
        .filter(_node_salt() == 0)
        .groupBy("home")
    )
    consensus_sets = stored(
        sample.applyInArrow(_compute_consensus, "home bigint, centre binary")
    )

    @arrow_udf("boolean")
    def is_clique_member(shingle_sets: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        pairs = zip(unpack_sets(shingle_sets), unpack_sets(consensus_sets))
        return pa.array(
            [_is_near_consensus(*pair, threshold) for pair in pairs], pa.bool_()
        )

    clique_members = salted_join(shingle_sets, consensus_sets, ["home"]).filter(
        is_clique_member("shingles", "centre")
    )
    return stored(clique_members.select("node", "copies", col("home").alias("clique")))


def partition_adjacent_tiles(members: DataFrame) -> GroupedData:
    """Group multi-cell buckets into tiles of adjacent cells. Each node is in at most two tiles."""
    node_cells = crowded(members.drop("branches"), "home").withColumn(
        "cell", _node_salt()
    )
    replicated = node_cells.withColumn("low", explode(array(col("cell") - 1, "cell")))
    replicated = replicated.withColumn("high", col("low") + 1).filter(
        "low >= 0 AND high < parts"
    )
    return spread_by(replicated, ["home", "low"]).groupBy("home", "low")


def partition_tiles(members: DataFrame, cliques: DataFrame | None) -> GroupedData:
    """Assign each member a ``cell`` and group by the ``low`` and ``high`` cell of each tile.

    A node is sent only to tiles where it has a candidate, and is never paired with its own clique.
    """
    nodes = members.select("node", "size", "home", "branches")
    if cliques is None:
        nodes = nodes.withColumn("clique", lit(None).cast("bigint"))
    else:
        nodes = nodes.join(cliques.drop("copies"), "node", "left")
    nodes = nodes.withColumn("group", xxhash64("home", "clique"))
    with_cell_counts = salted_join(nodes, _parts(nodes, "group"), ["group"])
    cell = xxhash64("group", _node_salt()).alias("cell")
    branch = explode("branches").alias("branch")
    page = floor(_node_salt() / _PAGE_CELLS).alias("page")
    node_cells = stored(with_cell_counts.select("node", "clique", cell, page, branch))

    by_branch = node_cells.groupBy("branch", "page", col("clique").alias("theirs"))
    branch_cells = by_branch.agg(sort_array(collect_set("cell")).alias("cells"))
    is_outside_clique = coalesce(col("clique") != col("theirs"), lit(True))
    candidate_cells = array_distinct(flatten(collect_set("cells"))).alias("others")
    candidates = salted_join(node_cells.drop("page"), branch_cells, ["branch"]).filter(
        is_outside_clique
    )
    assignments = (
        candidates.groupBy("node", "cell", "page").agg(candidate_cells).drop("page")
    )

    tile_keys = {"low": least("cell", "other"), "high": greatest("cell", "other")}
    replicated = (
        members.drop("branches")
        .join(assignments, "node")
        .withColumn("other", explode("others"))
    )
    return spread_by(
        replicated.withColumns(tile_keys).drop("others"), list(tile_keys)
    ).groupBy(*tile_keys)


def unpack_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize sets stored as packed, sorted 64-bit integers."""
    return [np.frombuffer(packed, np.uint64) for packed in column.to_pylist()]


def _parts(nodes: DataFrame, key: str) -> DataFrame:
    """Compute the number of cells (``parts``) needed to hold the nodes of each key."""
    load = greatest(count("*") / _CELL_NODES, F.sum("size") / _CELL_SHINGLES)
    return nodes.groupBy(key).agg(ceil(load).alias("parts"))


def _find_hot_keys(nodes: DataFrame, key: str) -> DataFrame:
    return stored(_parts(nodes, key).filter(col("parts") > 1))


def _node_salt() -> Column:
    return pmod(xxhash64("node"), "parts")


def _compute_consensus(cell: pa.Table) -> pa.Table:
    elements, counts = np.unique(
        np.concatenate(unpack_sets(cell["shingles"])), return_counts=True
    )
    consensus = elements[2 * counts > len(cell)]
    return pa.table({"home": cell["home"][:1], "centre": [consensus.tobytes()]})


def _is_near_consensus(
    elements: np.ndarray, centre: np.ndarray, threshold: float
) -> bool:
    """Check whether a set differs from the consensus by less than half of what the threshold allows."""
    num_shared = len(np.intersect1d(elements, centre, assume_unique=True))
    num_missing = len(centre) - num_shared
    num_extra = len(elements) - num_shared
    return len(centre) - 2 * num_missing > threshold * (len(centre) + 2 * num_extra)
