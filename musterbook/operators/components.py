"""Connected components of a graph with 64-bit node ids, using iterative contraction.

In each iteration, tasks label the local components of their edge partition. Every node takes its
lowest-hashing candidate label, and the edges are rewritten to connect labels, giving a smaller
graph. The hash is reseeded each iteration, so any chain shrinks by a constant factor and converges
in logarithmically many iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Edges are never grouped by node, so high-degree nodes do not cause task skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from musterbook.operators.frames import materialized
from musterbook.operators.skew import salted_join
from musterbook.storage import Scratch

# Target number of edges held in memory per task (about 100 MB including working arrays).
EDGES_PER_TASK = 1_000_000


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect each node to the smallest node with the same key."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_last")
    )
    hubs = materialized(hubs.filter(col("a") < col("_last")).drop("_last"))
    edges = salted_join(df, hubs, keys).filter(col("a") < col(node_col))
    return edges.select("a", col(node_col).alias("b"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node``, its ``component`` (smallest node id) and component ``size``."""
    label_history, edge_scratch = [], Scratch()
    while True:
        with edge_scratch:
            edges = materialized(_normalize_edges(edges))
        edge_scratch.keep_only_last()
        num_partitions = math.ceil(edges.count() / edges_per_task)
        labels = materialized(
            _compute_labels(edges, max(num_partitions, 1), seed=len(label_history))
        )
        label_history.append(labels)
        if num_partitions <= 1:
            break
        with edge_scratch:
            edges = _relabel_nodes(
                materialized(_relabel_nodes(edges, "a", labels)), "b", labels
            )

    labels = label_history.pop()
    while label_history:
        labels = materialized(_relabel_nodes(label_history.pop(), "label", labels))
    component_aggs = [F.min("node").alias("component"), count("*").alias("size")]
    components = labels.groupBy("label").agg(*component_aggs)
    return salted_join(labels, components, ["label"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined = salted_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _compute_labels(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Label each node with the lowest-hashing node it is connected to within any one partition."""

    def seeded_hash(column: str):
        return xxhash64(lit(seed), column)

    partitioned = edges.repartition(num_partitions, "a", "b")
    ranked = partitioned.select(
        "a", "b", seeded_hash("a").alias("rank_a"), seeded_hash("b").alias("rank_b")
    )
    candidate_labels = ranked.mapInArrow(
        _make_partition_labeller(), "node bigint, label bigint"
    )
    return candidate_labels.groupBy("node").agg(
        min_by("label", seeded_hash("label")).alias("label")
    )


def _make_partition_labeller() -> Callable:
    """Return the per-partition labeller as a closure, so executors do not need this package."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        ranks = np.concatenate([rank_a, rank_b])
        _, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        root = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "label": nodes[root]})

    return label_partition
