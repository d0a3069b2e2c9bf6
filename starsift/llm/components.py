"""Distributed connected components for graphs of any size with 64-bit integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, when

from starsift.llm.arrays import Batches
from starsift.llm.tables import Materializer
from starsift.operators.keys import lookup_join

EDGE_SCHEMA = "node long, parent long"
_MAX_EDGES_IN_MEMORY = 1 << 20


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "parent": nodes[root[non_roots]]})


def _reduce_partition_edges(batches: Batches) -> Batches:
    """Reduce a partition's edges to stars, in chunks to bound memory usage."""

    def reduce_edges(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(col.to_numpy() for col in pa.Table.from_batches(buffered).columns)
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _MAX_EDGES_IN_MEMORY:
            yield reduce_edges(buffered)
            buffered = []
    if buffered:
        yield reduce_edges(buffered)


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (node, root) for each non-root node in a graph of (node, parent) edges.

    The root is the minimum node of its component. In each iteration, every node selects its minimum
    neighbour. The edge to that neighbour is shortcut to the grandparent, and the node's other edges
    are moved to that neighbour (Liu and Tarjan, SOSA 2019). The edge count never grows, the number
    of iterations is logarithmic in component size, and no step collects all neighbours of a node
    in one task.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    edges = materialize(
        input_edges.select("node", "parent").mapInArrow(
            _reduce_partition_edges, EDGE_SCHEMA
        )
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents = min_parents.selectExpr("node AS parent", "least AS grandparent")
        joined = materialize(
            lookup_join(
                lookup_join(edges, min_parents, ["node"]),
                grandparents,
                ["parent"],
                "left",
            )
        )
        if joined.filter((parent != min_parent) | isnotnull("grandparent")).isEmpty():
            return min_parents.withColumnRenamed("least", "root")
        updated_edges = joined.select(
            when(parent == min_parent, node).otherwise(min_parent).alias("node"),
            coalesce("grandparent", parent).alias("parent"),
        )
        edges = materialize(
            updated_edges.mapInArrow(_reduce_partition_edges, EDGE_SCHEMA)
        )
