"""Distributed connected components using iterative, partition-local edge contraction."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize

# Number of edges a task buffers before contracting them, regardless of partition size.
_EDGE_BATCH_SIZE = 2**18


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, a representative node.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and edges with a
    null endpoint are ignored. Each task merges the nodes connected by its local edges. When tasks
    assign a node different roots, those roots are linked to form the next, smaller graph.
    Nodes are ranked by hash, so even a path graph shrinks by a constant factor per iteration. Any
    partitioning of the edges is valid, so a high-degree node's edges are spread over many tasks.
    """
    node_type = edges.dtypes[0][1]
    levels = []
    while True:
        ranked_edges = edges.toDF("a", "b").filter("a != b")
        low, high = (
            bound_fn(_node_sort_key("a"), _node_sort_key("b"))
            for bound_fn in (F.least, F.greatest)
        )
        ranked_edges = ranked_edges.select(low.alias("low"), high.alias("high")).hint(
            "rebalance", "low"
        )
        roots = materialize(
            tasks.map_batches(
                ranked_edges, _contract_edges, f"node {node_type}, root {node_type}"
            )
        )
        labels = materialize(
            roots.groupBy("node").agg(
                F.min(_node_sort_key("root")).node.alias("component"),
                (F.min("root") != F.max("root")).alias("disputed"),
            )
        )
        levels.append(labels.drop("disputed"))
        if (conflicting_nodes := labels.filter("disputed")).isEmpty():
            break
        edges = (
            join_lookup(roots, conflicting_nodes, "node")
            .select("root", "component")
            .distinct()
        )

    components = levels.pop()
    while levels:
        joined_labels = join_lookup(
            levels.pop(), components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            joined_labels.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _node_sort_key(node_column: str) -> Column:
    return F.struct(
        F.xxhash64(node_column).alias("rank"), F.col(node_column).alias("node")
    )


def _contract_edges(batches: tasks.Batches) -> tasks.Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _find_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_roots(pa.concat_batches(buffer))


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["low"], edges["high"].cast(edges["low"].type)])
    sort_indices = pc.sort_indices(
        endpoints, [("rank", "ascending"), ("node", "ascending")]
    )
    nodes = endpoints.field("node").take(sort_indices).unique()
    src, dst = pc.index_in(endpoints.field("node"), nodes).to_numpy().reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(min_component_labels(len(nodes), src, dst))}
    )
