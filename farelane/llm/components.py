"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from farelane.llm.skew import with_group_min
from farelane.sources.shipping import ship_library
from farelane.sources.workspace import Materializer, IterationCheckpointer, materialize

_EDGES_IN_MEMORY = 500_000


def connected_components(
    edge_list: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``component``.

    A component is identified by its smallest node, which gets no row of its own. The edge count
    never grows, high-degree nodes are spread across tasks, and each iteration starts from a
    checkpoint. Tasks also merge components within their partition, which saves most iterations.
    """
    ship_library(edge_list.sparkSession)
    edges = edge_list.select(
        greatest(*edge_list.columns).cast("long").alias("node"),
        least(*edge_list.columns).cast("long").alias("other"),
    )
    with closing(IterationCheckpointer()) as checkpointer:
        while True:
            deduped = edges.filter("node != other").distinct()
            edges = checkpointer.advance(
                deduped.mapInArrow(_merge_local_components, "node long, other long")
            )
            if _is_star_forest(edges):
                return materializer(
                    edges.distinct().withColumnRenamed("other", "component")
                )
            edges = _small_star(_large_star(edges))


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node in an in-memory graph with zero-based ids."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric = edges.union(edges.select("other", "node"))
    to_larger = with_group_min(symmetric, "node", "other", "smallest").filter(
        "other > node"
    )
    return to_larger.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    to_smaller = with_group_min(edges, "node", "other", "smallest")
    return to_smaller.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has a single parent, and that parent is a root."""
    with_self_loops = edges.union(edges.selectExpr("other AS node", "other"))
    nodes = with_self_loops.groupBy("node").agg(expr("min(other) < max(other) AS torn"))
    return nodes.filter("torn").isEmpty()


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_IN_MEMORY:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))]
    is_leaf = roots != nodes
    return pa.record_batch({"node": nodes[is_leaf], "other": roots[is_leaf]})
