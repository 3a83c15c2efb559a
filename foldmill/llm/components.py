"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.llm.batches import Batches
from foldmill.llm.tables import ScratchStore

LINK_SCHEMA = "node long, parent long"


def spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce a batch of edges to a forest linking each non-root node to the smallest node in its local component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parent[has_parent]]}
    )


def component_roots(links: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Map each node in `links` (node, parent) to the smallest node in its component, returning (node, root).

    Each iteration hooks a node to its smallest neighbour and applies path halving (Liu and Tarjan 2019), so even
    long chains converge quickly. High-degree nodes only go through partial aggregates and joins that Spark can split.
    """
    oriented = links.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    ).distinct()
    edges = scratch.table(oriented.mapInArrow(_contract_links, LINK_SCHEMA))
    converged = False
    while not converged:
        min_neighbours = scratch.table(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        previous_edges = edges
        edges = scratch.table(_hook_and_halve(edges, min_neighbours))
        scratch.drop(previous_edges, min_neighbours)
        converged = edges.where("moved").isEmpty()
    roots = edges.selectExpr("parent AS node", "parent AS root").distinct()
    return edges.selectExpr("node", "parent AS root").unionByName(roots)


def _contract_links(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield spanning_links(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _hook_and_halve(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Redirect each node's minimum edge to its grandparent, and move its other edges to its smallest neighbour."""
    grandparents = min_neighbours.selectExpr("node AS parent", "lowest AS grandparent")
    endpoints = (
        edges.join(min_neighbours, "node")
        .join(grandparents, "parent", "left")
        .selectExpr(
            "if(parent = lowest, node, lowest) AS one",
            "coalesce(grandparent, parent) AS other",
            "parent != lowest OR grandparent IS NOT NULL AS moved",
        )
    )
    oriented = endpoints.where("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent", "moved"
    )
    return oriented.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
