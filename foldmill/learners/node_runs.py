"""Pack tree nodes into binary chunks to reduce Spark's per-record overhead, as a search produces millions of nodes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldmill.functions.arrow import (
    from_binary_chunks,
    matrix_to_list_array,
    to_binary_chunks,
    list_array_to_matrix,
)
from foldmill.learners.tree_splits import NODE_SCHEMA

CHUNK_SCHEMA = "tree long, n_nodes long, nodes binary"
CHUNK_BYTES = 4_096


def _node_dtype(n_classes: int) -> np.dtype:
    return np.dtype(
        [
            ("key", "i8"),
            ("feature", "i8"),
            ("threshold", "f8"),
            ("counts", "i8", (n_classes,)),
        ]
    )


def to_runs(nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a non-empty NODE_SCHEMA batch as CHUNK_SCHEMA records, each holding nodes from a single tree."""
    counts = list_array_to_matrix(nodes["counts"])
    tree_ids = nodes["key"].to_numpy() >> 32
    columns = [
        *(nodes[name].to_numpy() for name in ("key", "feature", "threshold")),
        counts,
    ]
    order = np.argsort(tree_ids, kind="stable")
    records = np.rec.fromarrays(columns, _node_dtype(counts.shape[1])).take(order)
    tree_ids = tree_ids.take(order)
    index_in_tree = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
    starts = np.flatnonzero(
        index_in_tree % math.ceil(CHUNK_BYTES / records.itemsize) == 0
    )
    sizes = np.diff(starts, append=len(tree_ids))
    return pa.record_batch(
        {
            "tree": tree_ids[starts],
            "n_nodes": sizes,
            "nodes": to_binary_chunks(records, starts),
        }
    )


def decode_node_chunks(chunks: pa.RecordBatch, n_classes: int) -> pa.RecordBatch:
    """Decode binary node chunks into a NODE_SCHEMA batch."""
    records = from_binary_chunks(chunks["nodes"], _node_dtype(n_classes))
    columns = {
        name: np.ascontiguousarray(records[name]) for name in records.dtype.names
    }
    return pa.record_batch(
        columns | {"counts": matrix_to_list_array(columns["counts"])}
    )


def pack_node_table(nodes: DataFrame) -> DataFrame:
    return nodes.mapInArrow(
        lambda batches: map(to_runs, filter(len, batches)), CHUNK_SCHEMA
    )


def unpack_node_table(chunks: DataFrame, n_classes: int) -> DataFrame:
    return chunks.select("nodes").mapInArrow(
        lambda batches: (decode_node_chunks(batch, n_classes) for batch in batches),
        NODE_SCHEMA,
    )
