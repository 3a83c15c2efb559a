"""Group near-duplicate embeddings using learned binary codes, multi-index Hamming retrieval and exact reranking.

Only codes are shuffled into the Hamming tables. Each bucket is split into blocks of bounded size, and each pair of
blocks forms a tile that is compared by a single task. Vectors are then sent only to the tiles in which they have a
candidate match. Each tile emits link counts and a spanning forest, so the full set of pairs is never shuffled.

A hot group of very similar vectors is treated as a clique, whose internal links are counted without pairwise
comparison. Its members are assigned to dedicated blocks, which are compared only with blocks outside the clique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.frames import ResultTooLargeError
from foldmill.llm.batches import Batches, map_sorted_groups, run_slices
from foldmill.llm.binary_codes import (
    CODE_BITS,
    HammingTables,
    Quantiser,
    hamming_distances,
    sample_code_differences,
)
from foldmill.llm.cliques import Cliques
from foldmill.llm.components import component_roots, spanning_links
from foldmill.llm.tables import ScratchStore, broadcast_if_small

THRESHOLD = 0.9
RECALL = 0.99
SAMPLE_ROWS = 5000
BLOCK_ROWS = 1024
MAX_DIMENSIONS = 4096

_WORDS = [f"word_{word}" for word in range(CODE_BITS // 64)]
_CODE = ", ".join(f"{word} long" for word in _WORDS)
_BUCKET = ["table", "key"]
_TILE = [*_BUCKET, "low_block", "high_block"]


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` (smallest id in the component) and `kept` flag for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. The index is fitted
    on at most `sample_rows` distinct vectors and covers every row. It is sized to achieve `recall` for pairs exactly
    at the threshold; recall is higher for more similar pairs, and identical vectors are always matched.

    Null, empty and zero vectors, and vectors with null or non-finite elements, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other and are all returned. Rows with a null id
    can be linked but are never marked `kept`. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    scratch = ScratchStore(embeddings.sparkSession)
    input_df = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    valid_df = input_df.where(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    deduplicated = valid_df.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    distinct_df = scratch.table(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    quantiser, tables, cliques = _fit_index(
        distinct_df, threshold, recall, sample_rows, block_rows, seed
    )
    codes = scratch.table(_encode_vectors(distinct_df, quantiser, cliques))
    tiles = _assign_tiles(codes.drop("copies"), tables, block_rows, scratch)
    candidates = map_sorted_groups(
        tiles, _TILE, partial(_rows_with_candidates, tables), tiles.schema.toDDL()
    )
    with_vectors = candidates.join(distinct_df.drop("first_id"), "node")
    rerank = partial(_rerank, tables, threshold)
    verified_links = map_sorted_groups(
        with_vectors, _TILE, rerank, "node long, parent long, n_links long"
    )
    links = scratch.table(verified_links.unionByName(_clique_links(codes)))
    scratch.drop(codes)

    component_id = F.coalesce("component_id", "id")
    return input_df.join(
        _summarize_components(distinct_df, links, scratch), "vector", "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def to_unit_vectors(vectors: pa.Array, dimensions: int = 1) -> np.ndarray:
    """Convert valid vectors to a zero-padded float64 matrix with L2-normalised rows."""
    lengths = _lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lengths(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _fit_index(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
    seed: int,
) -> tuple[Quantiser, HammingTables, Cliques]:
    """Fit the quantiser, Hamming tables for the target `recall`, and cliques for groups larger than a block."""
    row_count, dimensions = distinct_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if row_count and dimensions > MAX_DIMENSIONS:
        raise ResultTooLargeError(f"vectors of more than {MAX_DIMENSIONS} dimensions")
    sample_table = (
        distinct_df.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_rows)
        .toArrow()
    )
    vectors = (
        sample_table["vector"].combine_chunks() if row_count else pa.array([[1.0]])
    )
    sample = to_unit_vectors(vectors, dimensions or 1)
    rng = np.random.default_rng(seed)
    quantiser = Quantiser.fit(sample, rng)
    tables = HammingTables.plan(
        sample_code_differences(quantiser, sample, threshold, rng),
        row_count,
        recall,
        rng,
    )
    return (
        quantiser,
        tables,
        Cliques.fit(
            sample, _lengths(vectors), threshold, block_rows / max(row_count, 1)
        ),
    )


def _encode_vectors(
    distinct_df: DataFrame, quantiser: Quantiser, cliques: Cliques
) -> DataFrame:
    """Return each node with its `copies` count, `clique` id (0 for none) and binary code as 64-bit words."""

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_unit_vectors(batch["vector"], len(quantiser.centre))
            columns = (
                cliques.assign(vectors, _lengths(batch["vector"])),
                *quantiser.encode(vectors).view(np.int64).T,
            )
            yield pa.record_batch(
                [batch["node"], batch["copies"], *columns],
                ["node", "copies", "clique", *_WORDS],
            )

    return distinct_df.drop("first_id").mapInArrow(
        encode, f"node long, copies long, clique long, {_CODE}"
    )


def _clique_links(codes: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest node, along with the member's intra-clique link count."""
    members = codes.where("clique > 0")
    # Safe to broadcast: at most MAX_CLIQUES rows.
    totals = members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    return members.join(F.broadcast(totals), "clique").selectExpr(
        "node", "parent", "total - copies AS n_links"
    )


def _assign_tiles(
    codes: DataFrame, tables: HammingTables, block_rows: int, scratch: ScratchStore
) -> DataFrame:
    """Replicate each Hamming table entry to every tile in its bucket that includes its `block`."""

    def generate_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, row_indices, keys, is_home_bucket in tables.entries(
                _extract_codes(batch)
            ):
                columns = [
                    *batch.take(row_indices).columns,
                    np.full(len(row_indices), table),
                    keys,
                    is_home_bucket,
                ]
                yield pa.record_batch(
                    columns, [*batch.column_names, *_BUCKET, "at_home"]
                )

    entries = codes.mapInArrow(
        generate_entries,
        f"{codes.schema.toDDL()}, table long, key long, at_home boolean",
    )
    with_layout = entries.join(
        _split_oversized_buckets(entries, block_rows, scratch),
        [*_BUCKET, "clique"],
        "left",
    )
    replicated = (
        with_layout.fillna(
            {"first_block": 0, "own_blocks": 1, "blocks": 1, "skipped": 0}
        )
        .where("blocks > skipped")
        .withColumn("block", F.expr("first_block + pmod(xxhash64(node), own_blocks)"))
        .withColumn("turn", F.expr("explode(sequence(0, blocks - skipped - 1))"))
        .withColumn("partner", F.expr("if(turn < first_block, turn, turn + skipped)"))
    )
    block_pair = (
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return replicated.selectExpr(*entries.columns, "block", *block_pair)


def _split_oversized_buckets(
    entries: DataFrame, block_rows: int, scratch: ScratchStore
) -> DataFrame:
    """Assign block ranges per clique in oversized buckets. `skipped` counts the same-clique blocks not compared."""
    bucket_sizes = entries.groupBy(*_BUCKET).count()
    oversized = scratch.table(
        bucket_sizes.where(F.col("count") > block_rows).drop("count")
    )
    grouped = entries.join(broadcast_if_small(oversized), _BUCKET).groupBy(
        *_BUCKET, "clique"
    )
    bucket_window = Window.partitionBy(*_BUCKET)
    own_blocks = F.col("own_blocks")
    layout = {
        "first_block": F.sum(own_blocks).over(bucket_window.orderBy("clique"))
        - own_blocks,
        "blocks": F.sum(own_blocks).over(bucket_window),
        "skipped": F.when(F.col("clique") > 0, own_blocks).otherwise(0),
    }
    blocks = scratch.table(
        grouped.agg(F.ceil(F.count("*") / block_rows).alias("own_blocks")).withColumns(
            layout
        )
    )
    scratch.drop(oversized)
    return broadcast_if_small(blocks)


def _extract_codes(rows: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[word].to_numpy() for word in _WORDS]).view(np.uint64)


class _CandidatePairs(NamedTuple):
    """Candidate pairs as row indices: pair i is (`hosts[left[i]]`, `guests[right[i]]`)."""

    hosts: np.ndarray
    guests: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _find_candidate_pairs(
    tables: HammingTables, rows: pa.RecordBatch
) -> Iterator[_CandidatePairs]:
    """Yield each tile's pairs within the Hamming radius, skipping same-clique pairs and those in an earlier table."""
    codes = _extract_codes(rows)
    is_home_bucket = rows["at_home"].to_numpy(zero_copy_only=False)
    table, key, low, high, block, clique = (
        rows[name].to_numpy() for name in [*_TILE, "block", "clique"]
    )
    for tile in run_slices(table, key, low, high):
        block_pair = low[tile.start], high[tile.start]
        for build_block, probe_block in {block_pair, block_pair[::-1]}:
            build_rows = (
                np.flatnonzero(is_home_bucket[tile] & (block[tile] == build_block))
                + tile.start
            )
            probe_rows = np.flatnonzero(block[tile] == probe_block) + tile.start
            left, right = np.nonzero(
                hamming_distances(codes[build_rows], codes[probe_rows]) <= tables.radius
            )
            src, dst = build_rows[left], probe_rows[right]
            eligible = ((src < dst) | ~is_home_bucket[dst]) & (
                (clique[src] == 0) | (clique[src] != clique[dst])
            )
            if eligible.any():
                is_first = (
                    tables.first_table(codes[src[eligible]] ^ codes[dst[eligible]])
                    == table[tile.start]
                )
                yield _CandidatePairs(
                    build_rows,
                    probe_rows,
                    left[eligible][is_first],
                    right[eligible][is_first],
                )


def _rows_with_candidates(
    tables: HammingTables, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(rows), bool)
    for build_rows, probe_rows, left, right in _find_candidate_pairs(tables, rows):
        has_candidate[build_rows[left]] = has_candidate[probe_rows[right]] = True
    yield rows.filter(has_candidate)


def _rerank(
    tables: HammingTables, threshold: float, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs that meet `threshold`, plus a self-link per node with its link count."""
    unit_vectors = to_unit_vectors(rows["vector"])
    lengths = _lengths(rows["vector"])
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    forests = []
    for build_rows, probe_rows, left, right in _find_candidate_pairs(tables, rows):
        cosines = (unit_vectors[build_rows] @ unit_vectors[probe_rows].T)[left, right]
        is_match = (cosines >= threshold) & (
            lengths[build_rows][left] == lengths[probe_rows][right]
        )
        src = build_rows[left[is_match]]
        dst = probe_rows[right[is_match]]
        np.add.at(
            link_counts, np.concatenate([src, dst]), copies[np.concatenate([dst, src])]
        )
        forests.append(spanning_links(nodes[src], nodes[dst]))
    links = pa.concat_batches(
        [pa.record_batch({"node": nodes, "parent": nodes}), *forests]
    )
    yield links.append_column(
        "n_links", pa.array(np.pad(link_counts, (0, len(links) - len(link_counts))))
    )


def _summarize_components(
    distinct_df: DataFrame, links: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return `n_links` and `component_id` for each distinct vector that has a link or an exact duplicate."""
    roots = component_roots(links.where("node != parent"), scratch)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("degree"))
    nodes = distinct_df.join(roots.join(degrees, "node"), "node", "left").selectExpr(
        "vector",
        "first_id",
        "nvl(root, node) AS root",
        "nvl(degree, 0) + copies - 1 AS n_links",
    )
    linked_nodes = scratch.table(nodes.where("n_links > 0"))
    component_ids = scratch.table(
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return linked_nodes.join(component_ids, "root").select(
        "vector", "n_links", "component_id"
    )
