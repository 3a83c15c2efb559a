"""Score rows by traversing trained trees and summing the class probabilities of their terminal nodes."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.arrow import (
    matrix_to_list_array,
    map_vectors,
    iter_sorted_groups,
    list_array_to_matrix,
)
from foldmill.functions.frames import ResultTooLargeError, union_all
from foldmill.functions.sequences import chunks
from foldmill.functions.sqltext import array_of
from foldmill.learners.node_runs import decode_node_chunks, unpack_node_table
from foldmill.learners.tree_splits import MAX_DEPTH, NODE_POSITION_MASK
from foldmill.sources.files import checkpointed

# Limits on the (tree, row) pairs, nodes and votes that a task processes at a time.
MAX_BATCH_PAIRS = 50_000
MAX_BATCH_NODES = 200_000
MAX_BATCH_VOTES = 8_000_000
LEVELS_PER_STRIDE = 3

# Called with a forest ID, a batch's `row` values and its votes with shape (rows, variants, classes).
VoteHandler = Callable[[int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]]

_TREE_ID_EXPR = "shiftright(key, 32)"


class GrowthLimits(NamedTuple):
    """Hyperparameters that only stop growth early, so a smaller forest can be obtained by pruning a larger one."""

    max_depth: int
    min_split: int
    trees: int


class LinkedTrees:
    """An in-memory node table with child indices for traversal."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("key")
        self.keys = nodes["key"].to_numpy()
        self.counts = list_array_to_matrix(nodes["counts"])
        self.roots = np.flatnonzero(self.keys & NODE_POSITION_MASK == 1)
        self._inner = nodes["feature"].to_numpy() >= 0
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        self._features = np.where(self._inner, nodes["feature"].to_numpy(), 0)
        self._thresholds = np.where(self._inner, nodes["threshold"].to_numpy(), np.inf)
        self._left = np.searchsorted(
            self.keys, self.keys + (self.keys & NODE_POSITION_MASK) * self._inner
        )

    def descend(
        self, features: np.ndarray, row_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf reached by each row in `row_idx`, starting from the corresponding entry in `nodes`."""
        leaves = nodes.copy()
        row_offsets = row_idx * features.shape[1]
        active_idx = np.arange(len(nodes))
        while len(internal_idx := np.flatnonzero(self._inner.take(nodes))):
            if len(internal_idx) < len(nodes):
                active_idx = active_idx.take(internal_idx)
                nodes = nodes.take(internal_idx)
                row_offsets = row_offsets.take(internal_idx)
            for _ in range(LEVELS_PER_STRIDE):
                values = features.take(row_offsets + self._features.take(nodes))
                nodes = self._left.take(nodes) + (values > self._thresholds.take(nodes))
            leaves[active_idx] = nodes
        return leaves

    def divide(
        self, root: int, n_rows: int, get_left_mask: Callable[[int, float], np.ndarray]
    ) -> np.ndarray:
        """Return each row's leaf in one tree using packed bitmasks, which is efficient for many rows and few nodes.

        `get_left_mask` returns the bitmask of rows that go left for a feature and threshold. Leaves are numbered
        in Gray code, so each leaf flips only one code bit for the rows not yet assigned to an earlier leaf.
        """
        unassigned = np.packbits(np.ones(n_rows, bool))
        stack = [(root, unassigned.copy())]
        leaves = []
        bit_planes = {}
        while stack:
            node, row_mask = stack.pop()
            if self._inner[node]:
                left_mask = row_mask & get_left_mask(
                    self._features.item(node), self._thresholds.item(node)
                )
                stack += (self._left[node], left_mask), (
                    self._left[node] + 1,
                    row_mask ^ left_mask,
                )
                continue
            if flipped_bit := len(leaves) & -len(leaves):
                bit_planes[flipped_bit] = bit_planes.get(flipped_bit, 0) ^ unassigned
            unassigned ^= row_mask
            leaves.append(node)
        leaf_idx = np.arange(len(leaves))
        leaf_by_code = np.zeros(1 << len(bit_planes), np.int64)
        leaf_by_code[leaf_idx ^ leaf_idx >> 1] = leaves
        codes = np.zeros(n_rows, np.min_scalar_type(len(leaf_by_code) - 1))
        for row_mask in reversed(bit_planes.values()):
            codes += codes + np.unpackbits(row_mask, count=n_rows)
        return leaf_by_code.take(codes)

    def shares(self, max_depth: int, min_split: int) -> np.ndarray:
        """Return class probabilities per node. Nodes pruned by these limits use those of their terminal ancestor."""
        positions = self.keys & NODE_POSITION_MASK
        sizes = self.counts.sum(axis=1)
        parents = np.searchsorted(
            self.keys, self.keys - positions + np.maximum(positions >> 1, 1)
        )
        limit_reached = (positions >= 1 << max_depth) | (sizes < min_split)
        terminal_idx = np.where(
            limit_reached[parents], parents, np.arange(len(parents))
        )
        for _ in range(MAX_DEPTH.bit_length()):
            terminal_idx = terminal_idx[terminal_idx]
        return self.counts[terminal_idx] / sizes[terminal_idx, None]


class VoteAggregator:
    """Sums per-tree class probabilities for several forests pruned from the same trees."""

    def __init__(self, trees: LinkedTrees, variants: Sequence[GrowthLimits]):
        self._trees, self._forests = trees, variants
        self._shares: dict[tuple[int, int], np.ndarray] = {}

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the votes with shape (rows, variants, classes)."""
        return np.concatenate(
            [
                self._vote(batch)
                for batch in chunks(features, MAX_BATCH_PAIRS // len(self._trees.roots))
            ]
        )

    def _vote(self, features: np.ndarray) -> np.ndarray:
        trees, n_rows = self._trees, len(features)
        row_idx = np.tile(np.arange(n_rows), len(trees.roots))
        start_nodes = np.repeat(trees.roots, n_rows)
        leaves = trees.descend(features, row_idx, start_nodes).reshape(-1, n_rows)
        # Reuse partial sums across variants that differ only in their number of trees.
        votes, partial_sums = {}, {}
        for variant in sorted(self._forests):
            stop_criteria = variant.max_depth, variant.min_split
            if stop_criteria not in self._shares:
                self._shares[stop_criteria] = trees.shares(*stop_criteria)
            n_summed, partial_sum = partial_sums.get(stop_criteria, (0, 0.0))
            n_trees = np.searchsorted(trees.keys[trees.roots] >> 32, variant.trees)
            votes[variant] = partial_sum + self._shares[stop_criteria].take(
                leaves[n_summed:n_trees], axis=0
            ).sum(axis=0)
            partial_sums[stop_criteria] = n_trees, votes[variant]
        return np.stack([votes[variant] for variant in self._forests], axis=1)


def with_votes(
    df: DataFrame,
    node_chunks: DataFrame,
    limits: GrowthLimits,
    n_classes: int,
    max_values: int,
) -> DataFrame:
    """Add a `votes` column of class probabilities summed over the trees of the forest in `node_chunks`.

    A forest of at most `max_values` values is sent to every task. Larger forests require a shuffle,
    which is not supported for streaming DataFrames.
    """
    if (node_chunks.agg(F.sum("n_nodes")).first()[0] or 0) * (
        n_classes + 4
    ) <= max_values:
        aggregator = VoteAggregator(
            LinkedTrees(unpack_node_table(node_chunks, n_classes).toArrow()), [limits]
        )
        return df.withColumn(
            "votes",
            map_vectors(lambda features: aggregator(features)[:, 0], "features"),
        )
    if df.isStreaming:
        raise ResultTooLargeError(
            f"a forest of more than {max_values} values can only score batches"
        )

    def build_vote_batches(
        forest_id: int, row_ids: np.ndarray, votes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"_row": row_ids, "votes": matrix_to_list_array(votes[:, 0])}
        )

    indexed_df = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    features_df = indexed_df.selectExpr(
        "0L AS forest", "_row AS key", "_row AS row", "features"
    )
    node_chunks = node_chunks.selectExpr("*", "0L AS forest")
    schema = "_row long, votes array<double>"
    votes_df = map_votes(
        features_df,
        indexed_df.count(),
        node_chunks,
        [[limits]],
        n_classes,
        max_values,
        build_vote_batches,
        schema,
    )
    return indexed_df.join(votes_df, "_row").drop("_row")


def map_votes(
    df: DataFrame,
    rows_per_forest: int,
    node_chunks: DataFrame,
    variants: Sequence[Sequence[GrowthLimits]],
    n_classes: int,
    max_values: int,
    handler: VoteHandler,
    schema: str,
) -> DataFrame:
    """Score `df` (forest, key, row, features) with each forest's `variants` and apply `handler` to the votes.

    Each task holds one block of a forest's rows, hash-partitioned by `key`, and scores it against batches of
    that forest's trees. If any tree exceeds `max_values` values, falls back to joining rows and nodes per level.
    """
    max_nodes = max_values // (n_classes + 4)
    max_tree_size = (
        node_chunks.groupBy("forest", "tree")
        .agg(F.sum("n_nodes").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = iter_sorted_groups(batches, ["tile", "forest", "turn"])
        for (_, forest_id), tile_groups in itertools.groupby(
            groups, lambda group: group[0][:2]
        ):
            (*_, batch_index), block = next(tile_groups)
            if batch_index < 0:
                features = list_array_to_matrix(block["features"])
                votes = np.zeros((len(block), len(variants[forest_id]), n_classes))
                for _, trees in tile_groups:
                    votes += VoteAggregator(
                        LinkedTrees(pa.table(decode_node_chunks(trees, n_classes))),
                        variants[forest_id],
                    )(features)
                yield from handler(forest_id, block["row"].to_numpy(), votes)

    def handle_joined_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = list_array_to_matrix(batch["votes"]).reshape(
                len(batch), -1, n_classes
            )
            yield from handler(
                batch["forest"][0].as_py(), batch["row"].to_numpy(), votes
            )

    if max_tree_size > max_nodes:
        forest_inputs = (
            (
                df.where(f"forest = {n}"),
                unpack_node_table(node_chunks.where(f"forest = {n}"), n_classes),
                forest_variants,
            )
            for n, forest_variants in enumerate(variants)
        )
        return union_all(
            _compute_votes_with_joins(*args, max_nodes).mapInArrow(
                handle_joined_votes, schema
            )
            for args in forest_inputs
        )
    n_blocks = max(
        1,
        math.ceil(
            rows_per_forest * max(map(len, variants)) * n_classes / MAX_BATCH_VOTES
        ),
    )
    blocks_df = df.selectExpr(
        "*", f"pmod(xxhash64(key), {n_blocks}) AS block", "-1L AS turn"
    )
    batch_expr = f"tree DIV {max(1, MAX_BATCH_NODES // max_tree_size)} AS turn"
    combined_df = blocks_df.unionByName(
        node_chunks.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS block", batch_expr
        ),
        True,
    )
    tiles_df = combined_df.withColumn(
        "tile", F.expr(f"CAST(forest * {n_blocks} + block AS INT)")
    )
    n_tasks = (
        min(len(variants), 2 * df.sparkSession.sparkContext.defaultParallelism)
        * n_blocks
    )
    sorted_df = tiles_df.repartitionById(n_tasks, "tile").sortWithinPartitions(
        "tile", "turn"
    )
    return sorted_df.mapInArrow(score_blocks, schema)


def _compute_votes_with_joins(
    df: DataFrame,
    nodes: DataFrame,
    variants: Sequence[GrowthLimits],
    max_broadcast_nodes: int,
) -> DataFrame:
    """Traverse the trees with one join per level. Broadcast small levels, where all rows share a few join keys."""
    levels_df = nodes.selectExpr(
        "*",
        f"length(bin(key & {NODE_POSITION_MASK})) - 1 AS depth",
        "aggregate(counts, 0L, (total, n) -> total + n) AS size",
    ).where(f"depth <= {max(variant.max_depth for variant in variants)}")
    indexed_df = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    roots_expr = (
        f"sequence(1L, {max(variant.trees for variant in variants) << 32}L, {1 << 32}L)"
    )
    # `walks` holds one flag per variant: whether the row is still traversing this tree.
    active_df = indexed_df.selectExpr(
        "_row", "features", f"explode({roots_expr}) AS key"
    ).withColumn(
        "walks",
        F.expr(array_of(f"{_TREE_ID_EXPR} < {variant.trees}" for variant in variants)),
    )
    still_active_expr = array_of(
        f"walks[{i}] AND feature >= 0 AND depth < {variant.max_depth} AND size >= {variant.min_split}"
        for i, variant in enumerate(variants)
    )
    branch_expr = "CAST(features[CAST(feature AS INT)] > threshold AS INT)"
    probabilities_expr = "flatten(zip_with(walks, walks_on, (came, goes) -> transform(counts, n -> IF(came != goes, n / size, 0))))"
    level_votes = []
    for depth, n_nodes in sorted(levels_df.groupBy("depth").count().collect()):
        level_df = levels_df.where(f"depth = {depth}")
        joined_df = active_df.join(
            F.broadcast(level_df) if n_nodes <= max_broadcast_nodes else level_df, "key"
        )
        routed_df = joined_df.withColumn(
            "walks_on", F.expr(still_active_expr)
        ).selectExpr(
            "_row",
            "IF(array_max(walks_on), features, NULL) AS features",
            f"IF(array_max(walks_on), key + (key & {NODE_POSITION_MASK}) + {branch_expr}, NULL) AS key",
            f"IF(walks != walks_on, {probabilities_expr}, NULL) AS shares",
            "walks_on",
        )
        routed_df = checkpointed(routed_df).withColumnRenamed("walks_on", "walks")
        level_votes.append(
            routed_df.select("_row", F.posexplode("shares").alias("place", "share"))
        )
        active_df = routed_df.where("key IS NOT NULL").drop("shares")
    totals_df = (
        union_all(level_votes)
        .groupBy("_row", "place")
        .agg(F.sum("share").alias("share"))
    )
    votes_df = totals_df.groupBy("_row").agg(
        F.expr("sort_array(collect_list(struct(place, share))).share AS votes")
    )
    return indexed_df.join(votes_df, "_row").drop("_row")
