"""NumPy routines for gradient boosting: building gradient histograms and finding splits.

Implements second-order boosting of the softmax loss, following Friedman, Hastie and Tibshirani (2000)
and Chen and Guestrin (2016). A boosting round adds one tree per class to each of several boosters, and
all those trees are grown together, level by level. Gradients are quantized to integers, so their sums
are exact and the trees are independent of row order and partitioning.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldmill.learners.base import softmax
from foldmill.learners.blocks import uniform

N_BINS = 32
MAX_DEPTH = 12
QUANTIZATION_SCALE = 2**15
# A row's gradient and Hessian are packed into one int64, which can sum this many rows without overflow.
MAX_BLOCK_ROWS = 2**16 - 1
# Candidate splits are evaluated in batches of this size to keep the arrays in the CPU cache.
MAX_BATCH_CELLS = 8_192

# L2 penalty on leaf values, minimum Hessian sum per leaf and minimum gain per split.
LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
MIN_GAIN = 1e-6

# A node packed into eight bytes. `cell` is `feature * N_BINS + cut`, which is negative for a leaf.
_NODE_DTYPE = np.dtype([("cell", "<i4"), ("value", "<f4")])


class TreeLevel(NamedTuple):
    """The nodes at one depth, ordered by tree. Each node with `feature` >= 0 has two children in the next level."""

    tree: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def flatten_levels(levels: Sequence[TreeLevel]) -> np.ndarray:
    """Pack a boosting round's nodes in level order, as one int64 per node."""
    nodes = np.empty(sum(len(level.tree) for level in levels), _NODE_DTYPE)
    nodes["cell"] = np.concatenate(
        [level.feature * N_BINS + level.cut for level in levels]
    )
    nodes["value"] = np.concatenate([level.value for level in levels])
    return nodes.view(np.int64)


def unflatten_levels(nodes: np.ndarray, n_trees: int) -> list[TreeLevel]:
    """Unpack the output of `flatten_levels` into tree levels."""
    (features, cuts), values = (
        np.divmod(nodes.view(_NODE_DTYPE)["cell"], N_BINS),
        nodes.view(_NODE_DTYPE)["value"],
    )
    levels, trees, start = [], np.arange(n_trees), 0
    while len(trees):
        level_slice = slice(start, start + len(trees))
        levels.append(
            TreeLevel(
                trees, features[level_slice], cuts[level_slice], values[level_slice]
            )
        )
        trees = np.repeat(trees[features[level_slice] >= 0], 2)
        start = level_slice.stop
    return levels


@dataclass(frozen=True)
class BoosterParams:
    """Hyperparameters of boosters that are trained together, with one array entry per booster."""

    n_classes: int
    seed: int
    gamma: np.ndarray
    learning_rate: np.ndarray
    max_depth: np.ndarray
    subsample: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.gamma) * self.n_classes

    def per_tree(self, param_name: str) -> np.ndarray:
        return np.repeat(getattr(self, param_name), self.n_classes)

    def bare_roots(self) -> np.ndarray:
        """Return a flattened boosting round of trees with no splits."""
        zeros = np.zeros(self.n_trees, int)
        return flatten_levels(
            [TreeLevel(np.arange(self.n_trees), zeros - 1, zeros, zeros)]
        )


class LeafAssignments(NamedTuple):
    """Each row's leaf slot in a round's trees, indexed as if every tree were complete down to the deepest level.

    `slots` has shape (trees, rows). Node n, in level order, covers the slots `starts[n]:stops[n]`.
    """

    slots: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray

    def outputs(self) -> np.ndarray:
        return self.values.take(self.slots, mode="wrap")


def _pack_bitsets(masks: np.ndarray) -> np.ndarray:
    """Pack boolean row masks into bitsets of 64-bit words along the last axis."""
    packed = np.packbits(masks, axis=-1)
    padded = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    padded[..., : packed.shape[-1]] = packed
    return padded.view(np.uint64)


def _bitset_sizes(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=-1, dtype=np.int64)


def _build_cumulative_bitsets(columns: np.ndarray) -> np.ndarray:
    """Build bitsets of the rows at or below each bin, one bin-index bit at a time. Shape: (features, bins, words)."""
    all_rows = _pack_bitsets(np.ones(columns.shape[1], bool))
    bitsets = np.empty((len(columns), N_BINS, len(all_rows)), np.uint64)
    bitsets[:, 0] = all_rows
    for size in (1 << bit for bit in range((N_BINS - 1).bit_length())):
        bit_unset = _pack_bitsets(columns & size == 0)[:, None]
        np.bitwise_or(bitsets[:, :size], bit_unset, out=bitsets[:, size : 2 * size])
        bitsets[:, :size] &= bit_unset
    return bitsets


class BinnedRows:
    """A block of binned rows, with a bitset of the left child's rows for every candidate split."""

    def __init__(self, bins: np.ndarray):
        self.n_rows, self._bins = len(bins), bins
        self._columns = np.ascontiguousarray(bins.T)
        self._everyone = _pack_bitsets(np.ones(self.n_rows, bool))
        self._at_most = _build_cumulative_bitsets(self._columns)
        self._orders: np.ndarray | None = None

    def _unpacked(self, bitsets: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitsets.view(np.uint8), axis=1, count=self.n_rows)

    def sum_all(self, values: np.ndarray) -> np.ndarray:
        """Sum each tree's `values` per bin over all rows, returning histograms of shape (features, trees, bins)."""
        if self._orders is None:
            self._orders = np.argsort(self._columns, axis=1, kind="stable")
        histograms = np.zeros((len(self._columns), len(values), N_BINS), values.dtype)
        for histogram, order, ends in zip(
            histograms, self._orders, _bitset_sizes(self._at_most), strict=True
        ):
            starts = np.append(0, ends[:-1])
            nonempty = starts < ends
            histogram[:, nonempty] = np.add.reduceat(
                values.take(order, axis=1, mode="wrap"), starts[nonempty], axis=1
            )
        return histograms

    def sum_members(
        self, values: np.ndarray, bitsets: np.ndarray, trees: np.ndarray
    ) -> np.ndarray:
        """Sum `values` per bin for selected nodes, each specified by its row bitset and tree index."""
        slots = np.arange(len(bitsets))
        sizes = _bitset_sizes(bitsets)
        # Bitsets of deep nodes are sparse, so unpack only the non-zero bytes.
        packed = bitsets.view(np.uint8)
        nonzero_bytes = np.flatnonzero(packed != 0)
        rows = np.flatnonzero(np.unpackbits(packed.take(nonzero_bytes)).view(bool))
        rows += (8 * (nonzero_bytes - np.arange(len(nonzero_bytes)))).take(rows >> 3)
        rows -= np.repeat(slots * (8 * packed.shape[1]), sizes)
        row_values = values.take(rows + np.repeat(trees * self.n_rows, sizes))
        offsets = np.repeat(slots * N_BINS, sizes)
        histograms = np.zeros((len(self._columns), len(bitsets) * N_BINS), values.dtype)
        for histogram, bins in zip(
            histograms, self._bins.take(rows, axis=0).T, strict=True
        ):
            np.add.at(histogram, offsets + bins, row_values)
        return histograms.reshape(len(histograms), -1, N_BINS)

    def children(self, bitsets: np.ndarray, level: TreeLevel) -> np.ndarray:
        """Split the row bitsets of this level's nodes into those of their children."""
        splits = np.flatnonzero(level.feature >= 0)
        parents = bitsets.take(splits, axis=0)
        left = self._at_most[level.feature[splits], level.cut[splits]]
        left &= parents
        parents ^= left
        return np.concatenate([left, parents], axis=1).reshape(-1, bitsets.shape[1])

    def leaves(self, levels: Sequence[TreeLevel]) -> LeafAssignments:
        """Assign rows to leaves. A row's left/right path, read as a binary number, is its slot within the tree."""
        n_trees = len(levels[0].tree)
        height = len(levels) - 1
        bitsets = np.tile(self._everyone, (n_trees, 1))
        paths = np.arange(n_trees)
        values = np.zeros(n_trees << height, np.float32)
        starts = [paths << height]
        stops = [paths + 1 << height]
        values[starts[0]] = levels[0].value
        row_paths = np.zeros((n_trees, self.n_rows), np.min_scalar_type(2**height - 1))
        for depth, (parent_level, level) in enumerate(
            itertools.pairwise(levels), start=1
        ):
            bitsets = self.children(bitsets, parent_level)
            paths = (2 * paths[parent_level.feature >= 0, None] + np.arange(2)).ravel()
            starts.append(paths << height - depth)
            stops.append(paths + 1 << height - depth)
            values[starts[-1]] = level.value
            trees = np.flatnonzero(np.bincount(level.tree))
            tree_offsets = np.searchsorted(level.tree, trees) // 2
            right_bitsets = np.zeros((n_trees, len(self._everyone)), np.uint64)
            right_bitsets[trees] = np.bitwise_or.reduceat(bitsets[1::2], tree_offsets)
            row_paths += row_paths
            row_paths += self._unpacked(right_bitsets)
        return LeafAssignments(
            row_paths + starts[0][:, None],
            np.concatenate(starts),
            np.concatenate(stops),
            values,
        )

    def outputs(self, levels: Sequence[TreeLevel]) -> np.ndarray:
        """Return the leaf value of every row in every tree, with shape (trees, rows)."""
        return self.leaves(levels).outputs()


class Gradients:
    """Gradients and Hessians of one block of rows in boosting round `round_idx`. `margins` has shape (trees, rows)."""

    def __init__(
        self,
        boosters: BoosterParams,
        round_idx: int,
        rows: BinnedRows,
        margins: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
    ):
        if len(labels) > MAX_BLOCK_ROWS:
            raise ValueError(
                f"a block may have at most {MAX_BLOCK_ROWS} rows; are the row keys unique?"
            )
        shape = boosters.n_classes, rows.n_rows
        targets = (labels == np.arange(boosters.n_classes)[:, None]) * np.float32(
            QUANTIZATION_SCALE
        )
        sampled = uniform(draws, boosters.seed, round_idx) < boosters.subsample[:, None]
        quantized = np.empty((len(sampled), *shape, 2), "<i4")
        for pairs, logits, mask in zip(
            quantized,
            margins.reshape(-1, *shape),
            sampled.astype(np.float32),
            strict=True,
        ):
            probabilities = softmax(logits)
            pairs[..., 0] = np.rint(
                (1 - probabilities) * probabilities * (2 * QUANTIZATION_SCALE * mask)
            )
            pairs[..., 1] = (
                np.rint(probabilities * QUANTIZATION_SCALE) - targets
            ) * mask
        self.boosters = boosters
        self._pairs = quantized.view("<i8").reshape(margins.shape)
        self._rows = rows
        self._members = [np.repeat(_pack_bitsets(sampled), boosters.n_classes, axis=0)]

    def _below(self, levels: Sequence[TreeLevel]) -> np.ndarray:
        for level in levels[len(self._members) - 1 :]:
            self._members.append(self._rows.children(self._members[-1], level))
        return self._members[len(levels)]

    def sizes(self, levels: Sequence[TreeLevel]) -> np.ndarray:
        """Return the row count of each node in the level below `levels`."""
        return _bitset_sizes(self._below(levels))

    def sums(
        self, levels: Sequence[TreeLevel], nodes: np.ndarray, trees: np.ndarray
    ) -> np.ndarray:
        """Return cumulative gradient and Hessian histograms for the roots, or for `nodes` in the level below `levels`.

        The shape is (2, nodes, features, bins).
        """
        if levels:
            histograms = self._rows.sum_members(
                self._pairs, self._below(levels)[nodes], trees
            )
        else:
            histograms = self._rows.sum_all(self._pairs)
        cumulative = np.cumsum(histograms, axis=2)
        unpacked = cumulative.view("<i4").reshape(*cumulative.shape, 2)[..., ::-1]
        return unpacked.transpose(3, 1, 0, 2).astype(np.float64, order="C")

    def node_sums(self, leaves: LeafAssignments) -> np.ndarray:
        """Return the gradient and Hessian sums of every node in a round's trees, with shape (2, nodes)."""
        slot_sums = np.zeros(len(leaves.values) + 1, np.int64)
        np.add.at(slot_sums[1:], leaves.slots.ravel(), self._pairs.ravel())
        cumulative = np.cumsum(slot_sums)
        return (
            (cumulative[leaves.stops] - cumulative[leaves.starts])
            .view("<i4")
            .reshape(-1, 2)
            .T[::-1]
        )


def grow_round(gradients: Gradients) -> list[TreeLevel]:
    """Greedily grow one tree per booster and class on one block of rows.

    Uses histogram subtraction: only the smaller child is summed, and its sibling is derived from the parent.
    """
    gamma, learning_rate, max_depth = map(
        gradients.boosters.per_tree, ("gamma", "learning_rate", "max_depth")
    )
    trees = candidates = np.arange(len(gamma))
    levels: list[TreeLevel] = []
    histograms = gradients.sums(levels, candidates, trees)
    totals = histograms[:, :, 0, -1]
    while len(trees):
        gains, cells = _find_best_splits(histograms)
        splits = np.flatnonzero(gains > np.maximum(gamma[trees[candidates]], MIN_GAIN))
        parents, (feature, cut) = candidates[splits], np.divmod(cells[splits], N_BINS)
        features = np.full(len(trees), -1)
        cuts = np.zeros(len(trees), int)
        features[parents], cuts[parents] = feature, cut
        levels.append(
            TreeLevel(
                trees, features, cuts, learning_rate[trees] * _newton_step(totals)
            )
        )

        left = histograms[:, splits, feature, cut]
        totals = np.stack([left, totals[:, parents] - left], axis=2).reshape(2, -1)
        trees = np.repeat(trees[parents], 2)
        candidates = np.flatnonzero(
            (len(levels) < max_depth[trees])
            & (totals[1] >= 2 * MIN_LEAF_HESSIAN * QUANTIZATION_SCALE)
        )
        histograms = histograms.take(splits[candidates // 2], axis=1)
        if len(candidates):
            sibling_pairs, pair_indices = np.unique(
                candidates // 2, return_inverse=True
            )
            sizes = gradients.sizes(levels)
            smaller = 2 * sibling_pairs + (
                sizes[2 * sibling_pairs + 1] < sizes[2 * sibling_pairs]
            )
            child_histograms = gradients.sums(levels, smaller, trees[smaller]).take(
                pair_indices, axis=1
            )
            is_larger = (candidates != smaller[pair_indices])[:, None, None]
            histograms = np.subtract(
                histograms, child_histograms, out=child_histograms, where=is_larger
            )
    return levels


def refit_round(
    boosters: BoosterParams, proposed: Sequence[TreeLevel], totals: np.ndarray
) -> list[TreeLevel]:
    """Refit proposed trees to the `node_sums` of all rows: prune low-gain splits and recompute node values."""
    gamma = boosters.per_tree("gamma")
    learning_rate = boosters.per_tree("learning_rate")
    steps = _newton_step(totals)
    scores = np.where(
        totals[1] >= MIN_LEAF_HESSIAN * QUANTIZATION_SCALE,
        -steps * totals[0] / QUANTIZATION_SCALE,
        np.nan,
    )
    levels, reachable, start = [], np.ones(boosters.n_trees, bool), 0
    for level in proposed:
        stop = start + len(level.tree)
        keep_split = level.feature >= 0
        parents = np.flatnonzero(keep_split)
        gains = (
            scores[stop : stop + 2 * len(parents)].reshape(-1, 2).sum(axis=1)
            - scores[start + parents]
        )
        keep_split[parents] = reachable[parents] & (
            gains > np.maximum(gamma[level.tree[parents]], MIN_GAIN)
        )
        values = learning_rate[level.tree] * steps[start:stop]
        columns = (
            level.tree,
            np.where(keep_split, level.feature, -1),
            level.cut * keep_split,
            values,
        )
        levels.append(TreeLevel(*(column[reachable] for column in columns)))
        reachable, start = np.repeat(keep_split[parents], 2), stop
    return levels


def _newton_step(totals: np.ndarray) -> np.ndarray:
    return -totals[0] / (totals[1] + LEAF_L2_PENALTY * QUANTIZATION_SCALE)


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest gain and the flat (feature, bin) index of the corresponding split."""
    n_nodes = histograms.shape[1]
    n_cells = histograms.shape[2] * N_BINS
    penalty = LEAF_L2_PENALTY * QUANTIZATION_SCALE
    histograms = histograms.reshape(2, n_nodes, n_cells)
    best_scores = np.empty(n_nodes)
    cells = np.empty(n_nodes, np.int64)
    batch_size = max(1, MAX_BATCH_CELLS // n_cells)
    for batch in (
        slice(start, start + batch_size) for start in range(0, n_nodes, batch_size)
    ):
        left = histograms[:, batch]
        right = left[:, :, -1:] - left
        scores = np.square(left[0]) / (left[1] + penalty)
        scores += np.square(right[0]) / (right[1] + penalty)
        scores *= np.minimum(left[1], right[1]) >= MIN_LEAF_HESSIAN * QUANTIZATION_SCALE
        best_scores[batch], cells[batch] = scores.max(axis=1), scores.argmax(axis=1)
    return (
        best_scores - np.square(histograms[0, :, -1]) / (histograms[1, :, -1] + penalty)
    ) / QUANTIZATION_SCALE, cells
