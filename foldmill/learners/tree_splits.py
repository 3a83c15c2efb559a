"""Vectorised routines for growing classification trees: building class histograms and selecting splits.

Every function processes many nodes from many trees per call. A node key stores the tree ID in its
upper 32 bits and the node position in its lower 32: 1 for the root, 2p and 2p + 1 for the children of p.
Random choices depend only on these keys and on row hashes, so trees are deterministic regardless of
how rows and nodes are partitioned across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldmill.functions.arrow import matrix_to_list_array
from foldmill.learners.bins import MAX_BINS
from foldmill.learners.blocks import uniform

CRITERIA = ("gini", "entropy")
MAX_DEPTH = 30
NODE_POSITION_MASK = 2**32 - 1
NODE_SCHEMA = "key long, feature long, threshold double, counts array<long>"

# P(X <= k) for X ~ Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Nodes(NamedTuple):
    """Tree nodes with class counts. Rows go left if their bin for `features` (-1 for leaves) is at most `cuts`."""

    keys: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    counts: np.ndarray

    @classmethod
    def leaves(cls, keys: np.ndarray, counts: np.ndarray) -> Nodes:
        return cls(keys, np.full(len(keys), -1), np.zeros(len(keys), np.int64), counts)

    @classmethod
    def joined(cls, parts: Iterable[Nodes]) -> Nodes:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def where(self, selection: np.ndarray) -> Nodes:
        return type(self)(*(column[selection] for column in self))

    def to_batch(self, edges: np.ndarray) -> pa.RecordBatch:
        """Convert to a NODE_SCHEMA record batch, where rows go left if the feature value is at most the threshold."""
        thresholds = np.where(self.features >= 0, edges[self.features, self.cuts], 0.0)
        columns = [
            self.keys,
            self.features,
            thresholds,
            matrix_to_list_array(self.counts),
        ]
        return pa.record_batch(columns, ["key", "feature", "threshold", "counts"])


@dataclass(frozen=True)
class GrowthConfig:
    """Tree training settings. `bagged` enables bootstrap sampling and per-node feature subsampling."""

    n_features: int
    n_classes: int
    bagged: bool
    seed: int
    criterion: str
    min_leaf: int
    max_depth: int
    min_split: int
    trees: int

    @property
    def n_tried(self) -> int:
        return math.isqrt(self.n_features) if self.bagged else self.n_features

    def samples(
        self, row_hashes: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into `tree_ids`, the row index and the weight of every sampled (tree, row) pair."""
        if self.bagged:
            weights = _bootstrap_counts(
                uniform(row_hashes, self.seed, tree_ids[:, None]).ravel()
            )
        else:
            weights = np.ones(len(tree_ids) * len(row_hashes), np.uint8)
        sampled_idx = np.flatnonzero(weights != 0)
        tree_idx = sampled_idx // max(len(row_hashes), 1)
        return (
            tree_idx,
            sampled_idx - tree_idx * len(row_hashes),
            weights.take(sampled_idx).astype(np.int64),
        )

    def tried_features(self, keys: np.ndarray) -> np.ndarray:
        all_features = np.arange(self.n_features)
        if not self.bagged:
            return np.tile(all_features, (len(keys), 1))
        return np.argsort(uniform(keys[:, None], self.seed, all_features), axis=1)[
            :, : self.n_tried
        ]

    def may_split(self, nodes: Nodes) -> np.ndarray:
        sizes = nodes.counts.sum(axis=1)
        has_min_samples = sizes >= max(self.min_split, 2 * self.min_leaf)
        return (
            has_min_samples
            & (nodes.counts.max(axis=1) < sizes)
            & (nodes.keys & NODE_POSITION_MASK < 1 << self.max_depth)
        )


def _bootstrap_counts(uniform_draws: np.ndarray) -> np.ndarray:
    """Convert uniform draws to Poisson counts. Comparisons are faster than binary search for the common low counts."""
    counts = sum((uniform_draws > bound).view(np.uint8) for bound in _POISSON_CDF[:4])
    tail_idx = np.flatnonzero(counts == 4)
    counts[tail_idx] = np.searchsorted(_POISSON_CDF, uniform_draws[tail_idx])
    return counts


def root_keys(tree_ids: np.ndarray) -> np.ndarray:
    return tree_ids.astype(np.int64) << 32 | 1


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the interleaved left and right child keys of each node."""
    return ((keys + (keys & NODE_POSITION_MASK))[:, None] + np.arange(2)).ravel()


def renumber(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their inverse indices without sorting. All values must be below `limit`."""
    seen = np.zeros(limit, bool)
    seen[values.ravel()] = True
    distinct = np.flatnonzero(seen)
    positions = np.empty(limit, np.int32)
    positions[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, positions.take(values)


def count_classes(
    config: GrowthConfig,
    candidate_features: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    samples: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty histogram cells and their weighted sample counts, with one row per class.

    A cell identifies a node (the first array in `samples`), one of its `candidate_features` and a bin.
    """
    node_idx, row_idx, weights = samples
    labels, (n_nodes, n_candidates) = (
        labels.take(row_idx).astype(np.int64),
        candidate_features.shape,
    )
    if config.bagged:
        row_offsets = row_idx * config.n_features
        columns = (
            bins.take(row_offsets + features.take(node_idx))
            for features in np.ascontiguousarray(candidate_features.T)
        )
    else:
        columns = bins.take(row_idx, axis=0).T
    # Large nodes have dense histograms. Finding the non-empty cells before counting only pays off for small nodes.
    if n_nodes * MAX_BINS * config.n_classes <= 2 * len(row_idx):
        counts = np.zeros((n_candidates, config.n_classes, n_nodes, MAX_BINS), np.int64)
        cell_offsets = (labels * n_nodes + node_idx) * MAX_BINS
        for histogram, column in zip(counts, columns, strict=True):
            np.add.at(histogram.ravel(), cell_offsets + column, weights)
        counts = counts.transpose(1, 2, 0, 3).reshape(config.n_classes, -1)
        nonempty_cells = np.flatnonzero(counts.any(axis=0))
        return nonempty_cells, counts.take(nonempty_cells, axis=1)
    cells = np.empty((n_candidates, len(row_idx)), np.int64)
    cell_offsets = node_idx * np.int64(n_candidates * MAX_BINS)
    for feature_cells, column in zip(cells, columns, strict=True):
        np.add(cell_offsets, column, out=feature_cells)
        cell_offsets += MAX_BINS
    nonempty_cells, positions = renumber(cells, candidate_features.size * MAX_BINS)
    counts = np.zeros(config.n_classes * len(nonempty_cells), np.int64)
    class_offsets = labels * len(nonempty_cells)
    for cell_idx in positions:
        np.add.at(counts, class_offsets + cell_idx, weights)
    return nonempty_cells, counts.reshape(config.n_classes, -1)


def find_best_splits(
    config: GrowthConfig,
    candidate_features: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature (-1 if no split is valid), last bin of the left child, and class counts.

    The returned counts have shape (nodes, 2, classes), one entry per child, and always sum to the parent's.
    The input `counts` is modified in place and must not be reused.
    """
    histogram_idx = cells // MAX_BINS
    bins = cells & (MAX_BINS - 1)
    histogram_starts = np.searchsorted(
        histogram_idx, np.arange(candidate_features.size)
    )
    totals = np.add.reduceat(counts, histogram_starts, axis=1)
    # Subtract each histogram's totals from the first cell of the next, so a single cumsum resets at each boundary.
    counts[:, histogram_starts[1:]] -= totals[:, :-1]
    left_counts = np.cumsum(counts, axis=1)
    n_left = left_counts.sum(axis=0)
    n_right = totals.sum(axis=0).take(histogram_idx) - n_left
    term_fn, purity_fn = _make_purity_functions(
        config.criterion, n_left.max(), left_counts.size
    )
    terms_left = terms_right = 0.0
    for class_left_counts, class_totals in zip(left_counts, totals, strict=True):
        terms_left += term_fn(class_left_counts)
        terms_right += term_fn(
            class_totals.take(histogram_idx, mode="wrap") - class_left_counts
        )
    scores = purity_fn(terms_left, n_left) + purity_fn(terms_right, n_right)
    scores[np.minimum(n_left, n_right) < config.min_leaf] = -np.inf

    node_starts = histogram_starts[:: config.n_tried]
    best_scores = np.maximum.reduceat(scores, node_starts)
    max_score_idx = np.flatnonzero(
        scores == best_scores.take(histogram_idx // config.n_tried)
    )
    best_idx = max_score_idx[np.searchsorted(max_score_idx, node_starts)]
    # Split midway to the next non-empty bin, so unseen values in the gap are divided evenly.
    split_bins = (bins[best_idx] + bins.take(best_idx + 1, mode="clip") - 1) // 2
    features = np.where(
        best_scores > -np.inf, candidate_features.ravel()[histogram_idx[best_idx]], -1
    )
    child_counts = (
        left_counts[:, best_idx],
        totals[:, histogram_idx[best_idx]] - left_counts[:, best_idx],
    )
    return (
        features,
        np.maximum(split_bins, 0),
        np.stack(child_counts).transpose(2, 0, 1),
    )


def _make_purity_functions(
    criterion: str, max_count: int, n_evaluations: int
) -> tuple[Callable, Callable]:
    """Return functions that compute a term per class count, and a child's purity from its summed terms and size.

    Purity summed over both children increases exactly as the split's size-weighted impurity decreases.
    """
    if criterion == "gini":
        return lambda n: np.square(
            n, dtype=np.float64
        ), lambda terms, size: terms / np.maximum(size, 1)

    def n_log_n(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    term_fn = (
        n_log_n(np.arange(max_count + 1)).take if max_count < n_evaluations else n_log_n
    )
    return term_fn, lambda terms, size: terms - term_fn(size)


def grow_subtrees(
    config: GrowthConfig,
    keys: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    samples: Sequence[np.ndarray],
) -> Nodes:
    """Grow the full subtrees rooted at `keys`, level by level. All of their `samples` must be in memory."""
    node_idx, row_idx, weights = samples
    levels = [Nodes.leaves(keys, np.zeros((len(keys), config.n_classes), np.int64))]
    np.add.at(
        levels[0].counts.ravel(),
        node_idx * config.n_classes + labels.take(row_idx),
        weights,
    )
    while len(candidate_nodes := np.flatnonzero(config.may_split(level := levels[-1]))):
        # The two trailing sentinel entries filter out rows whose node became a leaf at the previous level.
        index_map = np.full(len(level.keys) + 2, -1)
        index_map[candidate_nodes] = np.arange(len(candidate_nodes))
        node_idx = index_map.take(node_idx)
        active_idx = np.flatnonzero(node_idx >= 0)
        node_idx = node_idx.take(active_idx)
        row_idx = row_idx.take(active_idx)
        weights = weights.take(active_idx)

        candidate_features = config.tried_features(level.keys[candidate_nodes])
        histograms = count_classes(
            config, candidate_features, bins, labels, (node_idx, row_idx, weights)
        )
        features, split_bins, child_counts = find_best_splits(
            config, candidate_features, *histograms
        )
        level.features[candidate_nodes], level.cuts[candidate_nodes] = (
            features,
            split_bins,
        )

        has_split = features >= 0
        goes_right = bins.take(
            row_idx * config.n_features + features.take(node_idx)
        ) > split_bins.take(node_idx)
        node_idx = (
            np.where(has_split, 2 * np.cumsum(has_split) - 2, -2).take(node_idx)
            + goes_right
        )
        counts = child_counts[has_split].reshape(-1, config.n_classes)
        levels.append(
            Nodes.leaves(child_keys(level.keys[candidate_nodes[has_split]]), counts)
        )
    return Nodes.joined(levels)
