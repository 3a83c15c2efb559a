"""Link all 64-bit fingerprints within a Hamming radius by the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to
radius - m + 1, any two fingerprints within the radius are within the threshold on at least one partition. Any such
allocation is exact, so each fingerprint uses the one with the fewest estimated candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.llm.batches import Batches, sum_over_batches
from foldmill.llm.components import LINK_SCHEMA, spanning_links
from foldmill.llm.tables import ScratchStore, group_members_into_blocks

BITS = 64
BLOCK_ROWS = 512
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 16

_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 17


def hamming_links(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchStore,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (node, parent) edges with the same connected components as the graph of pairs within `radius` bits.

    `fingerprints` must be a materialised table with distinct values in a `node` column. Matches are reduced to a
    spanning forest within each probe batch, which avoids writing or shuffling all pairs of a dense cluster.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    plan = ProbePlan.fit(fingerprints, radius)
    join_keys = F.array(
        *(F.col("node").bitwiseAND(int(_mask(bits))) for bits in plan.partitions)
    )
    entries_df = fingerprints.select(
        F.posexplode(join_keys).alias("partition", "key"), F.col("node").alias("member")
    )
    index_df = group_members_into_blocks(
        entries_df, ["partition", "key"], scratch, block_rows
    )
    probes_df = fingerprints.select("node").mapInArrow(
        plan.probes, "partition int, key long, node long"
    )
    is_match = f"member -> member < node AND bit_count(member ^ node) <= {radius}"
    # Force a sort-merge join: Spark estimates the probes to be as small as the fingerprints and would broadcast them.
    matches_df = (
        probes_df.hint("merge")
        .join(index_df, ["partition", "key"])
        .where(f"exists(members, {is_match})")
    )
    return matches_df.selectExpr(
        "node", f"filter(members, {is_match}) AS near"
    ).mapInArrow(_spanning_forest, LINK_SCHEMA)


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the fingerprint histograms used to estimate candidate counts.

    `shares[p, s, v, d]` is the fraction of fingerprints whose slice `s` of partition `p` is `d` bits from value `v`.
    """

    radius: int
    rows: float
    partitions: list[np.ndarray]
    shares: np.ndarray

    @classmethod
    def fit(cls, fingerprints: DataFrame, radius: int) -> ProbePlan:
        """Build a plan in two scans of the `node` column: one to partition the bits and one to compute histograms."""

        def accumulate_products(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = np.column_stack(
                [_bit_matrix(batch["node"].to_numpy()), np.ones(len(batch))]
            )
            totals += bits.T @ bits

        def accumulate_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            for partition, slice_index, values in _slice_values(
                batch["node"].to_numpy(), partitions
            ):
                totals[partition, slice_index] += np.bincount(
                    values, minlength=1 << _HISTOGRAM_BITS
                )

        nodes_df = fingerprints.select("node")
        products = sum_over_batches(nodes_df, accumulate_products, (BITS + 1, BITS + 1))
        n_rows = max(products[-1, -1], 1)
        partitions = partition_bits_by_correlation(
            _correlations(products / n_rows), choose_partition_count(n_rows, radius)
        )
        shape = (
            len(partitions),
            math.ceil(len(partitions[0]) / _HISTOGRAM_BITS),
            1 << _HISTOGRAM_BITS,
        )
        return cls(
            radius,
            n_rows,
            partitions,
            _sum_by_hamming_distance(
                sum_over_batches(nodes_df, accumulate_counts, shape) / n_rows, radius
            ),
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds that keep the search exact, as a partitions x fingerprints matrix."""
        # Slices within a partition are assumed independent, so their distance distributions are convolved.
        distance_pmf = np.zeros(
            (len(self.partitions), len(fingerprints), self.radius + 1)
        )
        distance_pmf[:, :, 0] = 1
        for partition, slice_index, values in _slice_values(
            fingerprints, self.partitions
        ):
            prev_pmf = distance_pmf[partition].copy()
            slice_pmf = self.shares[partition, slice_index, values]
            for distance in range(self.radius + 1):
                distance_pmf[partition, :, distance] = (
                    prev_pmf[:, : distance + 1] * slice_pmf[:, distance::-1]
                ).sum(axis=1)
        n_probes = np.array(
            [
                [math.comb(len(bits), d) for d in range(self.radius + 1)]
                for bits in self.partitions
            ]
        )
        return allocate_thresholds(
            np.cumsum(
                self.rows * distance_pmf + PROBE_COST * n_probes[:, None, :], axis=2
            )
        )

    def probes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """For each fingerprint and partition, yield every join key within the threshold of the fingerprint's key."""
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for partition, thresholds in enumerate(self.thresholds(nodes)):
                for distance in range(thresholds.max(initial=-1) + 1):
                    xor_masks = np.array(
                        [
                            _mask(bits)
                            for bits in combinations(
                                self.partitions[partition], distance
                            )
                        ]
                    )
                    query_nodes = nodes[thresholds >= distance]
                    for chunk in np.array_split(
                        query_nodes,
                        math.ceil(
                            len(query_nodes) * len(xor_masks) / _PROBES_PER_BATCH
                        ),
                    ):
                        keys = (
                            (chunk & _mask(self.partitions[partition]))[:, None]
                            ^ xor_masks
                        ).ravel()
                        columns = (
                            np.full(len(keys), partition, np.int32),
                            keys,
                            np.repeat(chunk, len(xor_masks)),
                        )
                        yield pa.record_batch(
                            list(columns), ["partition", "key", "node"]
                        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Minimise the summed `costs[partition, fingerprint, threshold]` by dynamic programming over the partitions.

    Exactly radius + 1 units must be allocated. Threshold t uses t + 1 units; -1 skips the partition at no cost.
    """
    n_partitions, n_fingerprints, budget = costs.shape
    costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(budget + 1), costs[0].shape)
    ]
    for partition_costs in costs[1:]:
        options = [
            partition_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(n_fingerprints, budget)
    allocated = np.zeros((n_partitions, n_fingerprints), int)
    for partition in reversed(range(n_partitions)):
        allocated[partition] = choices[partition][np.arange(n_fingerprints), remaining]
        remaining -= allocated[partition]
    return allocated - 1


def partition_bits_by_correlation(
    correlations: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into `n_partitions` groups, greedily adding the bit most correlated with each group's members.

    Grouping correlated bits keeps the other partitions selective, so threshold allocation favours those partitions.
    """
    abs_corr = np.abs(correlations)
    unassigned = list(range(BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        members = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(members) < size:
            members.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def choose_partition_count(n_rows: float, radius: int) -> int:
    """Choose three partitions, or fewer, wider ones when random collisions cost more than the extra probes."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        allocations = map(len, np.array_split(range(radius + 1), n_partitions))
        n_probes = sum(
            math.comb(width, distance)
            for units in allocations
            for distance in range(units)
        )
        return n_probes * (PROBE_COST + n_rows / 2**width)

    return min((1, 2, 3), key=estimate_cost)


def _correlations(moments: np.ndarray) -> np.ndarray:
    """Compute correlations from mean products of the bits and a ones column. Pairs of constant bits get 1."""
    means = moments[-1, :-1]
    covariances = moments[:-1, :-1] - np.outer(means, means)
    std_devs = np.sqrt(means * (1 - means))
    scales = np.outer(std_devs, std_devs)
    is_constant = std_devs == 0
    return np.divide(
        covariances,
        scales,
        out=np.outer(is_constant, is_constant).astype(float),
        where=scales > 0,
    )


def _sum_by_hamming_distance(histograms: np.ndarray, radius: int) -> np.ndarray:
    """Append an axis with the histogram totals at Hamming distance exactly 0, 1, ... `radius` from each value."""
    totals = np.pad(histograms[..., None], ((0, 0), (0, 0), (0, 0), (0, radius)))
    for bit in range(_HISTOGRAM_BITS):
        totals[..., 1:] += totals[
            :, :, np.arange(1 << _HISTOGRAM_BITS) ^ (1 << bit), :-1
        ]
    return totals


def _slice_values(
    fingerprints: np.ndarray, partitions: list[np.ndarray]
) -> Iterator[tuple[int, int, np.ndarray]]:
    matrix = _bit_matrix(fingerprints)
    for partition, bits in enumerate(partitions):
        for slice_index, start in enumerate(range(0, len(bits), _HISTOGRAM_BITS)):
            slice_bits = bits[start : start + _HISTOGRAM_BITS]
            yield partition, slice_index, matrix[:, slice_bits] @ (
                1 << np.arange(len(slice_bits))
            )


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(BITS) & 1


def _mask(bits) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << np.array(bits, np.int64))


def _spanning_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_nodes = batch["node"].take(pc.list_parent_indices(batch["near"]))
        yield spanning_links(query_nodes.to_numpy(), batch["near"].flatten().to_numpy())
