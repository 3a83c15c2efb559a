"""Encode unit vectors as binary codes with iterative quantisation (ITQ) and index them for Hamming search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
ROTATION_STEPS = 30
MAX_TABLES = 256
KEY_BITS = range(8, 33)
# Approximate cost of one table entry (a shuffled row), measured in code comparisons.
ENTRY_COST = 200

_NUM_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class Quantiser:
    """Centres a vector, projects it onto rotated principal axes and keeps the signs (Gong and Lazebnik 2011)."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Quantiser:
        """Fit on `sample`. A rotation gives at most one bit per dimension, so short vectors use several, each randomly initialised."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -CODE_BITS:
        ]
        scores = centred @ principal_axes
        rotations = [
            learn_rotation(scores, rng)
            for _ in range(math.ceil(CODE_BITS / scores.shape[1]))
        ]
        return cls(centre, principal_axes @ np.hstack(rotations)[:, :CODE_BITS])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return _pack_bits((vectors - self.centre) @ self.axes > 0)


def learn_rotation(
    scores: np.ndarray, rng: np.random.Generator, n_steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation by alternately binarising the scores and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.standard_normal((scores.shape[1],) * 2)).Q
    for _ in range(n_steps):
        u, _, vt = np.linalg.svd(scores.T @ np.sign(scores @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012). Each row of `substrings` lists one table's bit positions.

    Two codes are candidates if any substring differs by at most one bit and their Hamming distance is at most `radius`.
    """

    substrings: np.ndarray
    radius: int

    @classmethod
    def plan(
        cls,
        difference_sets: list[np.ndarray],
        n_rows: int,
        recall: float,
        rng: np.random.Generator,
    ) -> HammingTables:
        """Choose the cheapest index for `n_rows` codes that reaches the target `recall` on each set of code differences.

        If the codes cannot separate matches from non-matches, fall back to one single-bit table that compares all pairs.
        """
        radius = math.ceil(
            max(
                np.quantile(bit_counts(differences), 1 - (1 - recall) / 10)
                for differences in difference_sets
            )
        )
        candidates = [
            cls._fewest(
                _assign_substring_bits(n_bits, rng), radius, difference_sets, recall
            )
            for n_bits in KEY_BITS
        ]
        exhaustive = cls(np.zeros((1, 1), int), CODE_BITS)
        return min(
            filter(None, candidates),
            key=lambda tables: tables._cost(n_rows),
            default=exhaustive,
        )

    @classmethod
    def _fewest(
        cls,
        substrings: np.ndarray,
        radius: int,
        difference_sets: list[np.ndarray],
        recall: float,
    ) -> HammingTables | None:
        full_index = cls(substrings, radius)
        n_required = 0
        for differences in difference_sets:
            first_match = np.where(
                bit_counts(differences) <= radius,
                full_index.first_table(differences),
                len(substrings),
            )
            n_required = max(
                n_required, int(np.quantile(first_match, recall, method="higher")) + 1
            )
        return (
            cls(substrings[:n_required], radius)
            if n_required <= len(substrings)
            else None
        )

    def _cost(self, n_rows: int) -> float:
        n_tables, n_bits = self.substrings.shape
        return n_tables * (1 + n_bits / 2) * (ENTRY_COST + n_rows / 2**n_bits)

    def entries(
        self, codes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each table's ID, row indices into `codes`, bucket keys, and a mask of exact (non-probe) keys.

        When two keys differ by one bit, only the larger needs to probe, so probes are generated by clearing set bits.
        """
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        for table_id, substring in enumerate(self.substrings):
            keys = bits[:, substring] @ (1 << np.arange(len(substring)))
            probe_rows, probe_bits = np.nonzero(bits[:, substring])
            row_idx = np.concatenate([np.arange(len(codes)), probe_rows])
            yield table_id, row_idx, np.concatenate(
                [keys, keys[probe_rows] ^ (1 << probe_bits)]
            ), np.arange(len(row_idx)) < len(codes)

    def first_table(self, differences: np.ndarray) -> np.ndarray:
        """Return the first table in which codes with each XOR difference collide, or the table count if they never do."""
        first_match = np.full(len(differences), len(self.substrings))
        unmatched_idx = np.arange(len(differences))
        substring_masks = np.zeros((len(self.substrings), CODE_BITS), bool)
        np.put_along_axis(substring_masks, self.substrings, True, axis=1)
        for table_id, mask in enumerate(_pack_bits(substring_masks)):
            if not len(unmatched_idx):
                break
            is_match = bit_counts(differences[unmatched_idx] & mask) <= 1
            first_match[unmatched_idx[is_match]], unmatched_idx = (
                table_id,
                unmatched_idx[~is_match],
            )
        return first_match


def sample_code_differences(
    quantiser: Quantiser, sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return sets of XOR code differences for pairs that an index must retrieve.

    The first set pairs sample vectors with copies rotated to exactly the cosine threshold, the worst-case matches.
    The second, if present, holds real matches within the sample, found by brute force.
    """
    vectors, directions = sample[rng.integers(len(sample), size=(2, _NUM_TRIAL_PAIRS))]
    directions = directions + 1e-3 * rng.standard_normal(directions.shape)
    orthogonal = (
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    codes = quantiser.encode(sample)
    real_differences = []
    for query_idx in np.array_split(np.arange(min(len(sample), _NUM_TRIAL_PAIRS)), 16):
        similarities = sample[query_idx] @ sample.T
        similarities[np.arange(len(query_idx)), query_idx] = -np.inf
        is_match = similarities >= threshold
        weakest_match_idx = np.where(is_match, similarities, np.inf).argmin(axis=1)
        real_differences.append(
            (codes[query_idx] ^ codes[weakest_match_idx])[is_match.any(axis=1)]
        )
    return list(
        filter(
            len,
            [
                quantiser.encode(vectors) ^ quantiser.encode(rotated),
                np.concatenate(real_differences),
            ],
        )
    )


def bit_counts(words: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(column).astype(np.int16) for column in words.T)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(left), len(right)), np.int16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _assign_substring_bits(n_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Split randomly permuted bit positions into disjoint substrings, repeating until there are `MAX_TABLES` of them."""
    substrings_per_code = CODE_BITS // n_bits
    permutations = [
        rng.permutation(CODE_BITS)[: substrings_per_code * n_bits]
        for _ in range(math.ceil(MAX_TABLES / substrings_per_code))
    ]
    return np.concatenate(permutations).reshape(-1, n_bits)[:MAX_TABLES]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
