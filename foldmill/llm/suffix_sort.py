"""Digit extraction and sort passes for a depth-limited radix sort of suffixes within a single task.

Suffixes are compared only on their first `window` bytes, referred to as the suffix's window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldmill.llm.batches import is_run_start

# A sort key packs the group id into the high bits and a five-byte digit into the low bits.
DIGIT_BYTES = 5
MAX_SUFFIXES = 1 << (64 - 8 * DIGIT_BYTES)

_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = np.uint64(24)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. `sites` counts the anchor's distinct positions in each run."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    sites: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> Iterator[AnchorRuns]:
    """Yield runs of windows that share an anchor: the minimum hash of a window's substrings of `anchor_bytes` bytes.

    The anchor is the sort's most significant digit. Equal windows have equal anchors, and adjacent windows usually
    do too (minimizers, Roberts et al. 2004), so one record represents a whole run of suffixes. Runs never cross
    the text boundaries given by `offsets`.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 63, size=64, dtype=np.uint64
    ) * np.uint64(2) + np.uint64(1)
    boundaries = np.union1d(offsets, offsets - window + 1)
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = _sliding_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + window - 1],
            anchor_bytes,
            multipliers,
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        is_start = is_run_start(anchor_positions)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(anchor_positions)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        starts = starts + block_start
        rows = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + window <= offsets[rows + 1]
        # Periodic text repeats the same anchor at successive positions; merge these into runs of bounded length.
        run_indices = np.flatnonzero(
            is_run_start(anchors, rows, in_bounds, starts // window)
        )
        lengths = (
            np.diff(starts[run_indices], append=block_start + len(anchor_positions))
            + window
            - 1
        )
        position_counts = np.diff(run_indices, append=len(starts))
        columns = (
            rows[run_indices],
            (starts - offsets[rows])[run_indices],
            lengths,
            anchors[run_indices],
            position_counts,
        )
        yield AnchorRuns(*(column[in_bounds[run_indices]] for column in columns))


def group_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort each bucket's `suffixes` by their first `window` bytes, most significant digit first.

    Each pass sorts the remaining tied groups by their next digit and drops singleton groups. Returns the
    suffixes still tied at the end, in sorted order, and a mask marking the start of each group of equal
    windows. Suffixes in the same bucket must be contiguous.
    """
    if len(suffixes) >= MAX_SUFFIXES:
        raise ValueError(f"cannot sort {len(suffixes)} suffixes at once")
    width = min(DIGIT_BYTES, window)
    digits = np.zeros(len(data) - width + 1, np.uint64)
    for byte_offset in range(width):
        digits <<= np.uint64(8)
        digits |= data[byte_offset : byte_offset + len(digits)]
    is_group_start = is_run_start(buckets)
    for depth in [*range(0, window - width, width), window - width]:
        keys = (
            np.cumsum(is_group_start, dtype=np.uint64) << np.uint64(8 * width)
            | digits[depth:][suffixes]
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = is_run_start(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        is_group_start = is_group_start[is_tied]
        if not len(suffixes):
            break
    return suffixes, is_group_start


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to `width` elements, at most doubling it per step."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _sliding_hashes(
    data: np.ndarray, width: int, multipliers: np.ndarray
) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step, multiplier in zip(_doubling_steps(width), multipliers):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * multipliers[-1]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every `width` consecutive hashes, comparing high bits only. Ties take the lowest index."""
    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(width):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    return (min_keys & (np.uint64(1) << _POSITION_BITS) - np.uint64(1)).view(np.int64)
