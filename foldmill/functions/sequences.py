"""Grouping and chunking helpers for sliceable objects: lists, arrays and Arrow batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def group_indices_by(
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[int]]:
    """Group item indices by key, with keys in order of first appearance."""
    groups = defaultdict(list)
    for idx, item in enumerate(items):
        groups[key(item)].append(idx)
    return dict(groups)


def chunks(items: Sequence[Item], size: int) -> list[Sequence[Item]]:
    """Split `items` into consecutive slices of at most `size` items. A `size` below 1 is treated as 1."""
    size = max(1, size)
    return [items[start : start + size] for start in range(0, len(items), size)]
