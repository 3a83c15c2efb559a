"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and each value's offset. A null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of `flat_bytes`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows that hold `limit` bytes at most, apart from their last row."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return run_slices(starts // limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs from the one before in some column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """The ranges of consecutive rows that are equal in all columns."""
    bounds = [*np.flatnonzero(is_run_start(*columns)).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Call `function` on batches of whole groups, sorted by their integer `keys`. Groups must be bounded.

    Unlike `applyInArrow`, this passes many small groups per call.
    """

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*unfinished, batch])
            last = np.flatnonzero(
                is_run_start(*(rows[key].to_numpy() for key in keys))
            )[-1]
            if last:
                yield from function(rows[:last])
            unfinished = [rows[last:]]
        for rows in unfinished:
            yield from function(rows)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def sum_over_batches(
    df: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """An array of fixed shape, summed over all rows. `add(totals, batch)` adds a batch to its task's totals."""

    def task_totals(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            add(totals, batch)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    partial = df.mapInArrow(task_totals, "cell long, total double")
    sums = partial.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(shape)
    result.ravel()[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return result
