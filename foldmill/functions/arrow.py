"""Convert between Arrow batches and NumPy arrays inside tasks, and sum arrays across a DataFrame."""

from __future__ import annotations

import gc
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MatrixFunction = Callable[[np.ndarray], np.ndarray]
KeyedArrays = Iterable[tuple[int, np.ndarray]]

# Maximum number of partial sums per key merged by a single task or by the driver.
FAN_IN = 32


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def to_binary_chunks(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Serialize a flat array into binary chunks that begin at the element indices in `starts`."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, values.tobytes()))],
    )


def from_binary_chunks(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Read binary chunks back as one flat array without copying the data."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:stop] if stop else b"", dtype)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, batch) for each group of consecutive rows with equal values in the integer `key_columns`."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in itertools.pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch[start:stop]

    for key, group in itertools.groupby(iter_keyed_slices(), lambda pair: pair[0]):
        first, *rest = (rows for _, rows in group)
        yield key, pa.concat_batches([first, *rest]) if rest else first


def sum_by_key(
    df: DataFrame,
    n_partitions: int,
    map_partition: Callable[[Iterator[pa.RecordBatch]], KeyedArrays],
    dtype: type = float,
) -> dict[int, np.ndarray]:
    """Apply `map_partition` to each partition's batches and sum the flattened arrays it yields by key.

    Uses tree aggregation and collects the totals to the driver, so the number of keys should be small.
    """

    def sum_arrays(arrays: KeyedArrays) -> dict[int, np.ndarray]:
        totals = {}
        for key, array in arrays:
            totals[key] = totals.get(key, 0) + np.ravel(array).astype(dtype, copy=False)
        return totals

    def sum_and_serialize(arrays: KeyedArrays) -> Iterator[pa.RecordBatch]:
        reduce_worker_overhead()
        if totals := sum_arrays(arrays):
            yield pa.record_batch(
                {
                    "key": list(totals),
                    "part": [total.tobytes() for total in totals.values()],
                }
            )

    def deserialize(rows: Iterable[Mapping]) -> KeyedArrays:
        return ((row["key"], np.frombuffer(row["part"], dtype)) for row in rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            deserialize(row for batch in batches for row in batch.to_pylist())
        )

    partial_sums_df = df.mapInArrow(
        lambda batches: sum_and_serialize(map_partition(batches)),
        "key long, part binary",
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
            merge, partial_sums_df.schema
        )
    return sum_arrays(deserialize(partial_sums_df.collect()))


def reduce_worker_overhead() -> None:
    """Reduce garbage collection and allocation overhead in a Python worker that will run hundreds of short tasks."""
    # Workers run garbage collection after every task; freezing avoids rescanning the imported libraries each time.
    if gc.get_freeze_count() < 1_000:
        gc.freeze()
    # After freeing one large array, the C allocator reuses memory instead of returning it to the OS each time.
    np.empty(30_000_000, np.uint8)


def map_vectors(function: MatrixFunction, vector_column: str) -> Column:
    """Apply a matrix-to-matrix function to an array<double> column, one Arrow batch at a time.

    For dense linear algebra this outperforms generated SQL, which needs an expression for every coefficient.
    """

    def apply(column):
        return matrix_to_list_array(
            function(list_array_to_matrix(column)).astype(np.float64)
        )

    return F.arrow_udf(apply, "array<double>")(vector_column)


def map_vectors_by(
    functions: Mapping[int, MatrixFunction],
    key_column: str,
    vector_column: str,
    output_dim: int,
) -> Column:
    """Like `map_vectors`, but select each row's function by the integer `key_column`.

    Every function must return `output_dim` values per row.
    """

    def apply(keys, column):
        matrix = list_array_to_matrix(column)
        results = np.zeros((len(column), output_dim))
        for key, function in functions.items():
            if (mask := keys.to_numpy() == key).any():
                results[mask] = function(matrix[mask])
        return matrix_to_list_array(results)

    return F.arrow_udf(apply, "array<double>")(key_column, vector_column)
