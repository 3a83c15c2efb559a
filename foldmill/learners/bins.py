"""Per-feature quantile binning. The bin edges are the candidate split thresholds for trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldmill.functions.arrow import to_binary_chunks, list_array_to_matrix
from foldmill.functions.sqltext import array_of
from foldmill.operators.ranks import RankSelector

MAX_BINS = 128
# Pack rows into records of about this size to amortize the fixed per-record cost of a scan.
CHUNK_BYTES = 4_096


def compute_quantile_edges(
    df: DataFrame, n_features: int, scopes: Sequence[str]
) -> np.ndarray:
    """Compute bin edges with shape (scopes, features, MAX_BINS - 1); each scope is a SQL filter predicate.

    Edges are exact quantiles, so the bins are independent of partitioning and of a feature's
    offset or scale.
    """
    scoped_df = df.selectExpr(
        "features", f"posexplode({array_of(scopes)}) AS (scope, inside)"
    ).where("inside")
    values_df = scoped_df.selectExpr(
        "scope", "posexplode(features) AS (feature, value)"
    )
    selector = RankSelector(
        values_df.selectExpr(f"scope * {n_features} + feature AS series", "value")
    )
    ranks_by_series = {
        series: ((n * np.arange(1, MAX_BINS) - 1) // MAX_BINS).tolist()
        for series, n in selector.n_values.items()
    }
    quantiles = selector.select(
        (series, rank) for series, ranks in ranks_by_series.items() for rank in ranks
    )
    edges = np.zeros((len(scopes) * n_features, MAX_BINS - 1))
    for series, ranks in ranks_by_series.items():
        edges[series] = [quantiles[series, rank] for rank in ranks]
    return edges.reshape(len(scopes), n_features, -1)


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices with the same shape as `features`. A value <= edge b gets a bin index <= b."""
    columns = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]
    return np.stack(columns, axis=1).astype(np.uint8)


def build_binned_chunks(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Pack training rows into chunks of `n_rows`, binning features by each scope's `edges` into `bins_<scope>`."""
    binary_columns = [
        "labels",
        "draws",
        "fold",
        "inner_folds",
        *(f"bins_{scope}" for scope in range(len(edges))),
    ]

    def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = list_array_to_matrix(batch["features"])
            columns = [
                batch[name].to_numpy()[:, None] for name in ("label", "draw", "fold")
            ]
            columns += [
                list_array_to_matrix(batch["inner_folds"]),
                *(to_bins(features, scope_edges) for scope_edges in edges),
            ]
            starts = np.arange(
                0,
                len(batch),
                math.ceil(CHUNK_BYTES / sum(column[0].nbytes for column in columns)),
            )
            packed = (
                to_binary_chunks(column.ravel(), starts * column.shape[1])
                for column in columns
            )
            yield pa.record_batch(
                [np.diff(starts, append=len(batch)), *packed],
                ["n_rows", *binary_columns],
            )

    fold_exprs = (
        "CAST(fold AS INT) AS fold",
        "CAST(inner_folds AS ARRAY<INT>) AS inner_folds",
    )
    schema = ", ".join(["n_rows long", *(f"{name} binary" for name in binary_columns)])
    return df.selectExpr("label", "draw", "features", *fold_exprs).mapInArrow(
        pack_chunks, schema
    )
