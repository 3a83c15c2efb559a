"""Training dataset and its cross-validation splits."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldmill.functions.frames import require_columns, spread
from foldmill.functions.jobs import run_concurrently
from foldmill.functions.sqltext import is_finite, quoted, seeded_hash
from foldmill.learners.bins import MAX_BINS, build_binned_chunks, compute_quantile_edges
from foldmill.operators.folds import (
    Folding,
    FoldPlan,
    stratified_fold_sizes,
    plan_folds,
)
from foldmill.sources.files import checkpointed

# Approximate minimum rows per partition when repartitioning a small table across cores.
MIN_PARTITION_ROWS = 2_000
# Capped because models store parameters for every class.
MAX_CLASSES = 2_000


@dataclass(frozen=True)
class Split:
    """The train/test split for one fit.

    `Split()` trains on every row, `Split(f)` holds out outer fold f, and `Split(f, i)` holds out
    inner fold i of that fold's training rows.
    """

    outer: int = 0
    inner: int = 0

    @property
    def train(self) -> str:
        return (
            f"inner_folds[{self.outer - 1}] NOT IN (0, {self.inner})"
            if self.inner
            else f"fold != {self.outer}"
        )

    @property
    def test(self) -> str:
        return (
            f"inner_folds[{self.outer - 1}] = {self.inner}"
            if self.inner
            else f"fold = {self.outer}"
        )

    def masks(
        self, fold: np.ndarray, inner_folds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks equivalent to the `train` and `test` SQL predicates."""
        if not self.inner:
            return fold != self.outer, fold == self.outer
        inner = inner_folds[:, self.outer - 1]
        return (inner != 0) & (inner != self.inner), inner == self.inner


@dataclass(frozen=True)
class FitSpec:
    """The split and full set of hyperparameters for training one model."""

    split: Split
    params: dict


@dataclass(eq=False)
class TrainingSet:
    """Checkpointed training data: key columns, `label`, `features`, `fold`, `inner_folds` and the key hash `draw`."""

    rows: DataFrame
    keys: Sequence[str]
    class_sizes: Sequence[int]
    n_features: int
    folding: Folding | None
    _bins: tuple[np.ndarray, DataFrame] | None = field(default=None, repr=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    @property
    def n_classes(self) -> int:
        return len(self.class_sizes)

    @property
    def outer_folds(self) -> range:
        return range(1, self.folding.outer + 1 if self.folding else 1)

    @cached_property
    def n_partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def fingerprint(self) -> str:
        """Return a fingerprint of the keys, labels, features and folds that is independent of row order."""
        digest = self.rows.selectExpr(
            "bit_xor(xxhash64(draw, label, features, fold, inner_folds))"
        ).first()[0]
        return f"{self.n_rows} rows, {self.n_classes} classes, {digest % 2**64:016x}"

    def sizes(self, split: Split) -> tuple[int, int]:
        """Return the training and test row counts for a split."""
        n_train, n_test = self.n_rows, 0
        if split.outer:
            n_test = stratified_fold_sizes({0: n_train}, self.folding.outer)[0][
                split.outer - 1
            ]
            n_train -= n_test
        if split.inner:
            n_test = stratified_fold_sizes({0: n_train}, self.folding.inner)[0][
                split.inner - 1
            ]
            n_train -= n_test
        return n_train, n_test

    def bin_edges(self, split: Split, n_bins: int) -> np.ndarray:
        """Return the upper edges of the quantile bins, one row per feature, computed without the outer test fold."""
        edges, _ = self._edges_and_runs()
        step = MAX_BINS // n_bins
        return edges[split.outer, :, step - 1 :: step]

    @property
    def binned(self) -> DataFrame:
        """The output of `build_binned_chunks` at the finest bin resolution, computed once and reused by all scans."""
        _, binned_df = self._edges_and_runs()
        return binned_df

    def _edges_and_runs(self) -> tuple[np.ndarray, DataFrame]:
        with self._lock:
            if self._bins is None:
                train_filters = [Split(outer).train for outer in (0, *self.outer_folds)]
                edges = compute_quantile_edges(
                    self.rows, self.n_features, train_filters
                )
                self._bins = edges, checkpointed(build_binned_chunks(self.rows, edges))
        return self._bins


def build_training_set(
    df: DataFrame,
    keys: Sequence[str],
    fold_config: Folding | None = None,
    n_classes: int | None = None,
    folds: FoldPlan | None = None,
) -> TrainingSet:
    """Validate and checkpoint a DataFrame with unique `keys`, class codes in `label` and finite `features` arrays.

    Without `fold_config`, the result only supports fitting on all rows. Pass `folds` to reuse a fold plan
    built for the same rows, and `n_classes` if the highest class codes may be absent.
    """
    require_columns(df, [*keys, "label", "features"])
    if not isinstance(df.schema["label"].dataType, IntegralType):
        raise ValueError("label must hold integer class codes")
    df = df.selectExpr(
        *map(quoted, keys),
        "CAST(label AS INT) AS label",
        "CAST(features AS ARRAY<DOUBLE>) AS features",
    )

    def assign_folds() -> DataFrame:
        if fold_config is None:
            return df.selectExpr("*", "1 AS fold", "array(0) AS inner_folds")
        return (folds or plan_folds(df, keys, "label", fold_config)).apply(df)

    (class_sizes, n_features), training_df = run_concurrently(
        df.sparkSession, lambda: _validate_and_get_shape(df, n_classes), assign_folds
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2, min(n_cores, sum(class_sizes) // MIN_PARTITION_ROWS))
    training_df = spread(
        training_df.withColumn("draw", F.expr(seeded_hash(keys, 0))), n_partitions
    )
    return TrainingSet(
        checkpointed(training_df), keys, class_sizes, n_features, fold_config
    )


def _validate_and_get_shape(
    df: DataFrame, n_classes: int | None
) -> tuple[list[int], int]:
    """Return the row count per class and the feature count. Raise `ValueError` on empty input or an invalid row."""
    is_valid_label = (
        f"label >= 0 AND label < {min(n_classes or MAX_CLASSES, MAX_CLASSES)}"
    )
    all_finite = f"forall(features, x -> {is_finite('x')})"
    checks_df = df.selectExpr(
        f"IF({is_valid_label}, label, -1) AS code",
        f"IF({all_finite}, size(features), 0) AS width",
    )
    class_stats = (
        checks_df.groupBy("code")
        .agg(F.count("*"), F.min("width"), F.max("width"))
        .collect()
    )
    class_sizes = {code: size for code, size, *_ in class_stats}
    widths = {width for row in class_stats for width in row[2:]}
    if not class_stats:
        raise ValueError("the table has no rows")
    if -1 in class_sizes or 0 in widths or len(widths) > 1:
        raise ValueError(
            "every row needs a class code from 0 and the same number of finite features"
        )
    return [
        class_sizes.get(code, 0) for code in range(n_classes or max(class_sizes) + 1)
    ], widths.pop()
