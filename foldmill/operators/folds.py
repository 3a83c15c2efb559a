"""Shuffled, stratified folds for standard and nested cross-validation.

Each class is ordered by a seeded hash of the unique row key and split into one range per fold.
Only the hashes at the range boundaries are looked up, so fold assignment is a projection and never
moves a whole class to a single partition, regardless of its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import ResultTooLargeError
from foldmill.functions.sqltext import (
    array_of,
    count_true,
    literal,
    quoted,
    seeded_hash,
)
from foldmill.operators.dictionaries import MAX_LISTED
from foldmill.operators.encoding import has_label
from foldmill.operators.ranks import RankSelector, add_row_numbers
from foldmill.sources.files import checkpointed


@dataclass(frozen=True)
class Folding:
    """Fold counts and random seed. Set `inner=0` to disable inner folds."""

    outer: int = 5
    inner: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.outer < 2 or (self.inner < 2 and self.inner != 0):
            raise ValueError("cross-validation needs at least two folds")

    def inner_seed(self, outer_fold: int) -> int:
        """Return a distinct seed for shuffling the training rows of the given outer fold."""
        return self.seed + 100 + outer_fold


def stratified_fold_sizes(
    class_sizes: Mapping[Hashable, int], n_folds: int
) -> dict[Hashable, list[int]]:
    """Return row counts per class and fold, using round-robin allocation that continues across the sorted classes."""
    sizes, offset = {}, 0
    for label, count in sorted(class_sizes.items()):
        sizes[label] = [
            count // n_folds + ((fold - offset) % n_folds < count % n_folds)
            for fold in range(n_folds)
        ]
        offset += count
    return sizes


@dataclass(frozen=True)
class FoldPlan:
    """SQL expressions that assign folds by key and target, valid for any DataFrame with the rows used for planning."""

    target: str
    fold: str
    inner_folds: str

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to labelled rows and add `fold` and `inner_folds`, both numbered from 1.

        `inner_folds` has one entry per outer fold: the row's inner fold within that fold's
        training set, or 0 if the row is held out or inner folds are disabled.
        """
        folds_df = df.where(has_label(df, self.target)).withColumn(
            "fold", F.expr(self.fold)
        )
        return folds_df.withColumn("inner_folds", F.expr(self.inner_folds))


def plan_folds(
    df: DataFrame, keys: Sequence[str], target: str, folding: Folding = Folding()
) -> FoldPlan:
    """Plan stratified folds whose sizes differ by at most one, both overall and within each class."""
    labelled_df = df.where(has_label(df, target))
    (fold_expr,) = _build_fold_exprs(
        labelled_df, target, [seeded_hash(keys, folding.seed)], folding.outer
    )
    inner_exprs = ["0"] * folding.outer
    if folding.inner:
        hash_exprs = [
            f"IF(fold = {outer}, NULL, {seeded_hash(keys, folding.inner_seed(outer))})"
            for outer in range(1, folding.outer + 1)
        ]
        exprs = _build_fold_exprs(
            labelled_df.withColumn("fold", F.expr(fold_expr)),
            target,
            hash_exprs,
            folding.inner,
        )
        inner_exprs = [
            f"IF(fold = {outer}, 0, {expr})"
            for outer, expr in enumerate(exprs, start=1)
        ]
    return FoldPlan(target, fold_expr, array_of(inner_exprs))


def assign_folds(
    df: DataFrame, keys: Sequence[str], target: str, folding: Folding = Folding()
) -> DataFrame:
    """Plan and apply folds, falling back to an equivalent sort-based assignment if there are too many classes."""
    try:
        return plan_folds(df, keys, target, folding).apply(df)
    except ResultTooLargeError:
        return _assign_folds_by_sort(
            df.where(has_label(df, target)), keys, target, folding
        )


def _assign_folds_by_sort(
    df: DataFrame, keys: Sequence[str], target: str, folding: Folding
) -> DataFrame:
    def add_fold_column(
        input_df: DataFrame, is_held_out: str, seed: int, n_folds: int
    ) -> DataFrame:
        """Add the fold number as `_dealt`, by rank within class and `stratified_fold_sizes`; held-out rows get 0."""
        keyed_df = input_df.withColumn(
            "_class",
            F.expr(f"struct({is_held_out} AS sits_out, {quoted(target)} AS name)"),
        )
        hashed_df = keyed_df.withColumn(
            "_order", F.expr(f"struct(_class, {seeded_hash(keys, seed)})")
        )
        ranked_df = checkpointed(
            add_row_numbers(hashed_df, "_order", "_turn").drop("_order")
        )
        stats_df = checkpointed(
            ranked_df.groupBy("_class").agg(
                F.min("_turn").alias("_first"), F.count("*").alias("_n")
            )
        )
        sizes = (
            f"_n DIV {n_folds} + int(pmod({i} - _first, {n_folds}) < _n % {n_folds})"
            for i in range(n_folds)
        )
        fold_index = count_true(
            f"_turn - _first >= {bound}"
            for bound in itertools.accumulate(sizes, "{} + {}".format)
        )
        fold = F.expr(f"IF(_class.sits_out, 0, 1 + {fold_index})")
        return (
            ranked_df.join(stats_df, "_class")
            .withColumn("_dealt", fold)
            .drop("_class", "_turn", "_first", "_n")
        )

    folds_df = add_fold_column(df, "FALSE", folding.seed, folding.outer).withColumns(
        {"fold": F.col("_dealt"), "inner_folds": F.array().cast("array<int>")}
    )
    for outer in range(1, folding.outer + 1):
        if folding.inner:
            folds_df = add_fold_column(
                folds_df, f"fold = {outer}", folding.inner_seed(outer), folding.inner
            )
        inner_fold = F.col("_dealt") if folding.inner else 0
        folds_df = folds_df.withColumn(
            "inner_folds", F.array_append("inner_folds", inner_fold)
        )
    return folds_df.drop("_dealt")


def _build_fold_exprs(
    df: DataFrame, target: str, hash_exprs: Sequence[str], n_folds: int
) -> list[str]:
    """Build the fold number SQL for each hash expression. Rows with a null hash do not affect the fold boundaries."""
    hashes_df = df.selectExpr(
        f"{quoted(target)} AS class",
        f"posexplode({array_of(hash_exprs)}) AS (shuffle, value)",
    )
    selector = RankSelector(
        hashes_df.selectExpr("struct(shuffle, class) AS series", "value")
    )
    if len(selector.n_values) > MAX_LISTED * len(hash_exprs):
        raise ResultTooLargeError(f"more than {MAX_LISTED} classes in {target}")
    boundary_ranks = {}
    for hash_index in range(len(hash_exprs)):
        class_sizes = {
            label: count
            for (index, label), count in selector.n_values.items()
            if index == hash_index
        }
        for label, sizes in stratified_fold_sizes(class_sizes, n_folds).items():
            boundary_ranks[hash_index, label] = list(itertools.accumulate(sizes[:-1]))
    boundary_hashes = selector.select(
        (series, rank)
        for series, ranks in boundary_ranks.items()
        for rank in ranks
        if rank < selector.n_values[series]
    )
    bounds = [{} for _ in hash_exprs]
    for (hash_index, label), ranks in boundary_ranks.items():
        # In a small class, some boundary ranks may be past the last row.
        bounds[hash_index][label] = [
            boundary_hashes.get(((hash_index, label), rank)) for rank in ranks
        ]
    return [
        (
            f"1 + size(filter({literal(class_bounds)}[{quoted(target)}], _cut -> _cut <= {expr}))"
            if class_bounds
            else "1"
        )
        for class_bounds, expr in zip(bounds, hash_exprs, strict=True)
    ]


def expand_outer_folds(folds_df: DataFrame) -> DataFrame:
    """Explode each `assign_folds` row into one row per outer fold, with `outer_fold`, `role` and `inner_fold`."""
    other_cols = [
        quoted(name) for name in folds_df.columns if name not in ("fold", "inner_folds")
    ]
    return folds_df.selectExpr(
        "*", "posexplode(inner_folds) AS (_outer, _inner)"
    ).selectExpr(
        *other_cols,
        "_outer + 1 AS outer_fold",
        "IF(fold = _outer + 1, 'test', 'train') AS role",
        "nullif(_inner, 0) AS inner_fold",
    )
