"""Seeded exact-size sampling, and masks that set values to null in sampled rows.

Rows are ranked by a seeded hash of their unique key. Only the threshold hash is looked up;
sampling is then a simple filter, so the table is neither sorted nor shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.sqltext import array_of, literal, quoted, seeded_hash
from foldmill.operators.ranks import RankSelector

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mask:
    """A rule that sets all `columns` to null in one sample of rows, marked by the boolean column `flag`."""

    flag: str
    columns: tuple[str, ...]
    fraction: float
    seed: int


def sample_size(fraction: float, n_rows: int) -> int:
    """Return `fraction * n_rows`, computed in double precision and rounded half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie in 0..1, not {fraction}")
    return round(fraction * n_rows)


def _build_sample_predicates(
    df: DataFrame, keys: Sequence[str], sample_specs: Sequence[tuple[float, int]]
) -> list[str]:
    """Build a SQL predicate for each (fraction, seed) that matches exactly that fraction of the rows."""
    hash_exprs = [seeded_hash(keys, seed) for _, seed in sample_specs]
    selector = RankSelector(
        df.selectExpr(f"posexplode({array_of(hash_exprs)}) AS (series, value)")
    )
    cutoff_ranks = [
        sample_size(fraction, selector.n_values[0]) - 1 for fraction, _ in sample_specs
    ]
    thresholds = selector.select(
        (series, rank) for series, rank in enumerate(cutoff_ranks) if rank >= 0
    )
    return [
        (
            f"{hash_exprs[series]} <= {literal(thresholds[series, rank])}"
            if rank >= 0
            else "FALSE"
        )
        for series, rank in enumerate(cutoff_ranks)
    ]


def sample_exact(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 42
) -> DataFrame:
    """Sample exactly `sample_size(fraction, n)` of the n rows, without replacement."""
    (predicate,) = _build_sample_predicates(df, keys, [(fraction, seed)])
    return df.where(predicate)


def mask_values(df: DataFrame, keys: Sequence[str], masks: Sequence[Mask]) -> DataFrame:
    """Add each mask's flag and set its columns to null in flagged rows. Missing columns are skipped."""
    if not masks:
        return df
    predicates = _build_sample_predicates(
        df, keys, [(mask.fraction, mask.seed) for mask in masks]
    )
    for mask, predicate in zip(masks, predicates, strict=True):
        if missing_cols := [name for name in mask.columns if name not in df.columns]:
            log.warning("not blanking absent columns: %s", ", ".join(missing_cols))
        is_unmasked = ~F.col(quoted(mask.flag))
        masked_cols = {
            name: F.when(is_unmasked, F.col(quoted(name)))
            for name in mask.columns
            if name not in missing_cols
        }
        df = df.withColumn(mask.flag, F.expr(predicate)).withColumns(masked_cols)
    return df
