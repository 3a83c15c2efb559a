"""Column functions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int = 4) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so the result is independent of row order and equal inputs tie exactly."""
    return F.sum(value.cast("decimal(38, 20)")).cast("double")


def array_argmax(array_column: str) -> Column:
    """Return the zero-based index of the first maximum in an array column."""
    return (F.array_position(array_column, F.array_max(array_column)) - 1).cast("int")


def position_in(name: str, order: Sequence[str]) -> Column:
    """Return the one-based position of a column's value in `order`; unlisted values sort last."""
    position = F.array_position(F.lit(list(order)), F.col(name))
    return F.when(position > 0, position).otherwise(len(order) + 1)
