"""Aggregations for per-class histograms, density curves and scatter plots.

Each result has a bounded size per class, so it can be plotted regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.sqltext import array_of, finite_or_null, literal, quoted
from foldmill.operators.quartiles import unpivot_expressions
from foldmill.operators.ranks import MAX_BROADCAST_GROUPS
from foldmill.sources.files import checkpointed

# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak, so its contribution is negligible.
KERNEL_CUTOFF = 12


def _compute_min_max(df: DataFrame, exprs: Sequence[str]) -> tuple[list, list]:
    """Return the minimum and maximum of each expression, defaulting to 0 if it is always null."""
    agg_exprs = (
        array_of(f"coalesce({agg_func}({expr}), 0D)" for expr in exprs)
        for agg_func in ("min", "max")
    )
    return tuple(df.selectExpr(*agg_exprs).first())


def _bin_index_sql(expr: str, low: str, high: str, n_bins: int) -> str:
    """Build the SQL for a value's 1-based equal-width bin index. The last bin includes `high`."""
    bin_index = (
        f"least(1 + floor(({expr} - {low}) / ({high} - {low}) * {n_bins}), {n_bins})"
    )
    return f"CAST(IF({high} > {low}, {bin_index}, 1) AS INT)"


def class_histogram(
    df: DataFrame, columns: Sequence[str], target: str, n_bins: int
) -> DataFrame:
    """Return `n_rows` per `measure`, class and non-empty `bin`. All classes share the same bin edges."""
    exprs = [finite_or_null(name) for name in columns]
    low, high = (f"{literal(bounds)}[series]" for bounds in _compute_min_max(df, exprs))
    counts = (
        unpivot_expressions(df, exprs, keep=[quoted(target)])
        .where("value IS NOT NULL")
        .groupBy(
            "series",
            quoted(target),
            F.expr(_bin_index_sql("value", low, high, n_bins)).alias("bin"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.selectExpr(
        f"{literal(list(columns))}[series] AS measure",
        quoted(target),
        "bin",
        f"{low} + (bin - 1) * ({high} - {low}) / {n_bins} AS bin_low",
        f"{low} + bin * ({high} - {low}) / {n_bins} AS bin_high",
        "n_rows",
    )


def class_grid(
    df: DataFrame, axes: Mapping[str, str], target: str, n_cells: int
) -> DataFrame:
    """Return `n_rows` per class and non-empty grid cell. `axes` maps output columns to SQL expressions.

    An axis that is null or constant puts every row in cell 1.
    """
    mins, maxes = _compute_min_max(df, list(axes.values()))
    cell_columns = (
        F.expr(_bin_index_sql(expr, literal(low), literal(high), n_cells)).alias(name)
        for (name, expr), low, high in zip(axes.items(), mins, maxes, strict=True)
    )
    return df.groupBy(quoted(target), *cell_columns).agg(F.count("*").alias("n_rows"))


def class_density(df: DataFrame, column: str, target: str, n_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate per class at evenly spaced points `x`, using Scott's rule.

    A class with fewer than two distinct values has no bandwidth and produces no rows.
    """
    values = df.selectExpr(
        f"{quoted(target)} AS class", f"{finite_or_null(column)} AS value"
    )
    agg_exprs = (
        "count(value) AS size",
        "stddev(value) AS deviation",
        "min(value) AS low",
        "max(value) AS high",
    )
    class_stats = checkpointed(values.groupBy("class").agg(*map(F.expr, agg_exprs)))
    n_classes, start, stop = class_stats.selectExpr(
        "count(*)", "nvl(min(low), 0D)", "nvl(max(high), 0D)"
    ).first()
    step = (stop - start) / (n_points - 1)
    kernels = class_stats.where("low < high").selectExpr(
        "class", "size", "deviation * pow(size, -0.2D) AS bandwidth"
    )
    x = f"({literal(start)} + (point - 1) * {literal(step)})"
    first_point, last_point = (
        f"CAST(least(greatest({round_func}((value {sign} {KERNEL_CUTOFF} * bandwidth - {literal(start)})"
        f" / {literal(step)}) + 1, 1), {n_points}) AS INT)"
        for round_func, sign in (("floor", "-"), ("ceil", "+"))
    )
    contributions = (
        values.join(
            F.broadcast(kernels) if n_classes <= MAX_BROADCAST_GROUPS else kernels,
            "class",
        )
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .selectExpr(
            "class",
            "size",
            "bandwidth",
            "point",
            f"({x} - value) / bandwidth AS distance",
        )
        .selectExpr(
            "class",
            "size",
            "bandwidth",
            "point",
            "exp(-0.5D * distance * distance) AS height",
        )
    )
    zero_grid = kernels.selectExpr(
        "*", f"explode(sequence(1, {n_points})) AS point", "0D AS height"
    )
    return (
        contributions.unionByName(zero_grid)
        .groupBy("class", "size", "bandwidth", "point")
        .agg(F.sum("height").alias("height"))
        .selectExpr(
            f"class AS {quoted(target)}",
            "point",
            f"{x} AS x",
            "bandwidth",
            f"height / (size * bandwidth * {literal(math.sqrt(math.tau))}) AS density",
        )
    )
