"""Medians, quartiles and outlier detection based on the interquartile range (IQR)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.functions.sqltext import array_of, finite_or_null, literal
from foldmill.operators.ranks import (
    MAX_BROADCAST_GROUPS,
    LargeGroups,
    RankSelector,
    running_totals,
)
from foldmill.sources.files import checkpointed

# Tukey's fences lie this many IQRs below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Maximum rank error of an approximate quartile, as a fraction of the column's value count.
RANK_ERROR = 0.0005
# Maximum number of values per group, across all columns, to collect and sort in memory.
MAX_COLLECTED_VALUES = 4_000_000


@dataclass(frozen=True)
class Quartiles:
    """Counts and quartiles for one column. The quartiles are None if it has no non-missing values."""

    n_present: int
    n_missing: int
    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def fences(self) -> tuple[float, float] | tuple[None, None]:
        if self.iqr is None:
            return None, None
        return self.q1 - IQR_MULTIPLIER * self.iqr, self.q3 + IQR_MULTIPLIER * self.iqr


def unpivot_expressions(
    df: DataFrame, expressions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and expression, with the expression's index as `series` and result as `value`."""
    return df.selectExpr(
        *keep,
        f"posexplode(CAST({array_of(expressions)} AS ARRAY<DOUBLE>)) AS (series, value)",
    )


def column_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    gaps_at_median: bool = False,
) -> dict[str, Quartiles]:
    """Compute linearly interpolated quartiles for multiple columns at once, ignoring null, NaN and infinities.

    `exact=False` allows a rank error of up to RANK_ERROR and takes about two scans regardless of data size.
    `gaps_at_median` returns the quartiles each column would have after median imputation. These are
    derived from the ranks of the non-missing values, which avoids imputing and rescanning the data.
    """
    selector = RankSelector(
        unpivot_expressions(df, [finite_or_null(name) for name in columns])
    )
    n_present = [selector.n_values[series] for series in range(len(columns))]
    n_missing = [selector.n_nulls[series] for series in range(len(columns))]
    layouts = [
        _SortedColumn(n, n_nulls * gaps_at_median)
        for n, n_nulls in zip(n_present, n_missing, strict=True)
    ]
    required_ranks = [
        (series, rank)
        for series, layout in enumerate(layouts)
        for rank in layout.needed_ranks()
    ]
    rank_values = selector.select(required_ranks, 0.0 if exact else RANK_ERROR)
    return {
        name: Quartiles(
            n_present[series],
            n_missing[series],
            **layouts[series].quartiles(
                {
                    rank: rank_values[series, rank]
                    for rank in layouts[series].needed_ranks()
                }
            ),
        )
        for series, name in enumerate(columns)
    }


@dataclass(frozen=True)
class _SortedColumn:
    """The layout of `n` sorted values with `filled` imputed medians inserted in the middle."""

    n: int
    filled: int

    def rank_at(self, position: int) -> int | None:
        """Map a position to its rank among the non-missing values, or None if it holds an imputed median."""
        if position < self.n // 2:
            return position
        return position - self.filled if position >= self.n // 2 + self.filled else None

    def needed_ranks(self) -> set[int]:
        if not self.n:
            return set()
        size = self.n + self.filled
        ranks = {
            self.rank_at(i)
            for name in ("q1", "q3")
            for i in _bounding_ranks(size, QUARTILE_PROBABILITIES[name])
        }
        return (ranks - {None}) | set(
            _bounding_ranks(self.n, QUARTILE_PROBABILITIES["median"])
        )

    def quartiles(self, values: dict[int, float]) -> dict[str, float]:
        if not self.n:
            return {}
        median = _interpolate(self.n, QUARTILE_PROBABILITIES["median"], values.get)
        q1, q3 = (
            _interpolate(
                self.n + self.filled,
                QUARTILE_PROBABILITIES[name],
                lambda i: values.get(self.rank_at(i), median),
            )
            for name in ("q1", "q3")
        )
        return {"q1": q1, "median": median, "q3": q3}


def _bounding_ranks(n: int, probability: float) -> tuple[int, int]:
    return math.floor((n - 1) * probability), math.ceil((n - 1) * probability)


def _interpolate(n: int, probability: float, value_at: Callable[[int], float]) -> float:
    low, high = map(value_at, _bounding_ranks(n, probability))
    return low + (high - low) * ((n - 1) * probability % 1)


def group_outlier_report(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute exact `n`, `q1`, `median`, `q3` and `n_outliers` for each group and `measure` with non-missing values.

    Supports any number of groups of any size, and null keys form their own group. Groups of up to
    `max_values` values are sorted in memory within a task; larger ones use distributed ranking.
    """
    value_exprs = (
        f"{finite_or_null(name)} AS x{series}" for series, name in enumerate(columns)
    )
    keyed_df = df.selectExpr(f"struct({', '.join(keys)}) AS group", *value_exprs)
    max_rows = max(1, max_values // len(columns))
    large_groups = checkpointed(
        keyed_df.groupBy("group").count().where(f"count > {max_rows}").select("group")
    )
    if not (n_large_groups := large_groups.count()):
        report = _outlier_report_from_arrays(keyed_df)
    else:
        large_groups = (
            F.broadcast(large_groups)
            if n_large_groups <= MAX_BROADCAST_GROUPS
            else large_groups
        )
        small_df, large_df = (
            keyed_df.join(large_groups, "group", how)
            for how in ("left_anti", "left_semi")
        )
        report = _outlier_report_from_arrays(small_df).unionByName(
            _outlier_report_from_ranks(large_df, max_rows)
        )
    return report.selectExpr(
        "group.*",
        f"{literal(list(columns))}[series] AS measure",
        "n",
        *QUARTILE_PROBABILITIES,
        "n_outliers",
    )


_FENCE_OFFSET_SQL = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"


def _outlier_report_from_arrays(df: DataFrame) -> DataFrame:
    collect_expr = array_of(f"collect_list({name})" for name in df.columns[1:])

    def build_quantile_expr(name: str) -> str:
        position = f"(size(values) - 1) * {literal(QUARTILE_PROBABILITIES[name])}"
        low, high = (
            f"values[{round_fn}({position})]" for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({position} % 1) AS {name}"

    return (
        df.repartition("group")
        .groupBy("group")
        .agg(F.expr(f"{collect_expr} AS lists"))
        .selectExpr("group", "posexplode(lists) AS (series, values)")
        .where("size(values) > 0")
        .withColumn("values", F.sort_array("values"))
        .selectExpr(
            "*",
            "CAST(size(values) AS BIGINT) AS n",
            *map(build_quantile_expr, QUARTILE_PROBABILITIES),
        )
        .withColumn(
            "outliers",
            F.expr(
                f"filter(values, x -> x < q1 - {_FENCE_OFFSET_SQL} OR x > q3 + {_FENCE_OFFSET_SQL})"
            ),
        )
        .selectExpr(
            "group",
            "series",
            "n",
            *QUARTILE_PROBABILITIES,
            "CAST(IF(q1 < q3, size(outliers), 0) AS BIGINT) AS n_outliers",
        )
    )


def _outlier_report_from_ranks(df: DataFrame, max_rows: int) -> DataFrame:
    values_df = unpivot_expressions(df, df.columns[1:], keep=["group"]).where(
        "value IS NOT NULL"
    )
    large_groups = LargeGroups.find(df, ["group"], max_rows)
    ranked_df = checkpointed(
        running_totals(
            values_df, ["group", "series"], "value", {"n": F.lit(1)}, large=large_groups
        )
    )

    def build_quantile_expr(name: str) -> Column:
        position = f"(n_total - 1) * {literal(QUARTILE_PROBABILITIES[name])}"
        low, high = (
            f"min(IF(n_running > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{low} + ({high} - {low}) * max({position} % 1) AS {name}")

    # Salt the join key with a rank bucket and replicate each group's quartiles per bucket to avoid skew.
    quartiles_df = (
        ranked_df.groupBy("group", "series")
        .agg(
            F.max("n_total").alias("size"),
            *map(build_quantile_expr, QUARTILE_PROBABILITIES),
        )
        .withColumn("stretch", F.expr(f"explode(sequence(0, size DIV {max_rows}))"))
    )
    is_outlier = f"q1 < q3 AND (value < q1 - {_FENCE_OFFSET_SQL} OR value > q3 + {_FENCE_OFFSET_SQL})"
    return (
        ranked_df.withColumn("stretch", F.expr(f"n_running DIV {max_rows}"))
        .join(quartiles_df, ["group", "series", "stretch"])
        .groupBy("group", "series", *QUARTILE_PROBABILITIES)
        .agg(
            F.expr("sum(n) AS n"), F.expr(f"sum(IF({is_outlier}, n, 0)) AS n_outliers")
        )
    )
