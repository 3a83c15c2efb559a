"""Clean numeric columns: drop sparse columns, impute missing values, clip outliers and standardize.

Null, NaN and infinite values are all treated as missing. Fitting scans all columns together and stores a few
statistics per column; the transform is a single projection with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import require_columns
from foldmill.functions.sqltext import (
    array_of,
    count_true,
    finite_or_null,
    literal,
    quoted,
    codegen_barrier,
)
from foldmill.operators.quartiles import (
    Quartiles,
    column_quartiles,
    unpivot_expressions,
)
from foldmill.operators.stages import FittedStage, Stage

log = logging.getLogger(__name__)

# Columns with more than this percentage of missing values are dropped instead of imputed.
MAX_PERCENT_MISSING = 30


@dataclass(frozen=True)
class ColumnRule:
    """Cleaning parameters for one column. A step is skipped if its parameters are None."""

    name: str
    n_missing: int | None = None
    fill: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None
    n_below: int | None = None
    n_above: int | None = None
    mean: float | None = None
    deviation: float | None = None

    def clipped_to(self, quartiles: Quartiles) -> ColumnRule:
        """Return this rule with the IQR fences set, or unchanged if the IQR is zero (no value is an outlier)."""
        lower, upper = quartiles.fences
        return (
            replace(self, lower_fence=lower, upper_fence=upper)
            if quartiles.iqr
            else self
        )

    @property
    def filled(self) -> str:
        return (
            finite_or_null(self.name)
            if self.fill is None
            else f"coalesce({finite_or_null(self.name)}, {literal(self.fill)})"
        )

    @property
    def is_low(self) -> str:
        return f"{self.filled} < {literal(self.lower_fence)}"

    @property
    def is_high(self) -> str:
        return f"{self.filled} > {literal(self.upper_fence)}"

    @property
    def cleaned(self) -> str:
        expr = self.filled
        if self.lower_fence is not None:
            expr = f"least(greatest({expr}, {literal(self.lower_fence)}), {literal(self.upper_fence)})"
            if self.fill is None:
                # greatest() skips nulls, which would replace a missing value with the lower fence.
                expr = f"IF({self.filled} IS NULL, NULL, {expr})"
        if self.mean is not None:
            expr = f"({expr} - {literal(self.mean)}) / {literal(self.deviation)}"
        return expr


@dataclass(eq=False)
class CleanerModel(FittedStage):
    """Applies the cleaning rules row by row to any DataFrame that has the fitted columns."""

    rules: list[ColumnRule]
    n_rows: int | None = None
    dropped: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [rule.name for rule in self.rules]

    @property
    def missing_counts(self) -> dict[str, int]:
        """The number of missing values per column at fit time, including dropped columns."""
        return {rule.name: rule.n_missing for rule in self.rules} | self.dropped

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        cleaned_exprs = {
            rule.name: f"{rule.cleaned} AS {quoted(rule.name)}" for rule in self.rules
        }
        output_columns = [name for name in dataset.columns if name not in self.dropped]
        return dataset.selectExpr(
            *(cleaned_exprs.get(name, quoted(name)) for name in output_columns)
        )

    def n_filled(self) -> Column:
        """Count the values that would be imputed in each raw input row."""
        return F.expr(
            count_true(
                f"{finite_or_null(rule.name)} IS NULL"
                for rule in self.rules
                if rule.fill is not None
            )
        )

    def n_clipped(self) -> Column:
        """Count the values that would be clipped in each raw input row."""
        return F.expr(
            codegen_barrier(
                count_true(f"{rule.is_low} OR {rule.is_high}" for rule in self.rules)
            )
        )

    def outliers(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per value strictly outside its column's fences, with the fence it crosses."""
        key_columns = [quoted(key) for key in keys]
        return (
            unpivot_with_fences(df, self.rules, key_columns)
            .where("value < lower_fence OR value > upper_fence")
            .selectExpr(
                *key_columns,
                f"{literal(self.columns)}[series] AS measure",
                "value AS observed",
                "IF(value < lower_fence, 'low', 'high') AS side",
                "IF(value < lower_fence, lower_fence, upper_fence) AS fence",
            )
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> CleanerModel:
        return cls(
            [ColumnRule(**rule) for rule in data["rules"]],
            data["n_rows"],
            data["dropped"],
        )


@dataclass(eq=False)
class Cleaner(Stage):
    """Fits up to three cleaning steps, each on the output of the previous one.

    impute: fill missing values with the median, or with `empty_fill` if all of a column's values are missing.
    clip: clamp to the IQR fences, unless the IQR is zero.
    scale: subtract the mean and divide by the population standard deviation; constant columns become 0.

    Columns with more than `max_percent_missing` percent missing values are dropped first. Columns absent from
    the input are ignored. `exact=False` uses approximate quartiles, which saves scans of a large table.
    """

    columns: Sequence[str]
    impute: bool = False
    clip: bool = False
    scale: bool = False
    max_percent_missing: float | None = None
    empty_fill: float | None = None
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        input_columns = set(dataset.columns)
        if missing_columns := [
            name for name in self.columns if name not in input_columns
        ]:
            log.warning("not cleaning absent columns: %s", ", ".join(missing_columns))
        columns = [name for name in self.columns if name in input_columns]
        if self.impute or self.clip or self.max_percent_missing is not None:
            model = self._from_quartiles(
                column_quartiles(dataset, columns, self.exact, self.impute)
            )
        else:
            model = CleanerModel([ColumnRule(name) for name in columns])
        return (
            replace(model, rules=compute_rule_stats(dataset, model.rules))
            if self.scale
            else model
        )

    def _from_quartiles(
        self, quartiles_by_column: dict[str, Quartiles]
    ) -> CleanerModel:
        model = CleanerModel([])
        for name, quartiles in quartiles_by_column.items():
            model.n_rows = quartiles.n_present + quartiles.n_missing
            threshold = self.max_percent_missing
            if (
                threshold is not None
                and 100 * quartiles.n_missing > threshold * model.n_rows
            ):
                model.dropped[name] = quartiles.n_missing
                continue
            fill_value = quartiles.median if quartiles.n_present else self.empty_fill
            rule = ColumnRule(
                name, quartiles.n_missing, fill=fill_value if self.impute else None
            )
            model.rules.append(rule.clipped_to(quartiles) if self.clip else rule)
        return model


def compute_rule_stats(df: DataFrame, rules: Sequence[ColumnRule]) -> list[ColumnRule]:
    """Return the rules with outlier counts and the post-clipping mean and standard deviation, using one scan."""
    clipped_expr = "IF(value < lower_fence, lower_fence, IF(value > upper_fence, upper_fence, value))"
    # Centering on the median keeps the mean numerically stable for low-variance columns far from zero.
    center_expr = f"{literal([rule.fill or 0.0 for rule in rules])}[series]"
    stats_df = (
        unpivot_with_fences(df, rules)
        .selectExpr(
            "*",
            f"{clipped_expr} AS clipped",
            f"{clipped_expr} - {center_expr} AS distance",
        )
        .groupBy("series")
        .agg(
            F.expr("count_if(value < lower_fence) AS n_below"),
            F.expr("count_if(value > upper_fence) AS n_above"),
            F.expr(
                f"IF(min(clipped) = max(clipped), min(clipped), {center_expr} + avg(distance)) AS mean"
            ),
            F.expr(
                "IF(stddev_pop(distance) > 0, stddev_pop(distance), 1D) AS deviation"
            ),
        )
    )
    stats = {
        row.pop("series"): row for row in (row.asDict() for row in stats_df.collect())
    }
    return [
        replace(rule, **stats.get(series, {"n_below": 0, "n_above": 0}))
        for series, rule in enumerate(rules)
    ]


def unpivot_with_fences(
    df: DataFrame, rules: Sequence[ColumnRule], key_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the imputed columns to one row per value, with that column's lower and upper fences."""
    fence_exprs = (
        f"CAST({array_of(literal(getattr(rule, fence)) for rule in rules)} AS ARRAY<DOUBLE>)[series] AS {fence}"
        for fence in ("lower_fence", "upper_fence")
    )
    return unpivot_expressions(
        df, [rule.filled for rule in rules], key_columns
    ).selectExpr("*", *fence_exprs)
