"""Exact order statistics and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from foldmill.functions.frames import (
    ResultTooLargeError,
    collect_arrow_at_most,
    create_local_df,
)
from foldmill.functions.sqltext import round_to_significant_bits
from foldmill.sources.files import checkpointed

# The initial histogram keeps COARSE_BITS significant bits of each value. If that yields too many
# buckets (many series or a wide range of magnitudes), it is rebuilt with FEWEST_BITS.
COARSE_BITS, FEWEST_BITS = 9, 2
MAX_COARSE_BUCKETS = 2_000_000
# A bucket is split into this many equal-width bins, or into individual values once it is small enough.
STEPS = 8_192
MAX_LISTED_VALUES = 200_000

SLICE_ROWS = 2_000_000
# Above this many large groups, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_GROUPS = 100_000


class _Bucket(NamedTuple):
    """A histogram bucket of one series: `size` values in [`low`, `high`], starting at rank `start`."""

    series: Hashable
    low: float
    high: float
    start: int
    size: int


class RankSelector:
    """Selects values by rank from a bounded number of series without sorting them.

    `values` has a `series` column and a `value` column (finite double or long). Nulls are not ranked.
    The constructor runs one scan to compute `n_values`, `n_nulls` and a coarse histogram per series.
    """

    def __init__(self, values: DataFrame):
        self._values = values
        try:
            self._bits = COARSE_BITS
            histogram = self._coarse_histogram()
        except ResultTooLargeError:
            self._bits = FEWEST_BITS
            histogram = self._coarse_histogram()
        self._coarse: dict[Hashable, list[_Bucket]] = defaultdict(list)
        self.n_values, self.n_nulls = Counter(), Counter()
        for series, low, high, size in zip(
            *histogram.to_pydict().values(), strict=True
        ):
            series = tuple(series.values()) if isinstance(series, dict) else series
            if low is None:
                self.n_nulls[series] += size
            else:
                self._coarse[series].append(
                    _Bucket(series, low, high, self.n_values[series], size)
                )
                self.n_values[series] += size

    def select(
        self, targets: Iterable[tuple[Hashable, int]], rank_error: float = 0.0
    ) -> dict:
        """Return the value at each (series, zero-based rank), within a relative error of `rank_error` in rank.

        Each additional scan refines only the buckets containing a target rank and shuffles only counts.
        A trillion values take about four scans in total. Tightly clustered values take a few more,
        since each scan resolves at least 13 more bits.
        """
        target_buckets = {}
        for series, rank in targets:
            buckets = self._coarse[series]
            target_buckets[series, rank] = buckets[
                bisect.bisect_right(buckets, rank, key=lambda bucket: bucket.start) - 1
            ]
        while True:
            unresolved = defaultdict(list)
            for (series, rank), bucket in target_buckets.items():
                if (
                    bucket.low < bucket.high
                    and bucket.size > rank_error * self.n_values[series]
                ):
                    unresolved[bucket].append(rank - bucket.start)
            if not unresolved:
                return {target: bucket.low for target, bucket in target_buckets.items()}
            target_buckets |= self._refine(unresolved)

    def _refine(
        self, offsets: Mapping[_Bucket, list[int]]
    ) -> dict[tuple[Hashable, int], _Bucket]:
        """Split each bucket and return the sub-bucket containing each offset, keyed by (series, rank)."""
        buckets = list(offsets)
        value_type = self._values.schema["value"].dataType
        ranges = create_local_df(
            self._values.sparkSession,
            [
                (
                    *bucket[:3],
                    STEPS if bucket.size > MAX_LISTED_VALUES else 2**52,
                    index,
                    offsets[bucket],
                )
                for index, bucket in enumerate(buckets)
            ],
            StructType([self._values.schema["series"]])
            .add("low", value_type)
            .add("high", value_type)
            .add("steps", "long")
            .add("range", "integer")
            .add("offsets", ArrayType(LongType())),
        )
        # Each range lies within one coarse bucket, so a value is only compared with ranges in the same bucket.
        bucketed_ranges = F.broadcast(
            ranges.drop("offsets").withColumn("bucket", self._coarse_step("low"))
        )
        joined_df = self._values.withColumn("bucket", self._coarse_step("value")).join(
            bucketed_ranges, ["series", "bucket"]
        )
        in_range_df = joined_df.where("value >= low AND value <= high")
        matched_bins = (
            _histogram(
                in_range_df,
                "range",
                F.expr("floor((value - low) / (high - low) * steps)"),
            )
            .selectExpr(
                "*",
                "sum(size) OVER (PARTITION BY range ORDER BY step ROWS UNBOUNDED PRECEDING) AS stop",
            )
            .selectExpr("range", "low", "high", "stop - size AS start", "size")
            .join(
                F.broadcast(ranges.selectExpr("range", "explode(offsets) AS wanted")),
                "range",
            )
            .where("wanted >= start AND wanted < start + size")
        )
        sub_buckets = {}
        for index, low, high, start, size, offset in matched_bins.collect():
            series, _, _, parent_start, _ = buckets[index]
            sub_buckets[series, parent_start + offset] = _Bucket(
                series, low, high, parent_start + start, size
            )
        if len(sub_buckets) < sum(map(len, offsets.values())):
            raise RuntimeError("the table changed while it was being ranked")
        return sub_buckets

    def _coarse_step(self, column: str) -> Column:
        is_long = isinstance(self._values.schema["value"].dataType, LongType)
        return F.expr(
            f"shiftright({column}, {64 - self._bits})"
            if is_long
            else round_to_significant_bits(column, self._bits)
        )

    def _coarse_histogram(self) -> pa.Table:
        buckets = _histogram(self._values, "series", self._coarse_step("value")).drop(
            "step"
        )
        return collect_arrow_at_most(buckets, MAX_COARSE_BUCKETS, "buckets").sort_by(
            "low"
        )


def _histogram(values: DataFrame, key: str, bin_expr: Column) -> DataFrame:
    """Compute the min, max and count per key and bin. `bin_expr` must be non-decreasing in `value`."""
    return values.groupBy(key, bin_expr.alias("step")).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS size"),
    )


@dataclass(frozen=True)
class LargeGroups:
    """Key hashes and total row count of the skewed groups: those with more than `max_rows` rows per `keys`."""

    keys: Sequence[str]
    max_rows: int
    hashes: DataFrame
    n_rows: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int = SLICE_ROWS
    ) -> LargeGroups:
        """Detect large groups by scanning the key columns. `df` may be a superset of the rows to rank."""
        group_counts = (
            df.groupBy(F.xxhash64(_group(keys)).alias("_hash"))
            .count()
            .where(f"count > {max_rows}")
        )
        n_groups, n_rows = group_counts.agg(F.count("*"), F.sum("count")).first()
        hashes = (
            checkpointed(group_counts.drop("count"))
            if n_groups
            else group_counts.drop("count").limit(0)
        )
        return cls(
            keys,
            max_rows,
            F.broadcast(hashes) if n_groups <= MAX_BROADCAST_GROUPS else hashes,
            n_rows or 0,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (rows in small groups, rows in large groups)."""
        join_condition = F.xxhash64(_group(self.keys)) == F.col("_hash")
        return df.join(self.hashes, join_condition, "left_anti"), df.join(
            self.hashes, join_condition, "left_semi"
        )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Mapping[str, Column],
    descending: bool = False,
    large: LargeGroups | None = None,
) -> DataFrame:
    """Sum `measures` per group and distinct value of the numeric, non-null column `order`.

    Each measure `x` produces the columns `x`, `x_running` (inclusive cumulative sum) and `x_total`
    (group total). Equal values are pre-aggregated before the shuffle. The `large` groups, detected
    on all or a subset of `keys`, are range-partitioned, summed in separate tasks and then combined
    using per-slice offsets. Omit `large` only when groups are guaranteed to be small.
    """
    aggregated_df = df.groupBy(*keys, order).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    direction = F.desc if descending else F.asc
    if large and large.n_rows:
        sliced_df = add_range_slices(
            checkpointed(aggregated_df), order, large
        ).withColumn("_group", _group(keys))
        return _accumulate_across_slices(
            sliced_df, keys, order, list(measures), direction
        )
    group_window = Window.partitionBy(*keys).orderBy(direction(order))
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return aggregated_df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_running")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )


def _group(keys: Sequence[str]) -> Column:
    """Pack the key columns into a non-null struct to use as a null-safe join key."""
    return F.struct(F.lit(0).alias("_any"), *keys)


def add_range_slices(df: DataFrame, order: str, large: LargeGroups) -> DataFrame:
    """Add `_slice`: the range partition ID (about `max_rows` rows each) for large groups, otherwise 0."""
    small_df, large_df = large.split(df)
    partitioned_df = large_df.repartitionByRange(
        large.n_rows // large.max_rows + 2, order
    )
    sliced_df = checkpointed(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    return sliced_df.unionByName(small_df.withColumn("_slice", F.lit(0)))


def _accumulate_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: list[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    group_window = Window.partitionBy("_group").orderBy(direction("_slice"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = slice_totals.select(
        "_group",
        "_slice",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_offset"
            )
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(direction(order))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sliced_df.join(offsets, ["_group", "_slice"]).select(
        *keys,
        order,
        *measures,
        *(
            (F.sum(name).over(running_window) + F.col(f"{name}_offset")).alias(
                f"{name}_running"
            )
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )


def add_row_numbers(df: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add global zero-based row numbers by range-partitioning on `order`, a unique column of any sortable type."""
    partitioned_df = checkpointed(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = sorted(partitioned_df.groupBy("_range").count().collect())
    starts = np.cumsum([0] + [size for _, size in partition_sizes]).tolist()
    offset_rows = [
        (partition_id, start)
        for (partition_id, _), start in zip(partition_sizes, starts, strict=False)
    ]
    offsets = F.broadcast(
        create_local_df(df.sparkSession, offset_rows, "_range int, _start long")
    )
    row_number = (
        F.col("_start")
        + F.row_number().over(Window.partitionBy("_range").orderBy(order))
        - 1
    )
    return (
        partitioned_df.join(offsets, "_range")
        .withColumn(output_col, row_number)
        .drop("_range", "_start")
    )
