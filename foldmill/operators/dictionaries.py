"""Dictionary encoding: map a column's sorted distinct values to zero-based indices, at any cardinality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.functions.frames import ResultTooLargeError, create_local_df
from foldmill.functions.sqltext import literal, quoted
from foldmill.operators.ranks import add_row_numbers
from foldmill.sources.files import checkpointed
from foldmill.sources.store import Store

# Dictionaries up to this size are inlined as a map literal. Larger ones stay in a DataFrame and are joined.
MAX_LISTED = 2_000


@dataclass(eq=False)
class Dictionary:
    """A value-to-index mapping. `entries` is a sorted list or, if large, a DataFrame of `value` and `position`."""

    entries: list | DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Dictionary:
        """Build a dictionary from a single-column DataFrame that contains no nulls."""
        distinct_df = df.toDF("value").distinct()
        rows = distinct_df.limit(MAX_LISTED + 1).collect()
        if len(rows) <= MAX_LISTED:
            return cls.listing([row.value for row in rows])
        lookup_df = checkpointed(
            add_row_numbers(distinct_df, "value", "position").selectExpr(
                "value", "int(position) AS position"
            )
        )
        return cls(lookup_df, lookup_df.count())

    @classmethod
    def listing(cls, values: list) -> Dictionary:
        return cls(sorted(values), len(values))

    @property
    def values(self) -> list:
        """The sorted values, for use in models. Raises if too large, as models store parameters per value."""
        if isinstance(self.entries, DataFrame):
            raise ResultTooLargeError(
                f"a model cannot take more than {MAX_LISTED} classes or levels"
            )
        return self.entries

    def with_position(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the index of each value in `column` as `output_column`. Null and unseen values map to null."""
        if isinstance(self.entries, DataFrame):
            joined = df.join(
                self.entries.toDF("_value", "_position"),
                F.col(quoted(column)) == F.col("_value"),
                "left",
            )
            return joined.withColumn(output_column, F.col("_position")).drop(
                "_value", "_position"
            )
        position_map = literal(
            {value: position for position, value in enumerate(self.entries)}
        )
        lookup_expr = (
            f"try_element_at({position_map}, {quoted(column)})" if self.size else "NULL"
        )
        return df.withColumn(output_column, F.expr(lookup_expr).cast("int"))

    def text_table(self, spark: SparkSession) -> DataFrame:
        """Return a dictionary of strings as a DataFrame of `value` and `position`."""
        if isinstance(self.entries, DataFrame):
            return self.entries
        return create_local_df(
            spark,
            zip(self.entries, range(self.size), strict=True),
            "value string, position int",
        )

    def to_json(self, store: Store) -> list | dict:
        """Return the value list, or write the DataFrame to the `dictionaries` table and return its version and size."""
        if not isinstance(self.entries, DataFrame):
            return self.entries
        store.write_table("dictionaries", self.entries)
        return {"version": store.versions("dictionaries")[-1], "size": self.size}

    @classmethod
    def from_json(cls, data: list | dict, store: Store) -> Dictionary:
        if isinstance(data, list):
            return cls.listing(data)
        return cls(store.read_table("dictionaries", [data["version"]]), data["size"])
