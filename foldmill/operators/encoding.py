"""Label encoding and decoding, and one-hot encoding of string features.

Strings are compared exactly and sorted by code point; numbers are sorted by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldmill.functions.frames import (
    require_columns,
    create_local_df,
    union_all,
    make_unique_column_names,
)
from foldmill.functions.jobs import map_concurrently
from foldmill.functions.sqltext import (
    array_of,
    is_finite,
    literal,
    quoted,
    codegen_barrier,
)
from foldmill.operators.dictionaries import MAX_LISTED, Dictionary
from foldmill.operators.profile import columns_of_kind
from foldmill.operators.ranks import add_row_numbers
from foldmill.operators.stages import FittedStage, Stage

# Spark plans and Parquet footers grow with every column, so above this limit indicators are stored in one array column.
MAX_INDICATOR_COLUMNS = MAX_LISTED - 1


def has_label(df: DataFrame, target: str) -> Column:
    """Return a predicate that is true where the target is non-null and, if numeric, finite."""
    require_columns(df, [target])
    is_numeric = target in columns_of_kind(df, "numeric")
    return F.expr(
        is_finite(quoted(target)) if is_numeric else f"{quoted(target)} IS NOT NULL"
    )


def build_class_dictionary(
    df: DataFrame, target: str, max_local: int = MAX_LISTED
) -> DataFrame:
    """Return one row per class with the target value, zero-based `position`, `n_rows`, `share` and `n_classes`.

    Up to `max_local` classes are indexed on the driver; above that, a distributed sort is used.
    """
    class_counts = (
        df.where(has_label(df, target))
        .groupBy(quoted(target))
        .agg(F.count("*").alias("n_rows"))
    )
    head = class_counts.limit(max_local + 1).collect()
    if len(head) <= max_local:
        rows = [(*row, position) for position, row in enumerate(sorted(head))]
        indexed_df = create_local_df(
            df.sparkSession,
            rows,
            StructType(list(class_counts.schema)).add("position", "long"),
        )
        n_classes = len(head)
        n_labelled = sum(row.n_rows for row in head)
    else:
        indexed_df = add_row_numbers(class_counts, quoted(target), "position")
        n_classes, n_labelled = indexed_df.agg(F.count("*"), F.sum("n_rows")).first()
    return indexed_df.selectExpr(
        quoted(target),
        "CAST(position AS INT) AS position",
        "n_rows",
        f"n_rows / {literal(n_labelled)} AS share",
        f"{n_classes} AS n_classes",
    )


def encode_labels(
    df: DataFrame, target: str, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add a `label` column with the class index from the dictionary. Numeric targets are copied unchanged."""
    if target in columns_of_kind(df, "numeric"):
        return df.withColumn("label", F.col(quoted(target)))
    if dictionary is None:
        dictionary = build_class_dictionary(df, target)
    lookup_df = dictionary.selectExpr(
        f"{quoted(target)} AS _class", "position AS _code"
    )
    joined_df = df.join(lookup_df, F.col(quoted(target)) == F.col("_class"), "left")
    return joined_df.withColumn("label", F.col("_code")).drop("_class", "_code")


def decode_label(
    code_col: str,
    class_names_col: str = "class_names",
    n_classes_col: str = "n_classes",
) -> Column:
    """Look up the class name for a label code.

    Falls back to the code as a string if the name is missing or the array length differs from the class count.
    """
    class_name = F.when(
        F.size(class_names_col) == F.col(n_classes_col),
        F.get(class_names_col, F.col(code_col)),
    )
    return F.coalesce(class_name, F.col(code_col).cast("string"))


def split_features_label(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Validate the training data and return each row's keys, status, label and feature array."""
    validate_training_data(df, features, target)
    all_finite = " AND ".join(is_finite(quoted(name)) for name in features)
    status = (
        F.when(~has_label(df, target), "no_label")
        .when(F.expr(all_finite), "ok")
        .otherwise("missing_feature")
    )
    return (
        encode_labels(df, target)
        .select(
            *map(quoted, keys),
            status.alias("status"),
            "label",
            feature_array(features).alias("features"),
        )
        .withColumn("features", F.when(F.col("status") == "ok", F.col("features")))
    )


def validate_training_data(
    df: DataFrame, features: Sequence[str], target: str, text_cols: Sequence[str] = ()
) -> None:
    """Raise if columns are missing, `features` are non-numeric, or there are no rows or no features of either kind."""
    require_columns(df, [target, *features, *text_cols])
    if not features and not text_cols:
        raise ValueError("the table has no features")
    if non_numeric := [
        name for name in columns_of_kind(df, "text", "other") if name in features
    ]:
        raise ValueError(f"non-numeric features: {', '.join(non_numeric)}")
    if df.isEmpty():
        raise ValueError("the table has no rows")


def feature_array(features: Sequence[str]) -> Column:
    return F.expr(
        codegen_barrier(
            array_of(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
        )
    ).cast("array<double>")


@dataclass(eq=False)
class LabelEncoderModel(FittedStage):
    """Adds `label`, the index of the target value in `classes`, or null if it is unseen or missing."""

    target: str
    dictionary: Dictionary

    @property
    def classes(self) -> list:
        return self.dictionary.values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.target not in dataset.columns:
            return dataset.withColumn("label", F.lit(None).cast("int"))
        return self.dictionary.with_position(dataset, self.target, "label")

    def decode(self, code_col: str) -> Column:
        """Map a column of label codes back to the original class values."""
        return F.expr(
            f"get({literal(self.classes)}, {code_col})"
            if self.classes
            else "CAST(NULL AS STRING)"
        )


@dataclass(eq=False)
class LabelEncoder(Stage):
    """Learns the sorted classes of a target. Numeric targets are encoded too, as classifiers need labels in 0..K-1."""

    target: str

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        target_df = dataset.where(has_label(dataset, self.target)).select(
            quoted(self.target)
        )
        return LabelEncoderModel(self.target, Dictionary.of(target_df))


@dataclass(eq=False)
class IndicatorModel(FittedStage):
    """One-hot encodes string features, dropping the first of each feature's `levels`. Unseen values encode as zeros.

    `columns` has one name per indicator or, above MAX_INDICATOR_COLUMNS, the name of a single array column.
    """

    levels: dict[str, Dictionary]
    columns: list[str]

    @property
    def widths(self) -> list[int]:
        return [max(levels.size - 1, 0) for levels in self.levels.values()]

    @property
    def as_array(self) -> bool:
        return sum(self.widths) > MAX_INDICATOR_COLUMNS

    @property
    def names(self) -> list[str]:
        """The `<feature>_<level>` name of each indicator, before it is made unique for use in `columns`."""
        return [
            f"{feature}_{level}"
            for feature, levels in self.levels.items()
            for level in levels.values[1:]
        ]

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return each indicator's zero-based `position` and `name`. Scales to any number of indicators."""
        name_dfs = (
            levels.text_table(spark)
            .where("position > 0")
            .selectExpr(
                f"{sum(self.widths[:i])} + position - 1",
                f"{literal(feature + '_')} || value",
            )
            .toDF("position", "name")
            for i, (feature, levels) in enumerate(self.levels.items())
        )
        return union_all(
            [create_local_df(spark, [], "position int, name string"), *name_dfs]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.as_array:
            return self.summarize(dataset, flags=self.columns[0]).drop(*self.levels)
        other_cols = [
            quoted(name) for name in dataset.columns if name not in self.levels
        ]
        flags = (
            f"int(_level_{i} <=> {level + 1})"
            for i, width in enumerate(self.widths)
            for level in range(width)
        )
        indicator_exprs = (
            f"{flag} AS {quoted(name)}"
            for flag, name in zip(flags, self.columns, strict=True)
        )
        return self._with_levels(dataset).selectExpr(*other_cols, *indicator_exprs)

    def sparse(self, df: DataFrame) -> DataFrame:
        """Like `transform`, but replace the array column with a sparse vector struct of `size`, `indices` and `values`.

        The cardinality of free text grows with the row count, so dense arrays would take quadratic space.
        """
        if not self.as_array:
            return self.transform(df)
        index_exprs = (
            f"{sum(self.widths[:i])} + nullif(_level_{i}, 0) - 1"
            for i in range(len(self.levels))
        )
        indices = F.array_compact(F.expr(array_of(index_exprs)))
        size = F.lit(sum(self.widths))
        values = F.array_repeat(F.lit(1), F.size(indices))
        vector = F.struct(
            size.alias("size"), indices.alias("indices"), values.alias("values")
        )
        other_cols = [quoted(name) for name in df.columns if name not in self.levels]
        return self._with_levels(df).select(*other_cols, vector.alias(self.columns[0]))

    def summarize(
        self,
        df: DataFrame,
        flags: str | None = None,
        active: str | None = None,
        titles: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add optional array columns to unencoded rows: `flags` for all indicators, `active` for names of nonzero ones.

        `titles` override the feature column names used as prefixes in the indicator names.
        """
        one_hot_exprs = (
            f"IF(_level_{i} > 0, array_insert(array_repeat(0, {width - 1}), _level_{i}, 1), array_repeat(0, {width}))"
            for i, width in enumerate(self.widths)
        )
        name_exprs = (
            f"IF(_level_{i} > 0, {literal(title + '_')} || {quoted(feature)}, NULL)"
            for i, (feature, title) in enumerate(
                zip(self.levels, titles or self.levels, strict=True)
            )
        )
        exprs_by_name = {
            flags: f"flatten(CAST({array_of(one_hot_exprs)} AS ARRAY<ARRAY<INT>>))",
            active: f"array_compact(CAST({array_of(name_exprs)} AS ARRAY<STRING>))",
        }
        output_exprs = (
            f"{expr} AS {quoted(name)}" for name, expr in exprs_by_name.items() if name
        )
        return self._with_levels(df).selectExpr(*map(quoted, df.columns), *output_exprs)

    def _with_levels(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.levels)
        for i, (feature, levels) in enumerate(self.levels.items()):
            df = levels.with_position(df, feature, f"_level_{i}")
        return df


@dataclass(eq=False)
class IndicatorEncoder(Stage):
    """Learns the sorted levels of string features for one-hot encoding."""

    features: Sequence[str]

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        feature_dfs = (
            dataset.select(quoted(name)).where(f"{quoted(name)} IS NOT NULL")
            for name in self.features
        )
        levels = map_concurrently(dataset.sparkSession, Dictionary.of, feature_dfs)
        model = IndicatorModel(dict(zip(self.features, levels, strict=True)), [])
        model.columns = make_unique_column_names(
            ["indicators"] if model.as_array else model.names, dataset.columns
        )
        return model
