"""Preprocessing stage: convert a raw labelled table to numeric features and labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.jobs import map_concurrently, run_concurrently
from foldmill.functions.sqltext import array_of, is_finite, quoted
from foldmill.operators.cleaning import Cleaner, CleanerModel
from foldmill.operators.dictionaries import Dictionary
from foldmill.operators.encoding import (
    IndicatorEncoder,
    IndicatorModel,
    LabelEncoder,
    LabelEncoderModel,
    feature_array,
    has_label,
    validate_training_data,
)
from foldmill.operators.profile import columns_of_kind
from foldmill.operators.sampling import Mask, mask_values
from foldmill.operators.stages import FittedStage
from foldmill.sources.store import Store

WORKING_COLUMNS = (
    "label",
    "features",
    "fold",
    "inner_folds",
    "draw",
    "probability",
    "prediction",
)


@dataclass(frozen=True)
class Layout:
    """Column names by role: unique row keys, target, numeric features and text features."""

    keys: tuple[str, ...]
    target: str
    measures: tuple[str, ...]
    texts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if conflicts := [
            name for name in self.columns if name.lower() in WORKING_COLUMNS
        ]:
            raise ValueError(
                f"rename these columns, whose names the jobs use themselves: {', '.join(conflicts)}"
            )

    @classmethod
    def infer(
        cls, df: DataFrame, keys: Sequence[str], target: str, ignore: Sequence[str] = ()
    ) -> Layout:
        """Treat every numeric or text column as a feature, except the key, target and ignored columns."""
        excluded = [*keys, target, *ignore]
        measures, text_columns = (
            tuple(columns_of_kind(df, kind, exclude=excluded))
            for kind in ("numeric", "text")
        )
        return cls(tuple(keys), target, measures, text_columns)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.measures, *self.texts, self.target]

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to labelled rows and select the key, feature and target columns."""
        return df.where(has_label(df, self.target)).select(*map(quoted, self.columns))


@dataclass(eq=False)
class Preprocessor(FittedStage):
    """A row-wise transformer that cleans numeric features, one-hot encodes text features and adds `label`."""

    cleaner: CleanerModel
    indicators: IndicatorModel
    labels: LabelEncoderModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        roles: Layout,
        max_percent_missing: float | None = None,
        exact: bool = True,
    ) -> Preprocessor:
        """Fit the encoders and the cleaner (impute, clip, then scale). Indicators are neither clipped nor scaled."""
        cleaner = Cleaner(
            roles.measures,
            impute=True,
            clip=True,
            scale=True,
            max_percent_missing=max_percent_missing,
            empty_fill=0.0,
            exact=exact,
        )
        stages = cleaner, IndicatorEncoder(roles.texts), LabelEncoder(roles.target)
        return cls(
            *map_concurrently(
                labelled_df.sparkSession, lambda stage: stage.fit(labelled_df), stages
            )
        )

    @property
    def features(self) -> list[str]:
        return [*self.cleaner.columns, *self.indicators.columns]

    @property
    def classes(self) -> list:
        return self.labels.classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.labels.transform(
            self.indicators.transform(self.cleaner.transform(dataset))
        )

    def sparse(self, df: DataFrame) -> DataFrame:
        """Like `transform`, but encode high-cardinality indicators as a sparse vector for storage."""
        return self.labels.transform(self.indicators.sparse(self.cleaner.transform(df)))

    def vectors(self, df: DataFrame) -> DataFrame:
        """Like `transform`, but assemble the feature columns into a single `features` array."""
        if self.indicators.as_array:
            features = F.concat(
                feature_array(self.cleaner.columns),
                *map(quoted, self.indicators.columns),
            )
        else:
            features = feature_array(self.features)
        return self.transform(df).withColumn("features", features).drop(*self.features)

    def to_dict(self, store: Store) -> dict:
        """Serialize the fitted stages for JSON. Large dictionaries are written to `store` and referenced by name."""
        levels = {
            name: dictionary.to_json(store)
            for name, dictionary in self.indicators.levels.items()
        }
        return {
            "cleaner": asdict(self.cleaner),
            "indicators": {"all_levels": levels, "columns": self.indicators.columns},
            "labels": {
                "target": self.labels.target,
                "classes": self.labels.dictionary.to_json(store),
            },
        }

    @classmethod
    def from_dict(cls, payload: dict, store: Store) -> Preprocessor:
        levels = {
            name: Dictionary.from_json(data, store)
            for name, data in payload["indicators"]["all_levels"].items()
        }
        return cls(
            CleanerModel.from_dict(payload["cleaner"]),
            IndicatorModel(levels, payload["indicators"]["columns"]),
            LabelEncoderModel(
                payload["labels"]["target"],
                Dictionary.from_json(payload["labels"]["classes"], store),
            ),
        )

    def save(self, store: Store) -> None:
        """Save the medians, IQR fences, outlier counts, moments, dropped columns, category levels and classes."""
        store.write_json("preprocessor", self.to_dict(store))

    @classmethod
    def load(cls, store: Store) -> Preprocessor:
        return cls.from_dict(store.read_json("preprocessor"), store)


@dataclass(frozen=True)
class PreprocessingResult:
    """The fitted preprocessor, its labelled and masked training rows, and the output feature table."""

    model: Preprocessor
    source: DataFrame
    table: DataFrame


def preprocess(
    df: DataFrame,
    roles: Layout,
    store: Store,
    masks: Sequence[Mask] = (),
    max_percent_missing: float | None = None,
    exact: bool = True,
    keep_numeric_target: bool = False,
) -> PreprocessingResult:
    """Null out the values selected by `masks`, then impute, clip, scale and encode the labelled rows.

    Writes the `features` table, the `preprocessor`, the excluded `unlabelled_rows`, and a `missing_values`
    report with each measure's missing count before and after imputation. Learners need zero-based
    labels, so a numeric target is also label-encoded unless `keep_numeric_target` is set. If there are too
    many indicators for separate columns, they form one sparse vector and `indicator_names` maps its indices to names.
    """
    validate_training_data(df, roles.measures, roles.target, roles.texts)
    use_raw_target = keep_numeric_target and roles.target in columns_of_kind(
        df, "numeric"
    )
    label = F.col(quoted(roles.target) if use_raw_target else "label").alias("label")

    def write_features() -> PreprocessingResult:
        source_df = mask_values(roles.labelled(df), roles.keys, masks)
        model = Preprocessor.fit(source_df, roles, max_percent_missing, exact)
        encoded_df = model.sparse(source_df).select(
            *map(quoted, [*roles.keys, *model.features]), label
        )
        missing_counts_sql = array_of(
            f"count_if(NOT {is_finite(quoted(name))})" for name in model.cleaner.columns
        )
        features_df = store.write_table("features", encoded_df)
        model.save(store)
        if model.indicators.as_array:
            store.write_table(
                "indicator_names", model.indicators.name_table(df.sparkSession)
            )
        # An Observation would avoid this scan, but it breaks serialization of MLlib models with a training summary.
        missing_after = dict(
            zip(
                model.cleaner.columns,
                features_df.agg(F.expr(missing_counts_sql)).first()[0],
                strict=True,
            )
        )
        store.write_json(
            "missing_values",
            {
                "before_repair": model.cleaner.missing_counts,
                "after_repair": missing_after,
            },
        )
        return PreprocessingResult(model, source_df, features_df)

    def write_unlabelled_rows() -> None:
        store.write_table("unlabelled_rows", df.where(~has_label(df, roles.target)))

    return run_concurrently(df.sparkSession, write_features, write_unlabelled_rows)[0]
