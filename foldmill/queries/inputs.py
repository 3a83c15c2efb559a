"""Input views over the lab's tables, shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldmill.operators.sampling import Mask
from foldmill.plans.preprocessing import Layout, Preprocessor
from foldmill.sources.lab import (
    MEASURES,
    SHAPE_MEASURES,
    TARGET,
    TEXT_FEATURES,
    read_table,
)

SPECIMEN_KEYS = ("specimen_id",)
READING_KEYS = ("reading_id",)

# Classifiers train on the shape measures only; ALL_FEATURES adds the probe and text features.
SHAPE_FEATURES = Layout(SPECIMEN_KEYS, TARGET, SHAPE_MEASURES)
ALL_FEATURES = Layout(SPECIMEN_KEYS, TARGET, MEASURES, TEXT_FEATURES)

# Fractions and seeds for the missing values that a study injects. Two measures stay below the
# missing-value threshold and are imputed; the third exceeds it and is dropped.
STUDY_MASKS = (
    Mask("masked_5", ("major_axis_length", "equiv_diameter"), fraction=0.05, seed=42),
    Mask("masked_35", ("solidity",), fraction=0.35, seed=1),
)


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def build_specimen_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[Preprocessor, DataFrame]:
    """Return a preprocessor fitted on the labelled specimens, and those rows with `label` and `features`."""
    labelled_df = SHAPE_FEATURES.labelled(specimens(spark, data_dir))
    preprocessor = Preprocessor.fit(labelled_df, SHAPE_FEATURES)
    return preprocessor, preprocessor.vectors(labelled_df)


def read_distinct_readings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read deduplicated readings with their ID, shape measures and `extra_columns`. Redeliveries are exact copies."""
    return (
        read_table(spark, data_dir, "intake_readings")
        .select(*READING_KEYS, *SHAPE_MEASURES, *extra_columns)
        .distinct()
    )
