"""Sample, clean, scale and encode the specimens, as individual steps or as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.functions.sqltext import quoted
from foldmill.operators import encoding, sampling
from foldmill.operators.cleaning import MAX_PERCENT_MISSING, Cleaner
from foldmill.operators.profile import missing_counts
from foldmill.plans.ingestion import ingest_inferred
from foldmill.plans.preprocessing import (
    WORKING_COLUMNS,
    Layout,
    Preprocessor,
    preprocess,
)
from foldmill.queries.inputs import (
    ALL_FEATURES,
    SHAPE_FEATURES,
    SPECIMEN_KEYS,
    STUDY_MASKS,
    read_distinct_readings,
    specimens,
)
from foldmill.queries.loading import workbook_files
from foldmill.sources.lab import MEASURES, SHAPE_MEASURES, TARGET, TEXT_FEATURES
from foldmill.sources.store import Store


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly `fraction` of the specimens, e.g. for a manual audit."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, "lot_id", TARGET)
    return sampling.sample_exact(df, SPECIMEN_KEYS, fraction, seed)


def inject_missing_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mask exact fractions of three measures to test downstream steps, and report the missing value counts."""
    masked_cols = [name for mask in STUDY_MASKS for name in mask.columns]
    masked_df = sampling.mask_values(
        specimens(spark, data_dir), SPECIMEN_KEYS, STUDY_MASKS
    )
    Store(spark, out_dir).write_json(
        "missing_values", missing_counts(masked_df, MEASURES)
    )
    return masked_df.select(
        *SPECIMEN_KEYS, *(mask.flag for mask in STUDY_MASKS), *masked_cols, TARGET
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each measure's exact median, and count the imputed values per specimen."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, *MEASURES)
    model = Cleaner(MEASURES, impute=True).fit(df)
    return model.transform(df.withColumn("n_filled", model.n_filled()))


def drop_or_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop measures that are over 30% missing, impute the rest, and publish the table.

    Returns the action applied to each measure.
    """
    df = specimens(spark, data_dir)
    model = Cleaner(MEASURES, impute=True, max_percent_missing=MAX_PERCENT_MISSING).fit(
        df
    )
    imputed_df = Store(spark, out_dir).write_table("repaired", model.transform(df))
    if incomplete_cols := [
        name
        for name, n_missing in missing_counts(imputed_df, model.columns).items()
        if n_missing
    ]:
        raise RuntimeError(f"gaps remain in {', '.join(incomplete_cols)}")
    actions = {
        rule.name: ("impute", rule.fill) if rule.n_missing else ("keep", None)
        for rule in model.rules
    }
    rows = [
        (
            name,
            n_missing,
            100 * n_missing / model.n_rows if model.n_rows else None,
            *actions.get(name, ("drop", None)),
        )
        for name, n_missing in model.missing_counts.items()
    ]
    schema = "measure string, n_missing long, percent_missing double, action string, fill_value double"
    return create_local_df(spark, rows, schema)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers to the nearest IQR fence, and count the clipped values per specimen."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, *MEASURES)
    model = Cleaner(MEASURES, clip=True).fit(df)
    return model.transform(df.withColumn("n_clipped", model.n_clipped()))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each measure to mean 0 and population variance 1, so that none dominates due to its units."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, *MEASURES)
    return Cleaner(MEASURES, scale=True).fit(df).transform(df)


def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode each specimen's variety in sorted name order, and publish the label dictionary."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, TARGET)
    dictionary_df = Store(spark, out_dir).write_table(
        "label_dictionary", encoding.build_class_dictionary(df, TARGET)
    )
    return encoding.encode_labels(df, TARGET, dictionary_df)


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode station and coat, dropping the first category of each, and publish the indicator order."""
    df = specimens(spark, data_dir).select(*SPECIMEN_KEYS, *TEXT_FEATURES)
    model = encoding.IndicatorEncoder(TEXT_FEATURES).fit(df)
    Store(spark, out_dir).write_table("indicator_names", model.name_table(spark))
    return model.summarize(df, flags="indicators", active="active_indicators").drop(
        *TEXT_FEATURES
    )


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's raw shape vector and encoded label, or the reason it is invalid for training."""
    return encoding.split_features_label(
        specimens(spark, data_dir), SPECIMEN_KEYS, SHAPE_MEASURES, TARGET
    )


def clean_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the model-ready table of labelled specimens with imputed, clipped and scaled shape measures.

    Publishes the table, its statistics and the unlabelled rows.
    """
    return preprocess(
        specimens(spark, data_dir), SHAPE_FEATURES, Store(spark, out_dir)
    ).table


def approx_clean_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like `clean_features`, but use approximate medians and quartiles to reduce the number of scans."""
    return preprocess(
        specimens(spark, data_dir), SHAPE_FEATURES, Store(spark, out_dir), exact=False
    ).table


def clean_intake(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Preprocess new readings with the training statistics, so that they match the scale of the training data.

    `model_dir` is where `clean_features` saved the statistics. If it is None, they are fitted and saved first.
    """
    store = Store(spark, model_dir)
    if model_dir is None:
        Preprocessor.fit(
            SHAPE_FEATURES.labelled(specimens(spark, data_dir)), SHAPE_FEATURES
        ).save(store)
    return (
        Preprocessor.load(store)
        .transform(read_distinct_readings(spark, data_dir, TARGET))
        .drop(TARGET)
    )


def preprocess_specimens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full preprocessing pipeline on all features: mask, drop or impute, clip, scale and encode.

    Publishes the all-numeric table and the reports. The returned DataFrame has a fixed schema:
    dropped measures are null, and active indicators are listed by name.
    """
    store = Store(spark, out_dir)
    result = preprocess(
        specimens(spark, data_dir),
        ALL_FEATURES,
        store,
        STUDY_MASKS,
        MAX_PERCENT_MISSING,
    )
    model = result.model
    cleaned_df = model.transform(
        model.indicators.summarize(result.source, active="active_indicators")
    )
    return cleaned_df.withColumns(
        {name: F.lit(None).cast("double") for name in model.cleaner.dropped}
    ).select(
        *SPECIMEN_KEYS,
        *(mask.flag for mask in STUDY_MASKS),
        *MEASURES,
        "label",
        "active_indicators",
    )


def preprocess_inferred_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "Class",
) -> DataFrame:
    """Build a model-ready table from spreadsheets with an unknown schema, given only the `target` column's header.

    Numeric features are dropped or imputed, clipped and scaled; text and boolean features are one-hot encoded.
    A numeric target is left unchanged; any other is label-encoded in sorted order. Publishes the all-numeric table
    and the reports. The result includes the numeric `features` in header order and the active indicator names.
    """
    store = Store(spark, out_dir)
    ingested = ingest_inferred(
        workbook_files(spark, data_dir), store, [*WORKING_COLUMNS, "active_indicators"]
    )
    target_column = next(
        (column for column in ingested.columns if column.header == target), None
    )
    if target_column is None:
        raise ValueError(f"no spreadsheet has the column {target}")
    df = ingested.with_booleans_as_text()
    roles = Layout.infer(df, ingested.keys, target_column.name)
    result = preprocess(
        df,
        roles,
        store,
        max_percent_missing=MAX_PERCENT_MISSING,
        keep_numeric_target=True,
    )
    headers = [
        column.header for column in ingested.columns if column.name in roles.texts
    ]
    indicators_df = result.model.indicators.summarize(
        result.source, active="active_indicators", titles=headers
    )
    return result.model.transform(indicators_df).select(
        *map(quoted, ingested.keys),
        F.col(
            quoted(target_column.name) if target_column.kind == "numeric" else "label"
        )
        .cast("double")
        .alias("label"),
        encoding.feature_array(result.model.cleaner.columns).alias("features"),
        "active_indicators",
    )
