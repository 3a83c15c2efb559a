"""Tests for imputation, column dropping, clipping and scaling, and the preprocessing stage that chains them."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.ml import Pipeline

from foldmill.functions.frames import create_local_df
from foldmill.operators.cleaning import Cleaner
from foldmill.operators.encoding import IndicatorEncoder, LabelEncoder
from foldmill.operators.sampling import sample_size
from foldmill.plans.preprocessing import Layout, Preprocessor, preprocess
from foldmill.queries import preparation, profiling
from foldmill.sources.lab import MEASURES, SHAPE_MEASURES
from tests import by_hand
from tests.helpers import read_pandas, to_pandas


def cleaned(spark, values, **steps):
    df = create_local_df(spark, enumerate(values), "id int, `x.y` double")
    result = Cleaner(["x.y", "absent"], **steps).fit(df).transform(df)
    return (
        [row[1] for row in sorted(result.collect())]
        if "x.y" in result.columns
        else "dropped"
    )


@pytest.mark.parametrize(
    ("values", "steps", "expected"),
    [
        (
            [1, 2, 3, 10, None, nan, -inf],
            {"impute": True},
            [1, 2, 3, 10, 2.5, 2.5, 2.5],
        ),
        ([None, nan], {"impute": True}, [None, None]),
        (
            [None, nan],
            {"impute": True, "clip": True, "scale": True, "empty_fill": 0.0},
            [0, 0],
        ),
        ([4] * 7 + [None] * 3, {"impute": True, "max_percent_missing": 30}, [4] * 10),
        ([4] * 6 + [None] * 4, {"impute": True, "max_percent_missing": 30}, "dropped"),
        ([4] * 6 + [None] * 4, {"scale": True, "max_percent_missing": 30}, "dropped"),
        ([1, 2, 3, 10, None], {"clip": True}, [1, 2, 3, 9.25, None]),
        ([5, 5, 5, 5, 100], {"clip": True}, [5, 5, 5, 5, 100]),
        ([1, 3, inf], {"scale": True}, [-1, 1, None]),
        ([0.1] * 7, {"scale": True}, [0] * 7),
        ([], {"impute": True, "clip": True, "scale": True}, []),
    ],
)
def test_cleaner_returns_expected_values(spark, values, steps, expected):
    assert cleaned(spark, values, **steps) == expected


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = create_local_df(
        spark, enumerate([-4.5, 2, 2, 3, 4, 5, 6, 6, 12]), "id int, x double"
    )
    outliers = Cleaner(["x"], clip=True).fit(df).outliers(df, ["id"])
    assert [tuple(row) for row in outliers.collect()] == [(0, "x", -4.5, "low", -4.0)]


def test_stages_work_in_a_spark_ml_pipeline(spark):
    df = create_local_df(
        spark,
        [(1, "b", "no"), (None, "a", "yes"), (3, "b", "no")],
        "x int, t string, y string",
    )
    pipeline = Pipeline(
        stages=[Cleaner(["x"], impute=True), IndicatorEncoder(["t"]), LabelEncoder("y")]
    )
    rows = pipeline.fit(df).transform(df).select("x", "t_b", "label").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 0), (2, 0, 1), (3, 1, 0)]


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    values = by_hand.numbers(read_pandas(data_dir, "specimens"), MEASURES)
    for row in profiling.approx_iqr_bounds(spark, data_dir).collect():
        non_null = values[row.measure].dropna()
        assert row.n == len(non_null)
        if not row.n:
            assert row[2:] == (None,) * 5
            continue
        assert non_null.min() <= row.q1 <= row.median <= row.q3 <= non_null.max()
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        for quantile, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (non_null < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (non_null <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approximate_cleaning_is_close_to_exact(spark, sample_dir):
    result = to_pandas(
        preparation.approx_clean_features(spark, sample_dir), "specimen_id"
    )
    features, labels, _ = by_hand.load_preprocessed_specimens(sample_dir)
    np.testing.assert_allclose(result[list(SHAPE_MEASURES)], features, atol=0.05)
    np.testing.assert_allclose(result[list(SHAPE_MEASURES)].var(ddof=0), 1)
    np.testing.assert_array_equal(result.label, labels)


def test_drop_or_impute_writes_repaired_table(spark, data_dir, store):
    preparation.drop_or_impute(spark, data_dir, store.root)
    specimens_pdf = read_pandas(data_dir, "specimens").sort_values(
        "specimen_id", ignore_index=True
    )
    values = by_hand.numbers(specimens_pdf, MEASURES)
    repaired = to_pandas(store.read_table("repaired"), "specimen_id")
    retained_features = values.loc[:, values.isna().mean() <= 0.3]
    assert list(repaired) == [
        name
        for name in specimens_pdf
        if name in retained_features or name not in values
    ]
    np.testing.assert_allclose(
        repaired[retained_features.columns],
        retained_features.fillna(retained_features.median()),
    )
    assert repaired.variety.equals(specimens_pdf.variety)


def test_preprocessing_matches_reference_and_writes_artifacts(spark, data_dir, store):
    result = to_pandas(
        preparation.preprocess_specimens(spark, data_dir, store.root), "specimen_id"
    )
    labelled_pdf = by_hand.load_labelled_specimens(data_dir)
    assert [result.masked_5.sum(), result.masked_35.sum()] == [
        sample_size(fraction, len(labelled_pdf)) for fraction in (0.05, 0.35)
    ]

    values = by_hand.numbers(labelled_pdf, MEASURES)
    values.loc[result.masked_5, ["major_axis_length", "equiv_diameter"]] = nan
    values.loc[result.masked_35, "solidity"] = nan
    retained_features = values.loc[:, values.isna().mean() <= 0.3]
    assert "solidity" not in retained_features
    np.testing.assert_allclose(
        result[retained_features.columns],
        by_hand.fit_preprocessor(retained_features)(retained_features),
        atol=1e-10,
    )
    assert (
        result[values.columns.difference(retained_features.columns)]
        .isna()
        .all(axis=None)
    )

    model = Preprocessor.load(store)
    saved_features = to_pandas(store.read_table("features"), "specimen_id")
    assert list(saved_features) == [
        "specimen_id",
        *retained_features,
        *model.indicators.columns,
        "label",
    ]
    flags = saved_features[model.indicators.columns].to_numpy(bool)
    assert [list(np.array(model.indicators.names)[row]) for row in flags] == list(
        map(list, result.active_indicators)
    )
    assert model.classes == sorted(set(labelled_pdf.variety))
    assert store.read_json("missing_values") == {
        "before_repair": values.isna().sum().to_dict(),
        "after_repair": dict.fromkeys(retained_features, 0),
    }
    assert store.read_table("unlabelled_rows").count() == len(
        read_pandas(data_dir, "specimens")
    ) - len(labelled_pdf)


def test_applies_saved_statistics_without_training_table(
    spark, awkward_dir, store, tmp_path
):
    preparation.clean_features(spark, awkward_dir, store.root)
    readings = spark.read.parquet(f"{awkward_dir}/intake_readings.parquet")
    readings.write.parquet(f"{tmp_path}/intake_readings.parquet")
    result = preparation.clean_intake(spark, str(tmp_path), store.root)
    expected = preparation.clean_intake(spark, awkward_dir)
    np.testing.assert_allclose(
        to_pandas(result, "reading_id"), to_pandas(expected, "reading_id"), atol=1e-12
    )
    with pytest.raises(ValueError, match="absent columns: area"):
        Preprocessor.load(store).transform(readings.drop("area"))


@pytest.mark.parametrize(
    ("rows", "layout", "message"),
    [
        ([], Layout(("id",), "y", ("x",)), "no rows"),
        ([(1, 1.0, "a")], Layout(("id",), "class", ("x",)), "absent columns: class"),
        ([(1, 1.0, "a")], Layout(("id",), "x", ("y",)), "non-numeric features: y"),
    ],
)
def test_preprocess_rejects_invalid_input(spark, store, rows, layout, message):
    with pytest.raises(ValueError, match=message):
        preprocess(
            create_local_df(spark, rows, "id int, x double, y string"), layout, store
        )
