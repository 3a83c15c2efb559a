"""Tests for exact sampling, value masking and stratified fold assignment."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldmill.operators import folds
from foldmill.operators.folds import Folding, assign_folds
from foldmill.operators.sampling import Mask, mask_values, sample_exact
from foldmill.queries import preparation
from tests.by_hand import load_labelled_specimens
from tests.helpers import read_pandas, to_pandas


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("n_rows", "fraction", "size"),
    [
        (0, 0.5, 0),
        (10, 0.05, 0),
        (30, 0.05, 2),
        (50, 0.05, 2),
        (30, 0.35, 10),
        (90, 0.35, 31),
        (7, 1, 7),
    ],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n_rows, fraction, size):
    assert sample_exact(spark.range(n_rows), ["id"], fraction).count() == size


def test_sampling_is_deterministic_per_seed_and_uniform(spark):
    df = spark.range(20_000)
    sampled_ids = ids(sample_exact(df, ["id"], 0.05))
    assert sampled_ids == ids(
        sample_exact(df.repartition(7).sortWithinPartitions(F.desc("id")), ["id"], 0.05)
    )
    assert len(set(sampled_ids) & set(ids(sample_exact(df, ["id"], 0.05, seed=1)))) < 90
    assert np.abs(np.bincount(np.array(sampled_ids) // 2_000) - 100).max() < 40


def test_masks_set_nulls_only_in_flagged_rows(spark, data_dir, store):
    actual = to_pandas(
        preparation.inject_missing_values(spark, data_dir, store.root), "specimen_id"
    )
    source = read_pandas(data_dir, "specimens").sort_values(
        "specimen_id", ignore_index=True
    )
    assert [actual.masked_5.sum(), actual.masked_35.sum()] == [
        round(0.05 * len(source)),
        round(0.35 * len(source)),
    ]
    for column, flag in (
        ("major_axis_length", "masked_5"),
        ("equiv_diameter", "masked_5"),
        ("solidity", "masked_35"),
    ):
        pd.testing.assert_series_equal(
            actual[column], source[column].mask(actual[flag])
        )
        assert (
            store.read_json("missing_values")[column]
            == (~np.isfinite(actual[column])).sum()
        )


def test_masking_missing_column_logs_warning(spark, caplog):
    masked = mask_values(
        spark.range(10).selectExpr("id", "id AS x"),
        ["id"],
        [Mask("m", ("x", "gone"), 0.5, 1)],
    )
    assert masked.where("x IS NULL").count() == 5
    assert "gone" in caplog.text


def assert_round_robin_folds(actual, fold_col, n_folds):
    expected = pd.DataFrame(
        {
            "variety": sorted(actual.variety),
            fold_col: np.arange(len(actual)) % n_folds + 1,
        }
    )
    assert (
        actual.groupby(["variety", fold_col]).size().to_dict()
        == expected.groupby(["variety", fold_col]).size().to_dict()
    )


def test_fold_assignment_stratifies_high_cardinality_labels(spark):
    df = spark.range(9_000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', CAST(id DIV 4 AS STRING)) AS variety"
    )
    assignments = to_pandas(
        assign_folds(df, ["id"], "variety", Folding(outer=2, inner=3))
    )
    assert_round_robin_folds(assignments, "fold", 2)
    for fold in 1, 2:
        rows = assignments.assign(inner=np.stack(assignments.inner_folds)[:, fold - 1])
        assert list(rows.inner == 0) == list(rows.fold == fold)
        assert_round_robin_folds(rows[rows.fold != fold], "inner", 3)


def test_fold_assignment_is_independent_of_inline_class_limit(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', CAST(id * id DIV 900 AS STRING)) AS variety"
    )
    expected = to_pandas(assign_folds(df, ["id"], "variety", Folding(3, 2)), "id")
    monkeypatch.setattr(folds, "MAX_LISTED", 1)
    pd.testing.assert_frame_equal(
        to_pandas(assign_folds(df, ["id"], "variety", Folding(3, 2)), "id"), expected
    )


def test_folds_are_randomized_per_split_and_independent_of_row_order(spark):
    source_df = spark.range(6_000).selectExpr(
        "CAST(id DIV 100 AS STRING) AS file", "id % 100 AS line", "id % 3 = 0 AS y"
    )
    assignments, reordered_assignments = (
        to_pandas(assign_folds(df, ["file", "line"], "y"), "file", "line")
        for df in (source_df, source_df.repartition(5))
    )
    pd.testing.assert_frame_equal(assignments, reordered_assignments)
    assert abs(np.corrcoef(assignments.fold, assignments.line)[0, 1]) < 0.05
    inner_folds = np.stack(assignments.inner_folds[assignments.fold > 2])
    assert np.mean(inner_folds[:, 0] == inner_folds[:, 1]) == pytest.approx(
        1 / 3, abs=0.04
    )


def test_fold_config_rejects_single_fold():
    with pytest.raises(ValueError, match="two folds"):
        Folding(outer=1)
