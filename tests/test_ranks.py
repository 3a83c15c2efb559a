"""Tests for exact ranks, running totals and grouped quartiles, including code paths used only for large data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldmill.operators import ranks
from foldmill.operators.quartiles import column_quartiles, group_outlier_report
from tests.helpers import assert_same_rows, to_pandas

RNG = np.random.default_rng(1)
N_ROWS = 30_000
SERIES = {
    "spread": RNG.standard_cauchy(N_ROWS),
    "one third equal": np.where(
        RNG.random(N_ROWS) < 1 / 3, 0.25, RNG.normal(size=N_ROWS)
    ),
    "two values": RNG.choice([-0.0, 0.0, 1.0], N_ROWS),
    "crowded": 1 - RNG.integers(0, 2_000, N_ROWS) * 2.0**-53,
    "every magnitude": RNG.choice([-1, 1], N_ROWS)
    * 10 ** RNG.uniform(-323, 308, N_ROWS),
    "sorted": np.arange(N_ROWS, dtype=float),
}


@pytest.mark.parametrize(
    "limits",
    [{}, {"STEPS": 16, "MAX_LISTED_VALUES": 0}, {"MAX_COARSE_BUCKETS": 10_000}],
)
def test_rank_selection_is_exact_regardless_of_pass_count(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(ranks, name, limit)
    table = pa.table(
        {
            "series": np.repeat(list(SERIES), N_ROWS),
            "value": np.concatenate(list(SERIES.values())),
        }
    )
    target_ranks = [
        (name, rank)
        for name in SERIES
        for rank in (0, 1, 7_499, 15_000, 19_999, N_ROWS - 1)
    ]
    actual = ranks.RankSelector(spark.createDataFrame(table).repartition(7)).select(
        target_ranks
    )
    assert actual == {
        (name, rank): np.sort(SERIES[name])[rank] for name, rank in target_ranks
    }


def test_rank_selection_preserves_long_precision(spark):
    df = spark.range(2**62, 2**62 + 5_000).selectExpr("0 AS series", "id AS value")
    assert ranks.RankSelector(df).select([(0, 1_234)]) == {(0, 1_234): 2**62 + 1_234}


def test_quartiles_account_for_median_imputation(spark):
    columns = {
        f"{n_valid}_of_12": np.append(
            RNG.normal(size=n_valid), np.full(12 - n_valid, np.nan)
        )
        for n_valid in range(1, 13)
    }
    actual = column_quartiles(
        spark.createDataFrame(pa.table(columns)), list(columns), gaps_at_median=True
    )
    for name, values in columns.items():
        imputed = np.where(np.isnan(values), np.nanmedian(values), values)
        stats = actual[name]
        assert [stats.q1, stats.median, stats.q3] == pytest.approx(
            np.quantile(imputed, [0.25, 0.5, 0.75]), abs=1e-15
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with many ties, where the null key and one hot key each hold about a third of the rows."""
    groups = RNG.choice(
        [None, "hot", *map(str, range(20))], 3_000, p=[1 / 3, 1 / 3] + [1 / 60] * 20
    )
    values = np.where(RNG.random(3_000) < 0.3, 0.0, RNG.standard_t(2, 3_000).round(2))
    return spark.createDataFrame(pa.table({"group": groups, "value": values}))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", [10**6, 100])
def test_running_totals(skewed, descending, slice_rows):
    large_groups = ranks.LargeGroups.find(skewed, ["group"], slice_rows)
    actual = ranks.running_totals(
        skewed, ["group"], "value", {"n": F.lit(1)}, descending, large_groups
    )
    expected = (
        to_pandas(skewed)
        .groupby(["group", "value"], dropna=False)
        .size()
        .reset_index(name="n")
    )
    grouped_counts = (
        expected.sort_values("value", ascending=not descending)
        .groupby("group", dropna=False)
        .n
    )
    expected = expected.assign(
        n_running=grouped_counts.cumsum(), n_total=grouped_counts.transform("sum")
    )
    pd.testing.assert_frame_equal(
        to_pandas(actual, "group", "value").fillna(""), expected.fillna("")
    )


def test_large_groups_are_split_into_balanced_range_slices(spark):
    df = spark.range(20_000).selectExpr("id % 3 = 0 AS hot", "1 - id * 1e-15 AS value")
    sliced_df = ranks.add_range_slices(
        df, "value", ranks.LargeGroups.find(df, ["hot"], 1_000)
    )
    assert (
        sliced_df.groupBy("hot", "_slice").count().agg(F.max("count")).first()[0]
        <= 1_500
    )


def test_split_includes_all_large_groups_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(ranks, "MAX_BROADCAST_GROUPS", 5)
    df = spark.range(1_000).selectExpr("IF(id < 900, id DIV 3, id) AS key")
    assert [
        part.count() for part in ranks.LargeGroups.find(df, ["key"], 2).split(df)
    ] == [100, 900]


def test_grouped_outliers_are_independent_of_range_slicing(skewed):
    unsliced, sliced = (
        group_outlier_report(skewed, ["group"], ["value"], max_rows).toArrow()
        for max_rows in (10**6, 100)
    )
    assert_same_rows(sliced, unsliced, tolerance=0)
    assert sum(unsliced["n"].to_pylist()) == 3_000


def test_row_numbers_are_consecutive_across_ranges(spark):
    df = spark.range(500).selectExpr("CAST(id AS STRING) AS name")
    assert to_pandas(ranks.add_row_numbers(df, "name", "at"), "name")[
        "at"
    ].tolist() == list(range(500))
