"""Tests for label encoding and one-hot encoding."""

from math import nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldmill.functions.frames import create_local_df
from foldmill.operators import encoding
from foldmill.plans.preprocessing import Layout, Preprocessor, preprocess
from foldmill.queries import preparation, projections
from foldmill.queries.inputs import specimens
from tests.helpers import assert_same_rows, read_pandas, to_pandas


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def test_encodes_labels_in_sorted_class_order(spark):
    df = create_local_df(
        spark, enumerate(["b", "b", "a", "c", None]), "id int, y string"
    )
    assert column(encoding.encode_labels(df, "y"), "label") == [1, 1, 0, 2, None]
    model = encoding.LabelEncoder("y").fit(df.where("id < 3"))
    encoded_df = model.transform(df).withColumn("back", model.decode("label"))
    assert column(encoded_df, "label") == [1, 1, 0, None, None]
    assert column(encoded_df, "back") == ["b", "b", "a", None, None]


def test_numeric_target_passes_through_unless_encoded_for_training(spark):
    df = create_local_df(spark, enumerate([10, 2, 1, 2]), "id int, y int")
    assert column(encoding.encode_labels(df, "y"), "label") == [10, 2, 1, 2]
    assert column(encoding.LabelEncoder("y").fit(df).transform(df), "label") == [
        2,
        1,
        0,
        1,
    ]
    assert encoding.LabelEncoder("y").fit(
        create_local_df(spark, [(nan,), (0.5,)], "y double")
    ).classes == [0.5]


def test_distributed_class_dictionary_matches_local(spark):
    df = spark.range(3_000).selectExpr("IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS y")
    local, distributed = (
        encoding.build_class_dictionary(df, "y", limit).toArrow()
        for limit in (10_000, 10)
    )
    assert len(local) == 2_001
    assert_same_rows(distributed, local)
    encoded_df = encoding.LabelEncoder("y").fit(df).transform(df).distinct()
    assert_same_rows(
        encoded_df.toDF("y", "position").toArrow(), local.select(["y", "position"])
    )


def test_one_hot_encoding_drops_first_category_and_is_case_sensitive(spark):
    df = create_local_df(
        spark, enumerate(["b", "A", None, "c", "B"]), "id int, c string"
    )
    model = encoding.IndicatorEncoder(["c"]).fit(df)
    assert model.names == ["c_B", "c_b", "c_c"]
    encoded_df = model.transform(df)
    assert {name: column(encoded_df, name) for name in encoded_df.columns[1:]} == {
        "c_B": [0, 0, 0, 0, 1],
        "c_b_2": [1, 0, 0, 0, 0],
        "c_c": [0, 0, 0, 1, 0],
    }


def test_writes_label_dictionary_and_indicator_names(spark, awkward_dir, store):
    specimens_pdf = read_pandas(awkward_dir, "specimens")
    preparation.label_encode(spark, awkward_dir, store.root)
    dictionary = to_pandas(store.read_table("label_dictionary"), "position")
    assert list(zip(dictionary.variety, dictionary.n_rows)) == sorted(
        specimens_pdf.variety.value_counts().items()
    )
    preparation.one_hot_encode(spark, awkward_dir, store.root)
    names = [
        f"{name}_{level}"
        for name in ("station", "coat")
        for level in sorted(set(specimens_pdf[name].dropna()))[1:]
    ]
    assert sorted(store.read_table("indicator_names").collect()) == list(
        enumerate(names)
    )


@pytest.fixture(scope="module")
def varied_dir(tiny_dir, tmp_path_factory):
    """Return a directory of specimens with ids from 0, each with a unique variety and coat that sort in id order."""
    table = pq.read_table(f"{tiny_dir}/specimens.parquet")
    ids = np.arange(5_000)
    table = table.take(ids % len(table))
    names = pa.array(f"{id:04d}" for id in ids)
    columns = dict(zip(table.column_names, table.columns)) | {
        "specimen_id": ids,
        "variety": names,
        "coat": names,
    }
    output_dir = tmp_path_factory.mktemp("varied")
    pq.write_table(
        pa.table(columns | {"station": ["only"] * len(ids)}),
        output_dir / "specimens.parquet",
    )
    return str(output_dir)


def test_one_hot_encodes_high_cardinality_column(spark, varied_dir, store):
    result = to_pandas(
        preparation.one_hot_encode(spark, varied_dir, store.root), "specimen_id"
    )
    np.testing.assert_array_equal(
        np.stack(result.indicators), np.eye(5_000, 4_999, -1, dtype=np.int32)
    )
    names = to_pandas(store.read_table("indicator_names"), "position").name.tolist()
    assert (
        list(map(list, result.active_indicators)) == [[], *([name] for name in names)]
        and names[-1] == "coat_4999"
    )


def test_preprocessing_persistence_and_pca_handle_high_cardinality(
    spark, varied_dir, store
):
    for job in preparation.clean_features, preparation.preprocess_specimens:
        assert to_pandas(
            job(spark, varied_dir, store.root), "specimen_id"
        ).label.tolist() == list(range(5_000))
    last_row = (
        Preprocessor.load(store)
        .vectors(specimens(spark, varied_dir).where("specimen_id = 4999"))
        .first()
    )
    assert last_row.label == 4_999 and last_row.features[-4_999:] == [0] * 4_998 + [1]
    assert to_pandas(
        projections.pca_spectrum(spark, varied_dir)
    ).ratio.sum() == pytest.approx(1)


def test_stores_high_cardinality_indicators_as_sparse_vectors(spark, store):
    remark_expr = "IF(id < 2500, format_string('%04d', id), NULL) AS remark"
    df = spark.range(3_000).selectExpr(
        "id", "double(id) AS x", "string(id % 3) AS shift", remark_expr, "id % 2 AS y"
    )
    rows = preprocess(
        df, Layout(("id",), "y", ("x",), ("shift", "remark")), store
    ).table.collect()
    names = dict(store.read_table("indicator_names").collect())
    assert len(rows) == 3_000 and len(names) == 2_501
    for row in rows:
        expected = [f"shift_{row.id % 3}"] * (row.id % 3 > 0) + [
            f"remark_{row.id:04d}"
        ] * (0 < row.id < 2_500)
        size, indices, values = row.indicators
        assert (size, [names[idx] for idx in indices], values) == (
            2_501,
            expected,
            [1] * len(expected),
        )
