"""Tests for publishing, overwriting and merging stored tables."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from foldmill.functions.frames import create_local_df
from foldmill.queries import loading, reporting
from foldmill.queries.inputs import specimens
from foldmill.sources import files
from foldmill.sources.files import get_checkpoint_dir
from foldmill.sources.store import Store
from tests.helpers import assert_same_rows


def test_write_table_overwrites_atomically(spark, store):
    store.write_table("t", spark.range(3))
    store.write_table("t", store.read_table("t").where("id > 0"))
    with pytest.raises(PySparkException):
        store.write_table(
            "t",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
        )
    assert store.read_table("t").count() == 2
    assert store.write_table("t", spark.range(5)).count() == 5
    assert store.versions("t") == [1, 2, 3]


def test_reading_unpublished_artifact_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError):
        store.read_json("model")


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, store):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash\\",
        "#hash",
        "null",
        "Éla",
    ]
    rows = [(i, text, i / 7 if i else None) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "n int, t string, x double")
    assert_same_rows(store.write_csv("report", df).toArrow(), df.toArrow(), tolerance=0)


def test_published_report_has_header_and_replaces_previous_version(
    spark, sample_dir, awkward_dir, store
):
    reporting.publish_results_summary(spark, sample_dir, store.root)
    latest = reporting.publish_results_summary(spark, awkward_dir, store.root)
    assert_same_rows(store.read_table("results_summary").toArrow(), latest.toArrow())
    headers = {
        path.read_text().splitlines()[0]
        for path in Path(store.root).glob("results_summary/*/*.csv")
    }
    assert headers == {",".join(latest.columns)}
    table_dir = Path(store.root, "results_summary")
    current_version_dir = table_dir / (table_dir / "_CURRENT").read_text()
    assert (
        sum(len(pd.read_csv(path)) for path in current_version_dir.glob("*.csv"))
        == latest.count()
    )


def test_drop_own_versions_preserves_versions_from_earlier_runs(spark, store):
    store.write_json("doc", "from an earlier run")
    reopened_store = Store(spark, store.root)
    reopened_store.write_json("doc", "superseded")
    reopened_store.write_json("doc", "current")
    reopened_store.drop_own_versions("doc", below=3)
    assert store.versions("doc") == [1, 3]


def test_default_store_root_is_under_checkpoint_dir(spark):
    assert Store(spark).root.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    )


def test_merge_confirmed_readings_is_idempotent(spark, awkward_dir, store):
    first, second = (
        loading.merge_confirmed_readings(spark, awkward_dir, store.root).toArrow()
        for _ in range(2)
    )
    assert set(first["action"].to_pylist()) == {"kept", "updated", "inserted"}
    assert set(second["action"].to_pylist()) == {"kept"}
    assert_same_rows(
        second.drop_columns("action"), first.drop_columns("action"), tolerance=0
    )


def test_merge_is_atomic_and_writes_only_changed_rows(
    spark, awkward_dir, store, monkeypatch
):
    def fail_before_commit(spark, path, text):
        if "/00000001-" in path:
            raise OSError("stopped for the test")
        original_create_text(spark, path, text)

    original_create_text = files.create_text
    table = loading.training_table(store)
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patched.setattr(files, "create_text", fail_before_commit)
        loading.merge_confirmed_readings(spark, awkward_dir, store.root)
    assert_same_rows(
        table.read().toArrow(), specimens(spark, awkward_dir).toArrow(), tolerance=0
    )

    merged = loading.merge_confirmed_readings(spark, awkward_dir, store.root)
    assert (
        store.read_table("specimens", [1]).count()
        == merged.where("action != 'kept'").count()
    )
    assert_same_rows(
        table.read().toArrow(), merged.drop("action").toArrow(), tolerance=0
    )
