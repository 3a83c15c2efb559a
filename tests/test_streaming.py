"""Streaming jobs end with the same tables whatever the batches, stops and replays along the way."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.operators.metrics import METRICS
from foldmill.queries import loading, models, streams, streams_sql
from foldmill.sources.lab import SHAPE_MEASURES
from foldmill.sources.store import Store
from foldmill.streaming import tables
from foldmill.streaming.runner import read_stream
from foldmill.streaming.scores import ResultsAggregator
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, read_pandas, run_sql, to_pandas


def deliver_in_batches(source_dir, feed_dir: Path, name: str, n_parts: int = 3):
    """Deliver a table in parts, pausing after each. The specimens are there from the start."""
    (feed_dir / f"{name}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{source_dir}/specimens.parquet"), feed_dir / "specimens.parquet"
    )
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    for part, rows in enumerate(np.array_split(np.arange(len(table)), n_parts)):
        pq.write_table(
            table.take(rows), feed_dir / f"{name}.parquet" / f"{part}.parquet"
        )
        yield part


def run_with_failure_after_first_write(run, monkeypatch):
    """Make the second batch fail when its output is partly stored but the stream has not yet moved on."""
    publish = Store._publish

    def publish_then_stop(self, name, version, write):
        folder = publish(self, name, version, write)
        if version == 1:
            raise RuntimeError("stopped for the test")
        return folder

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patched.setattr(Store, "_publish", publish_then_stop)
        run()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (streams.stream_intake_profile, "intake_readings"),
        (streams.stream_naive_bayes_update, "intake_readings"),
        (streams.stream_fold_metrics, "heldout_predictions"),
        (streams.stream_results_upsert, "fold_scores"),
    ],
)
def test_stops_and_replays_lose_and_double_nothing(
    spark, awkward_dir, store, tmp_path, monkeypatch, job, feed
):
    def run():
        return job(spark, tmp_path / "feed", store.root)

    for part in deliver_in_batches(awkward_dir, tmp_path / "feed", feed):
        result = (
            run_with_failure_after_first_write(run, monkeypatch) if part == 1 else run()
        )
    assert_same_rows(
        result.toArrow(),
        run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper())),
    )


def test_redelivered_readings_are_classified_once_across_restarts(
    spark, awkward_dir, store, tmp_path
):
    models.naive_bayes_fit(spark, awkward_dir, tmp_path / "model")
    for _ in deliver_in_batches(awkward_dir, tmp_path / "feed", "intake_readings"):
        result = streams.stream_classify_intake(
            spark, tmp_path / "feed", store.root, tmp_path / "model"
        )
    assert_same_rows(
        result.toArrow(),
        run_sql(awkward_dir, streams_sql.STREAM_CLASSIFY_INTAKE),
        tolerance=1e-7,
    )


def test_streamed_workbooks_end_equal_to_the_batch_load(
    spark, sample_dir, store, tmp_path, monkeypatch
):
    def run():
        return streams.stream_ingest_workbooks(spark, tmp_path / "feed", store.root)

    for part in deliver_in_batches(sample_dir, tmp_path / "feed", "workbooks"):
        ledger = (
            run_with_failure_after_first_write(run, monkeypatch) if part == 1 else run()
        )
    rows = loading.ingest_workbooks(spark, sample_dir).toArrow()
    assert_same_rows(
        tables.AppendTable(store, "workbook_rows").read().toArrow(), rows, tolerance=0
    )

    ledger = to_pandas(ledger, "workbook_id").set_index("workbook_id")
    assert ledger.index.tolist() == sorted(
        read_pandas(sample_dir, "workbooks").workbook_id
    )
    files = rows.to_pandas().groupby("workbook_id")
    counts = (
        files.size(),
        files.variety.count(),
        16 * files.size() - files[list(SHAPE_MEASURES)].count().sum(axis=1),
    )
    for name, expected in zip(
        ["n_rows", "n_labelled", "n_missing"], counts, strict=True
    ):
        assert (
            ledger[name].tolist()
            == expected.reindex(ledger.index, fill_value=0).tolist()
        )
    set_aside = sorted(
        to_pandas(tables.AppendTable(store, "unreadable_files").read()).workbook_id
    )
    assert (
        set_aside and set_aside == ledger.index[ledger.status == "unreadable"].tolist()
    )


def test_a_failed_retry_removes_the_model_and_a_late_lower_attempt_changes_nothing(
    spark, store, tmp_path
):
    fold = {
        "run_id": 1,
        "representation": "Raw",
        "classifier": "Naive Bayes",
        "fold": 1,
    }
    attempts = [(2, 0.5), (3, None), (1, 0.9)]
    log = [
        fold | {"attempt": attempt} | dict.fromkeys(METRICS, score)
        for attempt, score in attempts
    ]
    write_table(tmp_path / "all", "fold_scores", log, n_files=1)
    write_table(tmp_path / "all", "specimens", [], n_files=1)
    seen = [
        [
            row.f1_mean
            for row in streams.stream_results_upsert(
                spark, tmp_path / "feed", store.root
            ).collect()
        ]
        for _ in deliver_in_batches(tmp_path / "all", tmp_path / "feed", "fold_scores")
    ]
    assert seen == [[0.5], [], []]


def test_a_batch_for_one_run_reads_and_writes_nothing_of_the_others(
    spark, store, tmp_path, monkeypatch
):
    scores = {
        "representation": "Raw",
        "classifier": "Naive Bayes",
        "attempt": 1,
    } | dict.fromkeys(METRICS, 0.5)
    folds = [(1, 1), (2, 1), (3, 1), (1, 2), (1, 3), (1, 4)]
    write_table(
        tmp_path / "all",
        "fold_scores",
        [scores | {"run_id": run, "fold": fold} for run, fold in folds],
        n_files=1,
    )
    write_table(tmp_path / "all", "specimens", [], n_files=1)
    read_frame, read = Store._read_frame, []
    monkeypatch.setattr(
        Store,
        "_read_frame",
        lambda self, folders: read.extend(folders) or read_frame(self, folders),
    )
    for _ in deliver_in_batches(
        tmp_path / "all", tmp_path / "feed", "fold_scores", n_parts=2
    ):
        read.clear()
        log = read_stream(spark, f"{tmp_path}/feed/fold_scores.parquet")
        ResultsAggregator(store, ["run_id"]).start(log).awaitTermination()
    assert spark.read.parquet(*read).select("run_id", "num_folds").collect() == [(1, 4)]


def test_an_upsert_table_survives_its_snapshots_and_frees_old_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    table, expected = tables.UpsertTable(store, "t", ["key"]), {}
    batches = [
        {None: 1, "a": 1, "b": 1},
        {"a": None},
        {"b": None, "c": 2},
        {"a": 3},
        {},
        {"c": 4},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_local_df(spark, changes.items(), "key string, n int"),
            batch_id,
            removed=F.isnull("n"),
        )
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert dict(table.read().collect()) == expected
    assert store.versions("t") == [2, 3, 4, 5]


def test_an_upsert_table_replaces_a_null_key_and_reads_matching_rows(spark, store):
    table = tables.UpsertTable(store, "t", ["key"])
    for changes in [{None: 1, "a": 1, "b": 1, "c": 1}, {None: 2, "a": 2}, {"a": 3}]:
        table.upsert(
            create_local_df(spark, changes.items(), "key string, n int"),
            table.next_batch_id(),
        )
    assert table.read().orderBy("key").collect() == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
    assert sorted(
        table.read(matching=create_local_df(spark, "aab", "key string")).collect()
    ) == [("a", 3), ("b", 1)]


def test_an_append_table_merges_its_folders_without_losing_or_doubling_a_row(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    table = tables.AppendTable(store, "t")
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]:
        table.append(create_local_df(spark, [(batch_id,)], "n int"), batch_id)
        assert sorted(row.n for row in table.read().collect()) == list(
            range(batch_id + 1)
        )
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2
    assert store.versions("t") == [7, 8, 9]
