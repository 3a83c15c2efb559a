"""Tests for the pipeline stages on a corpus with injected edge cases. The toxic text is synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldmill.functions.frames import create_local_df
from foldmill.llm import simhash_dedup
from foldmill.llm.components import component_roots
from foldmill.llm.tables import ScratchStore
from foldmill.sources.files import glob_paths, get_checkpoint_dir
from tests.llm.prose import prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose("passage", 55)
CLEAN_DOCS = {
    doc_id: prose(doc_id, 80, ["north", "south"][doc_id % 2]) for doc_id in range(60)
}
EDGE_CASE_DOCS = {
    100: f"{prose(100)} you stupid idiot, you moron",
    101: None,
    102: "",
    103: "1234 5678",
    104: CLEAN_DOCS[0],
    105: prose("long", 20_000),
    106: prose("long", 20_000) + " ka",
    107: f"{prose(107)}<{PASSAGE}>",
    108: f"[{PASSAGE}]{prose(108)}",
    None: prose("no id"),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            text,
            ["north", "south"][doc_id % 2],
            f"source {doc_id % 7}",
            len(text),
        )
        for doc_id, text in CLEAN_DOCS.items()
    ]
    rows += [
        rows[1],
        *((doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCS.items()),
    ]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    create_local_df(
        spark, [(doc_id, 0) for doc_id in CLEAN_DOCS], "doc_id long, toxic int"
    ).coalesce(1).write.parquet(f"{base_dir}/labels.parquet")
    return str(base_dir)


def test_each_stage_changes_only_targeted_documents(spark, corpus_dir):
    extra_columns = dict.fromkeys(
        ["score", "lang_pred", "document", "repeated_spans", "row_high"], F.lit("mine")
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        extra_columns
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = ScratchStore(spark).table(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.collect())

    ids_by_stage = [
        {*CLEAN_DOCS, *EDGE_CASE_DOCS},
        *({row.doc_id for row in rows} for rows in stage_outputs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{100}, {101, 102, 103}, {104, 106}, set(), set()]
    deduplicated_texts = {107: f"{prose(107)}<>", 108: f"[]{prose(108)}"}
    expected_texts = (
        CLEAN_DOCS
        | deduplicated_texts
        | {doc_id: EDGE_CASE_DOCS[doc_id] for doc_id in (105, None)}
    )
    assert (
        len(stage_outputs[3]) == len(expected_texts)
        and {row.doc_id: row.text for row in stage_outputs[3]} == expected_texts
    )
    assert all(
        row.n_chars == len(row.text)
        for row in stage_outputs[3]
        if row.doc_id in CLEAN_DOCS | deduplicated_texts
    )
    assert {row[name] for row in stage_outputs[3] for name in extra_columns} == {"mine"}
    assert sum(row.n_tokens for row in stage_outputs[4]) == sum(
        len(text.split()) for text in expected_texts.values()
    )


def test_language_filter_keeps_readable_documents_without_labels(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.drop_unclear_language(spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
    } - {101, 102, 103}


def test_empty_corpus_succeeds_and_cleans_up_intermediate_tables(spark, tmp_path):
    def list_scratch_paths():
        return set(glob_paths(spark, f"{get_checkpoint_dir(spark)}/foldmill-*"))

    initial_paths = list_scratch_paths()
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "bin_id" in result_df.columns and result_df.collect() == []
    assert (
        initial_paths < list_scratch_paths()
        and len(list_scratch_paths() - initial_paths) == 1
    )


def test_near_duplicate_stage_uses_sort_merge_join_for_probes(
    spark, corpus_dir, capsys, monkeypatch
):
    def component_roots_with_explain(edges_df, scratch):
        edges_df.explain()
        return component_roots(edges_df, scratch)

    monkeypatch.setattr(simhash_dedup, "component_roots", component_roots_with_explain)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").where(
        "doc_id < 60 OR doc_id = 104"
    )
    deduplicated_rows = corpus_pipeline.keep_one_of_each(
        spark, docs_df, corpus_dir
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == list(CLEAN_DOCS)
    probe_join = next(
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in probe_join


def test_near_duplicate_stage_does_not_broadcast_retained_keys(
    spark, corpus_dir, capsys
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").where(
        "doc_id < 60 OR doc_id = 104"
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, docs_df, corpus_dir)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(CLEAN_DOCS)
    deduplicated_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
