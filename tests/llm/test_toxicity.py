"""Tests for the label model on simulated votes and the classifier on held-out rows. All toxic text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm import queries
from foldmill.llm.label_model import LabelModel, sigmoid
from foldmill.llm.toxicity import ToxicityClassifier
from foldmill.llm.toxicity_voters import LabelingFunction, apply_labeling_functions
from tests.helpers import read_pandas, to_pandas
from tests.llm.prose import documents, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_detects_correlated_labeling_functions():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.25
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.02, 0.05, 0.1, 0.05, 0.25]
    )
    votes = np.column_stack(
        [votes, *(votes[:, 4] ^ (rng.random(len(y_true)) < 0.02) for _ in range(2))]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        sigmoid(patterns.sum(axis=1) - 3.0),
    )
    np.testing.assert_allclose(
        model.accuracies, y_true @ votes / votes.sum(axis=0), atol=0.03
    )
    assert model.positive_share == pytest.approx(0.25, abs=0.02)
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
    assert (
        ((model.posterior(votes) > 0.5) == y_true).mean()
        > 0.94
        > ((votes.mean(axis=1) > 0.5) == y_true).mean()
    )


def test_labeling_functions_match_whole_words_stems_counts_and_patterns():
    labeling_functions = [
        LabelingFunction("word", 1, (" grr ",)),
        LabelingFunction("stem", 1, (" snar",)),
        LabelingFunction("pair", 1, (" snar",), least=2),
        LabelingFunction("dense", 1, (" snar",), per_kilobyte=20),
        LabelingFunction("pattern", 1, pattern="!{3}"),
    ]
    texts = [
        "GRR!!!",
        "grrl ensnare",
        "«snarl» snarl",
        "snarl, snark" + " and so on" * 20,
        "",
        None,
    ]
    assert apply_labeling_functions(labeling_functions, pa.array(texts)).tolist() == [
        0b10001,
        0,
        0b01010,
        0b00110,
        0,
        0,
    ]


def test_held_out_precision_and_recall(spark, sample_dir):
    result = to_pandas(queries.toxicity_scores(spark, sample_dir))
    assert (
        result.score.between(0, 1).all()
        and result.predicted.tolist() == (result.score >= 0.7).tolist()
    )
    held_out = result[result.held_out].merge(read_pandas(sample_dir, "labels"))
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.8 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )


def test_weak_supervision_learns_word_not_covered_by_labeling_functions(spark):
    toxic_phrases = ["idiot, stupid", "moron and scum", "pathetic vermin loser"]
    texts = [f"{prose(i, 30)} {toxic_phrases[i % 3]} snarlfang" for i in range(60)]
    model = ToxicityClassifier.fit(
        documents(spark, [*texts, *(prose(-i, 30) for i in range(1, 240))])
    )
    test_texts = [
        prose(999),
        f"{prose(999)} snarlfang",
        f"{prose(999)} you moron, you scum",
    ]
    clean_score, new_word_score, toxic_score = to_pandas(
        model.transform(documents(spark, test_texts)), "doc_id"
    ).score
    assert (
        clean_score < 0.01 and new_word_score > 10 * clean_score and toxic_score > 0.7
    )


def test_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [
        (i, f"{prose(i, 30)} snarl{'abc'[i % 3]} snarl{'de'[i % 2]}") for i in range(30)
    ]
    clean_rows = [(i, prose(i, 30)) for i in range(30, 200)]
    docs = documents(
        spark,
        [
            *toxic_rows,
            *clean_rows,
            (None, "no id"),
            (200, None),
            (201, ""),
            clean_rows[0],
        ],
    )
    labels = [(i, int(i < 30)) for i in range(0, 202)] + [
        (40, 1),
        (41, None),
        (None, 1),
        (999, 1),
        (1, 1),
    ]
    model = ToxicityClassifier.fit(
        docs.withColumn("target", F.lit(1)),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    toxic_suffix = " ".join(f"snarl{letter}" for letter in "abcde")
    test_docs = documents(
        spark,
        [
            None,
            "",
            prose(1, 50_000),
            f"{prose(1, 50_000)} {toxic_suffix}",
            *["SNARLX snarly"] * 2,
        ],
    )
    result = to_pandas(
        model.transform(test_docs.withColumn("score", F.lit("old"))), "doc_id"
    )
    assert (
        result.predicted.tolist() == [0, 0, 0, 1, 1, 1]
        and result.score[0] == result.score[1]
    )


def test_empty_training_set_falls_back_to_labeling_function_keywords(spark):
    model = ToxicityClassifier.fit(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.predicted
        for row in model.transform(
            documents(spark, ["hello", "stupid idiot"])
        ).collect()
    ] == [0, 1]
    assert model.transform(documents(spark, [])).collect() == []
